"""Detect benchmark contamination with a prefix-filtered set join, using only Spark SQL functions.

A *window* of a benchmark item is represented as a set of shingles with their offsets. A document
span that contains at least ``needed`` of a window's n shingles must contain one of any
n - needed + 1 of them (Chaudhuri, Ganti and Kaushik, 2006). The steps are:

1. Scan the corpus once, keeping the positions that match any benchmark shingle.
2. Count those matches to rank each window's shingles by frequency. The rarest form its *prefix*.
3. Join only the prefixes to the matches, so that very common phrases generate no candidates.
4. Apply length and position filters, since a candidate must fit inside its document.
5. Verify the remaining candidates by looking up each window shingle at its expected position.

Shingles are compared as strings rather than hashes, without shuffling the document texts.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from fairline.llm.frames import ROW_BYTES, AliasedFrame, text_or_empty
from fairline.sources.scratch import materialize

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching benchmark text.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a span of the same length that has at least the fraction ``containment`` of its
    shingles at the same offsets; a value of 1 requires identical words. The benchmark tables are
    broadcast only if their measured size is within ``broadcast_bytes``, which does not affect
    the result.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0
    broadcast_bytes: int = 64 << 20

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError("A shingle must have from one word up to a whole window.")
        if not 0 < self.containment <= 1:
            raise ValueError("The containment must be in (0, 1].")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find windows of the ``benchmark`` (item_id, text) in the full text of each document. Adds:

    - ``n_words``: the number of words, which are matches of ``WORD`` with A to Z lowercased;
    - ``hit_spans``: the maximal spans of matched words, from ``start`` to ``end`` (exclusive);
    - ``n_hit``: the number of words in those spans;
    - ``item_ids``: the ids of items with a matching window, as sorted strings.

    Null and empty texts have no words, in either input. Duplicate items count once, texts sharing
    an ``item_id`` are searched separately, and an item with a null id is matched but not listed.
    Every document row gets a result, including duplicate rows and rows with a null ``doc_id``.
    Other columns pass through. Empty ``docs`` yields no rows, and an empty benchmark no matches.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, config.window_words))
    window_shingles = materialize(
        _build_window_shingles(item_windows.select("window").distinct(), config)
    )
    size_expr = F.sum(octet_length("shingle") + octet_length("window") + ROW_BYTES)
    total_bytes, shingle_lengths = window_shingles.agg(
        size_expr, collect_set("shingle_words")
    ).first()

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if (total_bytes or 0) <= config.broadcast_bytes else df

    doc_shingles = _build_document_shingles(
        docs, sorted(shingle_lengths) or [config.shingle_words]
    )
    places = materialize(
        doc_shingles.join(
            maybe_broadcast(window_shingles.select("shingle")), "shingle", "left_semi"
        )
    )
    candidates = _find_candidates(
        places, maybe_broadcast(_select_prefix_shingles(window_shingles, places))
    )
    matches = materialize(
        _verified(candidates, maybe_broadcast(window_shingles), places)
    )
    hits_by_doc = materialize(
        _merge_spans(matches).join(_collect_item_ids(matches, item_windows), "key")
    )

    n_words = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    aliased = AliasedFrame(docs, key=_row_key(), n_words=n_words)
    return aliased.restore(
        aliased.rows.join(hits_by_doc, "key", "left"),
        n_words=col("n_words"),
        hit_spans=coalesce("hit_spans", array()),
        n_hit=coalesce("n_hit", lit(0)),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_share: float = 0.0,
) -> DataFrame:
    """Return the rows, unchanged, whose fraction of contaminated words is at most ``max_share``."""
    aliased = AliasedFrame(docs, doc_id=col("doc_id"), text=col("text"))
    annotated = find_contamination(aliased.rows, benchmark, config)
    return aliased.restore(annotated.filter(col("n_hit") <= max_share * col("n_words")))


def _tokenize_words() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _row_key() -> Column:
    """Hash id and text into a join key. Including the id avoids skew from duplicate texts."""
    return unhex(sha2(concat_ws(":", array("doc_id").cast("string"), "text"), 256))


def _word_ngrams(words: Column, length: int) -> Column:
    """Return each n-gram of ``length`` words as a string, or all words as one if there are fewer."""
    starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_words().alias("words")
    )
    windows = explode(_word_ngrams(col("words"), window_words)).alias("window")
    return items.select("item_id", windows).filter(col("window") != "").distinct()


def _build_window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per window and shingle, with the minimum shingle overlap for a match."""
    words = col("words")
    shingle_words = least(size(words), lit(config.shingle_words))
    n_shingles = size(words) - shingle_words + 1
    min_overlap = greatest(ceil(F.round(n_shingles * config.containment, 9)), lit(1))
    return windows.withColumn("words", split("window", " ")).select(
        "window",
        size(words).alias("window_words"),
        shingle_words.alias("shingle_words"),
        min_overlap.alias("needed"),
        (n_shingles - min_overlap + 1).alias("prefix_length"),
        posexplode(_word_ngrams(words, config.shingle_words)).alias(
            "offset", "shingle"
        ),
    )


def _build_document_shingles(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the shingles of the given lengths at every ``position`` of every document.

    Shifted copies of the word array are zipped so that exploded rows do not carry the whole array.
    """
    words = col("words")
    shifted = [
        F.slice(words, 1 + shift, size(words)).alias(f"w{shift}")
        for shift in range(lengths[-1])
    ]
    tokenized = docs.select(
        _row_key().alias("key"), _tokenize_words().alias("words")
    ).select("key", size(words).alias("n_words"), words)
    exploded = tokenized.select("key", "n_words", posexplode(arrays_zip(*shifted)))

    def build_shingle(length: int) -> Column:
        word_cols = [col(f"col.w{shift}") for shift in range(length)]
        return when(word_cols[-1].isNotNull(), concat_ws(" ", *word_cols)).otherwise("")

    shingle = (
        explode(array(*map(build_shingle, lengths)))
        if lengths[1:]
        else build_shingle(lengths[0])
    )
    return exploded.select(
        "key", "n_words", col("pos").alias("position"), shingle.alias("shingle")
    )


def _select_prefix_shingles(window_shingles: DataFrame, places: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, then drop those that never occur in the corpus."""
    frequencies = places.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", row_number().over(by_frequency))
        .filter((col("rarity") <= col("prefix_length")) & col("frequency").isNotNull())
        .select("shingle", "window", "window_words", "offset")
    )


def _find_candidates(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the candidate window ``start`` positions implied by prefix shingle matches."""
    start = col("position") - col("offset")
    max_start = col("n_words") - col("window_words")
    in_bounds = places.join(prefixes, "shingle").filter(
        (max_start >= 0) & start.between(0, max_start)
    )
    return in_bounds.select("key", "window", start.alias("start")).distinct()


def _verified(
    candidates: DataFrame, window_shingles: DataFrame, places: DataFrame
) -> DataFrame:
    start = col("start")
    expected = candidates.join(window_shingles, "window").withColumn(
        "position", start + col("offset")
    )
    return (
        expected.join(places, ["key", "position", "shingle"], "left_semi")
        .groupBy(
            "key", "window", start, (start + col("window_words")).alias("end"), "needed"
        )
        .count()
        .filter(col("count") >= col("needed"))
        .drop("count", "needed")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches. Group size is bounded by one document's word count."""
    by_start = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(by_start))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )


def _collect_item_ids(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    matched_items = (
        matches.select("key", "window").distinct().join(item_windows, "window")
    )
    return matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
