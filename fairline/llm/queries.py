"""Predefined jobs over a directory of corpus tables, each with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id,
text), each as ``<name>.parquet``. Jobs that can be expressed in SQL are followed by a reference
query in DuckDB's dialect.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from fairline.llm import infilling
from fairline.llm.bpe import Ranks, decode, encode, read_ranks
from fairline.llm.decontamination import find_contamination
from fairline.llm.frames import text_or_empty
from fairline.llm.language import fit_language_model, identify_languages
from fairline.llm.manifest import build_manifest, proof_siblings, verify_rows
from fairline.llm.mixing import Mixture, plan_mix, word_count
from fairline.llm.near_duplicates import cluster_near_duplicates
from fairline.llm.quality import QualityModel, fit_quality_model, score_quality
from fairline.llm.repeats import remove_repeats
from fairline.llm.search import build_index, search
from fairline.llm.sharding import assign_shards
from fairline.llm.urls import UrlRule, classify_urls

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_epochs=2)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
N_FOLDS = 5
QUALITY_THRESHOLD = 0.3
QUERY_STRIDE, N_NEIGHBOURS = 50, 5
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_BYTES = 16


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag rows in the fold held out from all training. Rows with a null id are never held out."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    return fold.eqNullSafe(0).alias("held_out")


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality model on the labels in ``sf_dir``, excluding the held-out fold."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return fit_quality_model(docs.filter(~held_out()), labels)


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mixture, including repeats."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mix_plan = plan_mix(doc_sizes, MIXTURE, size=col("size"), keys=["doc_id"])
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), shares AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))::DOUBLE
           / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS per_weight
    FROM sources
    WINDOW capped AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(per_weight) FROM shares))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the rule or terms that decided it."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, URL_RULES).drop("url")
    hit_columns = ("strict_hits", "soft_hits")
    return classified.withColumns({name: array_join(name, ",") for name in hit_columns})


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth vector by quantised inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search(build_index(vectors), queries, N_NEIGHBOURS)


NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM quantised WHERE vec_id % 50 = 0) q
    JOIN quantised c ON c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a hash of the remainder."""
    deduplicated = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded bytes."""
    ranks = load_multilingual_ranks()
    encoded = encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks
    )
    return decode(encoded.drop("text"), ranks).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return compact summary columns: the token count and hashes of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to forty shards, balanced by row count and stratified by source.

    ``law`` is the balancing criterion, ``rows``. ``grown_shard`` is always null: adding a shard
    moves every boundary, so a row has no independent assignment under the larger shard count.
    """
    content = text_or_empty().cast("binary")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(content).cast("long") + RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(
        records, N_SHARDS, keys=["doc_id", "size", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i + 1:i + 10], ' ')
    )) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS place
        FROM stretches JOIN windows USING (phrase)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def verify_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Verify each copied row against the manifest of ``docs``, returning the result and its proof."""
    siblings = array_join(proof_siblings(col("proof")), "")
    return verify_rows(copied_docs, build_manifest(docs)).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def infilling_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and restored text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return infilling.restore(infilling.apply_infilling(docs)).select(
        "doc_id",
        length(text_or_empty()).cast("long").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        infilling.hash_pieces(col("text"), col("pieces")).alias("output_sha256"),
        infilling.hash_pieces(col("output"), col("restored_pieces")).alias(
            "restored_sha256"
        ),
    )


INFILLING_ROUND_TRIP_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n, list_transform(
        [1, 9, 17, 25], lambda i: ('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT
    ) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           '<P>' || substr(whole, 1, low) AS prefix,
           '<M>' || substr(whole, low + 1, high - low) AS middle,
           '<S>' || substr(whole, high + 1) AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
