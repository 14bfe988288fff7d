"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), using a piece table.

A document is a list of *pieces*, each a range of code points in one of two immutable buffers: the
document text or the sentinels. The transformation splits the pieces and permutes them into a FIM
format, and the inverse permutation restores the document. This needs only per-row offset arithmetic
and no shuffle. ``render_pieces`` concatenates the pieces; ``hash_pieces`` hashes them incrementally.
"""

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, permutations, product
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    instr,
    least,
    lit,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from fairline.llm.frames import (
    CHUNK_BYTES,
    AliasedFrame,
    columns,
    text_or_empty,
    text_udf,
)

TEXT, SENTINELS = 0, 1
PREFIX, MIDDLE, SUFFIX = PARTS = range(3)
PLAIN = "plain"
# Order of the parts in each FIM format. Each part is preceded by its sentinel.
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM transformation.

    ``rate`` is the percentage of documents to transform, and ``spm_rate`` is the percentage of those
    that use suffix-prefix-middle order. ``sentinels`` mark the prefix, the middle and the suffix.
    """

    rate: int = 90
    spm_rate: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1

    def __post_init__(self):
        if not (0 <= self.rate <= 100 and 0 <= self.spm_rate <= 100):
            raise ValueError("Rates must be from 0 to 100.")
        has_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            b.startswith(a[offset:]) for a, b in pairs for offset in range(1, len(a))
        ):
            raise ValueError(
                "Sentinels that can overlap could not be found again in the output."
            )


def apply_infilling(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each document at two code point offsets seeded by ``doc_id``, and reorder it. Adds:

    - ``form``: ``psm``, ``spm``, or ``plain`` for unchanged text;
    - ``prefix_chars`` and ``middle_chars``: the lengths of those parts, null if plain;
    - ``pieces``: the output as buffer ranges, and ``output``: the rendered text.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Split
    points may coincide or fall at either end, producing empty parts. A null ``doc_id`` is hashed as
    an empty string, and duplicate rows get the same result. Other columns pass through, and empty
    input produces empty output.
    """
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    seeded_hash = sha2(concat(lit(f"{config.seed}:"), doc_id), 256)
    aliased = AliasedFrame(
        docs, seeded=seeded_hash, text=text_or_empty(), size=F.length(text_or_empty())
    )
    text, size, form = map(col, ("text", "size", "form"))
    random_ints = [
        conv(substring("seeded", 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    ]
    split_points = [value % (size + 1) for value in random_ints[:2]]
    is_plain = (size == 0) | (random_ints[2] % 100 >= config.rate)
    is_plain |= reduce(or_, map(text.contains, config.sentinels))
    sampled_format = when(is_plain, PLAIN).when(
        random_ints[3] % 100 < config.spm_rate, "spm"
    )

    full_piece = _make_piece(TEXT, lit(0), size)
    before_suffix, suffix = _split_piece(full_piece, greatest(*split_points))
    parts = array(*_split_piece(before_suffix, least(*split_points)), suffix)
    split_df = aliased.rows.withColumns(
        {"form": sampled_format.otherwise("psm"), "parts": parts}
    )

    sentinel_pieces, parts, pieces = (
        _sentinel_pieces(config),
        col("parts"),
        array(full_piece),
    )
    for format_name, order in FIM_FORMATS.items():
        ordered_pieces = array(
            *[piece for part in order for piece in (sentinel_pieces[part], parts[part])]
        )
        pieces = when(form == format_name, ordered_pieces).otherwise(pieces)
    return aliased.restore(
        split_df.withColumn("pieces", pieces),
        form=form,
        prefix_chars=when(form != PLAIN, parts[PREFIX]["length"]),
        middle_chars=when(form != PLAIN, parts[MIDDLE]["length"]),
        pieces=col("pieces"),
        output=render_pieces(text, col("pieces"), config),
    )


def restore(df: DataFrame, config: InfillingConfig = InfillingConfig()) -> DataFrame:
    """Invert ``apply_infilling`` using only the ``output`` and ``form`` columns.

    Adds ``restored_pieces`` (ranges of the output) and ``restored`` (the original text). Both are
    null if the output is null, the format is unknown, or the sentinels are missing or out of order.
    Rows are processed independently, and other columns pass through.
    """
    sentinel_offsets = array(
        *[instr("output", sentinel) - 1 for sentinel in config.sentinels]
    )
    aliased = AliasedFrame(
        df, **columns("output", "form"), found=sentinel_offsets, size=F.length("output")
    )
    form, size = col("form"), col("size")
    pieces = when(
        (form == PLAIN) & size.isNotNull(), array(_make_piece(TEXT, lit(0), size))
    )
    for format_name, order in FIM_FORMATS.items():
        offsets = [col("found")[part] for part in order]
        starts = [
            offset + len(config.sentinels[part]) for offset, part in zip(offsets, order)
        ]
        output_pieces = [
            _make_piece(TEXT, start, end - start)
            for start, end in zip(starts, [*offsets[1:], size])
        ]
        is_valid = (
            (offsets[0] == 0) & (offsets[0] < offsets[1]) & (offsets[1] < offsets[2])
        )
        inverse_order = [order.index(part) for part in PARTS]
        pieces = pieces.when(
            (form == format_name) & is_valid,
            array(*[output_pieces[i] for i in inverse_order]),
        )
    return aliased.restore(
        aliased.rows.withColumn("pieces", pieces),
        restored_pieces=col("pieces"),
        restored=render_pieces(col("output"), col("pieces"), config),
    )


def render_pieces(
    text: Column, pieces: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Concatenate the pieces into a string, or return null if ``pieces`` is null."""

    def render_piece(piece: Column) -> Column:
        buffer = when(piece["buffer"] == TEXT, text).otherwise(
            "".join(config.sentinels)
        )
        return substring(buffer, piece["start"] + 1, piece["length"])

    return array_join(transform(pieces, render_piece), "")


def hash_pieces(
    text: Column, pieces: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Compute the SHA-256 of the ``render_pieces`` output incrementally, without building it."""
    sentinels = "".join(config.sentinels)

    def hash_row(row_text: str | None, row_pieces: list[dict] | None) -> str | None:
        if row_pieces is None:
            return None
        hasher = hashlib.sha256()
        buffers = {TEXT: row_text or "", SENTINELS: sentinels}
        for piece in row_pieces:
            buffer = buffers[piece["buffer"]]
            end = piece["start"] + piece["length"]
            for start in range(piece["start"], end, CHUNK_BYTES):
                hasher.update(buffer[start : min(start + CHUNK_BYTES, end)].encode())
        return hasher.hexdigest()

    def hash_batch(texts: pa.Array, piece_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_row, texts.to_pylist(), piece_lists.to_pylist()), pa.string()
        )

    return text_udf(hash_batch, "string")(text, pieces)


def _make_piece(buffer: Column | int, start: Column, length: Column) -> Column:
    range_fields = start.cast("long").alias("start"), length.cast("long").alias(
        "length"
    )
    return struct(lit(buffer).alias("buffer"), *range_fields)


def _split_piece(piece: Column, offset: Column) -> tuple[Column, Column]:
    buffer, start = piece["buffer"], piece["start"]
    return _make_piece(buffer, start, offset), _make_piece(
        buffer, start + offset, piece["length"] - offset
    )


def _sentinel_pieces(config: InfillingConfig) -> list[Column]:
    lengths = [len(sentinel) for sentinel in config.sentinels]
    starts = accumulate(lengths, initial=0)
    return [
        _make_piece(SENTINELS, lit(start), lit(size))
        for start, size in zip(starts, lengths)
    ]
