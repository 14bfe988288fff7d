"""Language-agnostic, document-level statistics for text quality filtering."""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fairline.llm.arrays import (
    TextSpans,
    SpanHasher,
    flatten_code_points,
    flatten_bytes,
    offsets_to_row_indices,
    run_offsets,
    split_on_separators,
    split_words,
)
from fairline.llm.frames import text_udf

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "pause", "emphasis", "symbol")
PAUSES = ".,;:'\"()-。、，"
EMPHASES = "!?！？"
STATISTIC_NAMES = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "distinct_word_share",
    "top_word_repeat_share",
    "distinct_line_share",
)


def text_statistics(text: Column | str) -> Column:
    """Return an array of statistics in ``STATISTIC_NAMES`` order, or null if there are no words."""
    kinds = np.array(
        [
            CHARACTER_CLASSES.index(_classify_character(chr(code)))
            for code in range(1 << 16)
        ],
        np.uint8,
    )
    return text_udf(partial(_compute_statistics, kinds=kinds), "array<double>")(text)


def _classify_character(character: str) -> str:
    """Return the character's class. Caseless letters and combining marks count as lowercase."""
    if character.isspace():
        return "space"
    if character in PAUSES + EMPHASES:
        return "pause" if character in PAUSES else "emphasis"
    if character.isupper():
        return "upper"
    category = unicodedata.category(character)[0]
    return {"L": "lower", "M": "lower", "N": "digit"}.get(category, "symbol")


def _compute_statistics(texts: pa.Array, kinds: np.ndarray) -> pa.Array:
    """Compute the statistics for a batch of texts.

    ``kinds`` maps code points to character classes. Out-of-range code points, mostly emoji, are
    clipped to its last entry, which is the symbol class.
    """
    codes, code_offsets = flatten_code_points(texts)
    flat_indices = offsets_to_row_indices(code_offsets) * len(
        CHARACTER_CLASSES
    ) + kinds.take(codes, mode="clip")
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(CHARACTER_CLASSES)
    )
    class_shares = class_counts.reshape(len(texts), -1).T / np.maximum(
        np.diff(code_offsets), 1
    )

    data, offsets = flatten_bytes(texts)
    hasher = SpanHasher(data)
    words = split_words(data, offsets)
    lines = split_on_separators(data == ord("\n"), offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    n_lines = np.maximum(np.diff(lines.offsets), 1)
    n_distinct_words, top_word_count = _count_distinct_and_top_frequency(words, hasher)
    n_distinct_lines, _ = _count_distinct_and_top_frequency(lines, hasher)
    word_bytes = np.bincount(
        offsets_to_row_indices(words.offsets), words.ends - words.starts, len(texts)
    )
    stats = np.column_stack(
        [
            *class_shares,
            np.log(n_words),
            np.log1p(word_bytes / n_words),
            np.log1p(n_words / n_lines),
            n_distinct_words / n_words,
            (top_word_count - 1) / n_words,
            n_distinct_lines / n_lines,
        ]
    )
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES)
    has_no_words = pa.array(np.diff(words.offsets) == 0)
    return pa.ListArray.from_arrays(row_offsets, stats.ravel(), mask=has_no_words)


def _count_distinct_and_top_frequency(
    spans: TextSpans, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct spans and the count of its most frequent span."""
    n_texts = len(spans.offsets) - 1
    row_bits = n_texts.bit_length()
    rows = offsets_to_row_indices(spans.offsets)
    hashes = hasher.hashes(spans.starts, spans.ends)
    runs = run_offsets(
        np.sort(rows.view(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    )
    top_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_counts, rows[runs[:-1]], np.diff(runs))
    return np.bincount(rows[runs[:-1]], minlength=n_texts), top_counts
