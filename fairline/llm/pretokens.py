"""Pre-tokenize batches of texts into words that byte-pair encoding (BPE) processes independently."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from fairline.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_code_points,
    flatten_bytes,
    flatten_lists,
)

# Standard byte-level BPE pre-tokenizer pattern. Matches English contractions; runs of letters,
# digits or other symbols, each with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SIGN, LETTER, DIGIT, BLANK = range(4)

# Returns a flat binary array of all words in order, and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_regex_splitter(pattern: str) -> Splitter:
    """Return a splitter that extracts all matches of an arbitrary regular expression."""

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches_per_text = (
            regex.finditer(pattern, text or "") for text in texts.to_pylist()
        )
        words = [[match[0] for match in matches] for matches in matches_per_text]
        return flatten_lists(pa.array(words, pa.list_(pa.large_binary())))

    return split


def make_default_splitter() -> Splitter:
    """Return a vectorized splitter for ``SPLIT_PATTERN`` that is five times as fast as the regex."""
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = all_chars.decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(all_chars), SIGN, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return partial(_split_by_char_class, kind_of=char_classes)


def _split_by_char_class(
    texts: pa.Array, kind_of: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    code_points, offsets = flatten_code_points(texts)
    char_classes = kind_of.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = np.append(run_start_mask(char_classes), True) | is_text_start

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_last_whitespace = (
        (char_classes[:-1] == BLANK)
        & (char_classes[1:] != BLANK)
        & ~is_text_start[1:-1]
    )
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        match_starts = apostrophes
        for lookahead, char in enumerate(suffix, start=1):
            match_starts = match_starts[~is_text_start[match_starts + lookahead]]
            match_starts = match_starts[
                code_points[match_starts + lookahead] == ord(char)
            ]
        (
            is_word_start[match_starts + 1],
            is_word_start[match_starts + 1 + len(suffix)],
        ) = (False, True)

    data, byte_offsets = flatten_bytes(texts)
    is_boundary = np.append(data >> 6 != 0b10, True)
    is_boundary[is_boundary] = is_word_start
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, byte_offsets)
