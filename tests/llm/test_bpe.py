import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairline.llm.bpe import decode, encode, merge_pairs
from fairline.llm.pretokens import (
    SPLIT_PATTERN,
    make_regex_splitter,
    make_default_splitter,
)
from fairline.llm.queries import load_multilingual_ranks
from tests.helpers import collect_records
from tests.llm.brute_force import build_reference_encoder
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return load_multilingual_ranks()


@pytest.fixture(scope="module")
def split():
    return make_default_splitter()


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", min_size=1),
)
def test_merge_pairs_matches_tiktoken_for_arbitrary_ranks(tokens, word):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + index for index, token in enumerate(tokens)
    }
    assert merge_pairs(word.encode(), ranks) == build_reference_encoder(ranks)(word)


def test_token_ids_match_tiktoken_and_round_trip(frame, ranks):
    assigned_chars = [
        chr(code_point)
        for code_point in (*range(0x3100), *range(0x3100, 0x20000, 37))
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [
        "I'll say it's 12,345 o'clock   \n\n  they'RE <|endoftext|>  ",
        "".join(f"a{char}b {char}1 {char}{char}." for char in assigned_chars),
        "ab" * 10_000,
        " " * 3000,
        *[generate_prose(n % 5, 30, "жи") for n in range(40)],
    ]
    rows = [
        (n, text, "ka", "web") for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows), "ids", "decoded")
    actual = collect_records(decode(encode(docs, ranks, block_bytes=50_000), ranks))
    assert_passed_through(actual, rows)
    reference_encoder = build_reference_encoder(ranks)
    for row in actual:
        assert row["ids"] == reference_encoder(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_decode_handles_null_empty_and_invalid_ids(frame):
    id_lists = [
        [97, 300, 0],
        None,
        [],
        [255],
        [255],
        [97, None],
        [97, 299],
        [999],
        [-1],
    ]
    df = frame("ids array<int>", [(ids,) for ids in id_lists])
    actual = collect_records(decode(df, BYTE_RANKS | {b"\xc3bc": 300}))
    assert [row["ids"] for row in actual] == id_lists
    expected = [b"a\xc3bc\x00", b"", b"", b"\xff", b"\xff", None, None, None, None]
    assert [row["decoded"] for row in actual] == expected


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.text("'' \n\u00a0\x1c!srelvdé7²🙂", max_size=12), max_size=4
    )
)
def test_default_splitter_matches_regex_splitter(split, texts):
    batch = pa.array(texts, pa.string())
    (words, offsets), (expected_words, expected_offsets) = split(
        batch
    ), make_regex_splitter(SPLIT_PATTERN)(batch)
    assert (words.to_pylist(), list(offsets)) == (
        expected_words.to_pylist(),
        list(expected_offsets),
    )


def test_custom_split_pattern_sets_merge_boundaries(frame):
    encoded_df = encode(
        frame(DOCS_SCHEMA, [(1, "ababab")]),
        BYTE_RANKS | {b"ab": 256},
        make_regex_splitter("..."),
    )
    assert [row["ids"] for row in collect_records(encoded_df)] == [[256, 97, 98, 256]]


def test_handles_empty_input_and_null_or_empty_text(frame):
    assert (
        collect_records(decode(encode(frame(DOCS_SCHEMA, []), BYTE_RANKS), BYTE_RANKS))
        == []
    )
    encoded_df = encode(frame(DOCS_SCHEMA, [(1, None), (2, "")]), BYTE_RANKS)
    assert [row["ids"] for row in collect_records(encoded_df)] == [[], []]


def test_rejects_vocabulary_missing_single_byte_tokens(frame):
    with pytest.raises(ValueError, match="every single byte"):
        encode(frame(DOCS_SCHEMA, []), {b"a": 0})
