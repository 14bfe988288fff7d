import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fairline.llm.arrays import flatten_bytes
from fairline.llm.bwt import (
    TERMINATOR,
    MergedSuffixes,
    merge_transforms,
    build_suffix_array,
    concat_with_terminators,
    transform,
)
from fairline.llm.repeats import remove_repeats
from tests.helpers import collect_by_key, get_executed_plan, collect_records
from tests.llm.brute_force import find_duplicate_spans, remove_spans
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1), min_size=1, max_size=4),
    st.integers(1, 14),
)
def test_bwt_merge_returns_sorted_suffixes_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        text = concat_with_terminators(*flatten_bytes(pa.array(strings, pa.binary())))
        suffix_array = build_suffix_array(text)
        transforms.append(transform(text, suffix_array))
        suffixes += [
            tuple(text[start:][: np.argmax(text[start:] == TERMINATOR)][:depth])
            for start in suffix_array
        ]
    merged = merge_transforms(transforms, depth)
    merged_suffixes = [suffixes[row] for row in merged.interleave]
    assert sorted(merged.interleave) == list(range(len(suffixes)))
    assert merged_suffixes == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(merged_suffixes, merged_suffixes[1:])
    ]
    assert list(merged.common_prefixes) == [0, *lcp_lengths]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"crowd": 3, "block_bytes": 20_000},
        {"min_bytes": 21, "crowd": 50},
        {"crowd": 50, "fan_out": 3},
    ],
)
def test_remove_repeats_matches_brute_force(frame, options):
    footer = generate_prose(1, 14, "жи")
    passage = generate_prose(2, 80)
    edge_cases = make_edge_case_rows()
    rows = [
        (n, f"{generate_prose(100 + n, 20)} {footer}{generate_prose(300 + n, n % 7)}")
        for n in range(90)
    ]
    rows += [
        (100 + n, passage[n * 9 : n * 23 + 40] + generate_prose(500 + n, 9))
        for n in range(20)
    ]
    rows += [(200 + n, passage) for n in range(60)]
    rows += [(-5, "ab" * 40), (300, "ab" * 3000), (301, "x" * 70_000), (302, "x" * 50)]
    rows += [(9100, edge_cases[3][1][30_000:70_000]), (400, edge_cases[3][1][-55:])]
    rows = [(*row, "ka", "web") for row in rows] + edge_cases
    actual = collect_records(
        remove_repeats(
            with_conflicting_columns(frame(DOCS_SCHEMA, rows), "removed"), **options
        )
    )
    assert_passed_through(actual, rows)
    docs = [(row["doc_id"], row["text"]) for row in actual]
    for row, spans in zip(
        actual, find_duplicate_spans(docs, options.get("min_bytes", 50))
    ):
        assert [(span["start"], span["end"]) for span in row["removed"]] == spans
        assert row["kept_bytes"] == remove_spans(row["text"], spans)


def test_match_boundary_conditions(frame):
    texts = [
        "abcde",
        "abcd",
        "e|abcde|",
        "12345é",
        "12345è!",
        "vw",
        "xyz",
        "vwxyz",
        None,
    ]
    docs = frame("doc_id int, text string", enumerate([*texts, "again again"]))
    cleaned = remove_repeats(docs.join(docs.select("doc_id"), "doc_id"), min_bytes=5)
    rows_by_id = collect_by_key(cleaned, "doc_id")
    kept_texts = [rows_by_id[doc_id]["kept_text"] for doc_id in sorted(rows_by_id)]
    assert kept_texts == [
        "abcde",
        "abcd",
        "e||",
        "12345é",
        "!",
        *texts[5:],
        "again again",
    ]
    assert rows_by_id[4]["kept_bytes"] == "è!".encode()[1:]
    assert get_executed_plan(cleaned).count("ReusedExchange") >= 2


def test_exact_duplicates_do_not_bypass_bwt_merge(frame, monkeypatch):
    def failing_merge(transforms, depth) -> MergedSuffixes:
        raise RuntimeError("The merge was reached.")

    monkeypatch.setattr("fairline.llm.repeats.merge_transforms", failing_merge)
    duplicates = frame(
        "doc_id int, text string", [(n, generate_prose(1, 40)) for n in range(3)]
    )
    with pytest.raises(PythonException, match="The merge was reached"):
        collect_records(remove_repeats(duplicates))


def test_empty_input_returns_no_rows(frame):
    assert collect_records(remove_repeats(frame(DOCS_SCHEMA, []))) == []
