import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from pytest import approx

from fairline.llm.infilling import (
    InfillingConfig,
    hash_pieces,
    apply_infilling,
    restore,
)
from tests.helpers import get_executed_plan, collect_records, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    with_conflicting_columns,
)

RESULTS = ("form", "prefix_chars", "middle_chars", "output")


def make_sentinel_fragment_rows(n_rows):
    """Generate texts of multibyte characters and partial sentinels, so splits fall inside them."""
    rng = random.Random(0)
    fragments = ["<", "<", "P", "S", "M", ">", "<S", "M>", "é", "🙂", "é", "\n"]
    return [
        (n - 50, "".join(rng.choices(fragments, k=n % 9)), None, None)
        for n in range(n_rows)
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_sentinel_fragment_rows(1500)],
    ids=["odd", "tricky"],
)
def test_infilling_matches_brute_force_and_round_trips(frame, rows):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "form", "pieces", "parts", "size", "restored"
    )
    round_trip_df = restore(apply_infilling(docs)).withColumns(
        {
            "streamed": hash_pieces(col("text"), col("pieces")),
            "streamed_back": hash_pieces(col("output"), col("restored_pieces")),
        }
    )
    actual = collect_records(round_trip_df)
    assert_passed_through(actual, rows)
    for row in actual:
        expected = brute_force.infilled(row["doc_id"], row["text"])
        assert tuple(row[name] for name in RESULTS) == expected
        assert row["restored"] == (row["text"] or "")
        assert row["streamed"] == brute_force.sha256(row["output"].encode())
        assert row["streamed_back"] == brute_force.sha256(row["restored"].encode())
    assert "Exchange" not in get_executed_plan(round_trip_df)


def test_supports_custom_sentinels_rates_and_seed(frame):
    docs = frame(DOCS_SCHEMA, [(n, f"def f{n}(): return '<P>'") for n in range(2000)])
    config = InfillingConfig(50, 50, ("[pre]", "[middle]", "[suf]"), seed=7)
    infilled_df = apply_infilling(docs, config).select("doc_id", "output", "form")
    assert collect_sorted_tuples(
        restore(infilled_df, config), "doc_id", "restored"
    ) == collect_sorted_tuples(docs, "doc_id", "text")
    form_counts = Counter(row["form"] for row in collect_records(infilled_df))
    assert form_counts == approx({"plain": 1000, "psm": 500, "spm": 500}, rel=0.15)


def test_restore_returns_null_for_malformed_output(frame):
    malformed_rows = [
        ("<P>a<M>b", "psm"),
        ("<P>a<S>c<M>b", "spm"),
        ("x<P><S><M>", "psm"),
        ("a", "pms"),
    ]
    restored_df = restore(
        frame(
            "output string, form string",
            [*malformed_rows, (None, "plain"), ("a", None)],
        )
    )
    restored_hash = hash_pieces(col("output"), col("restored_pieces"))
    assert (
        collect_sorted_tuples(restored_df, "restored", restored_hash)
        == [(None, None)] * 6
    )


def test_empty_input_returns_no_rows(frame):
    assert collect_records(restore(apply_infilling(frame(DOCS_SCHEMA, [])))) == []


@pytest.mark.parametrize(
    "sentinels", [("p", "p", "s"), ("|p|", "|m|", "|s|"), ("", "m", "s")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)
