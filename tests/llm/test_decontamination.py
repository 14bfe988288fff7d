import random
import re

import pytest

from fairline.llm import decontamination
from fairline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import collect_by_key, collect_records, settings
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
# All benchmark items and documents in these tests are synthetic.
QUESTION = "Which of the 12 Émigrés first crossed the river, and in what year was it?"


def assert_matches_brute_force(actual, items, **match_options):
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["hit_spans"]]
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))
        hit_positions = [position for span in spans for position in range(*span)]
        expected = brute_force.contamination(row["text"], items, **match_options)
        assert (row["n_words"], hit_positions, row["item_ids"]) == expected and row[
            "n_hit"
        ] == len(hit_positions)


def generate_random_text(rng, max_words):
    return " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, max_words)))


def test_matches_ten_grams_ignoring_ascii_case_and_punctuation(frame):
    texts = [
        f"Quiz: {QUESTION} Nobody knows.",
        "OF-THE_12 Émigrés\nFIRST crossed (the) river and in",
        "of the 12 Émigrés first crossed the river and",
        "of the 12 émigrés first crossed the river and in",
        "Yes or no, yes OR no?",
    ]
    items = frame(ITEMS_SCHEMA, [(10, QUESTION), (9, QUESTION[6:]), (3, "yes or no")])
    actual = collect_by_key(
        find_contamination(frame(DOCS_SCHEMA, enumerate(texts)), items), "doc_id"
    )
    assert [(actual[n]["n_hit"], actual[n]["item_ids"]) for n in range(5)] == [
        (15, ["10", "9"]),
        (10, ["10", "9"]),
        (0, []),
        (0, []),
        (6, ["3"]),
    ]
    assert actual[0]["hit_spans"] == [{"start": 1, "end": 16}]


@pytest.mark.parametrize(
    ("size", "shingle", "share", "broadcast_bytes"),
    [(10, 5, 1.0, 1 << 20), (6, 2, 1.0, 0), (8, 1, 0.75, 1 << 20), (9, 3, 0.5, 0)],
)
def test_matches_brute_force_on_three_word_vocabulary(
    spark, frame, size, shingle, share, broadcast_bytes
):
    rng = random.Random(size)
    items = [(n, generate_random_text(rng, 16)) for n in range(10)] + [
        (10, "c c"),
        (11, "b c b c"),
    ]
    docs = frame(DOCS_SCHEMA, [(n, generate_random_text(rng, 60)) for n in range(80)])
    config = MatchConfig(size, shingle, share, broadcast_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_records(
            find_contamination(docs, frame(ITEMS_SCHEMA, items), config)
        )
    assert len(actual) == 80
    assert_matches_brute_force(actual, items, size=size, shingle=shingle, share=share)


def test_handles_edge_case_documents_and_benchmark_items(frame):
    rows = make_edge_case_rows()
    long_text = generate_prose(90_003, 50_000)
    duplicate_text = generate_prose(90_006, 40)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text[-90:]),
        (None, generate_prose(90_008, 11)),
    ]
    items += [
        (5, duplicate_text[:80]),
        (5, duplicate_text[:80]),
        (5, generate_prose(90_004, 11, "жи")),
    ]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "n_words", "n_hit", "item_ids", "window", "words"
    )
    actual = collect_records(
        find_contamination(
            docs,
            with_conflicting_columns(frame(ITEMS_SCHEMA, items), "window", "words"),
        )
    )
    assert_passed_through(actual, rows)
    assert_matches_brute_force(actual, items)
    assert sum(row["n_hit"] > 0 for row in actual) == 6


def test_empty_corpus_or_benchmark_yields_no_matches(frame):
    docs = frame(DOCS_SCHEMA, [(1, QUESTION)])
    items = frame(ITEMS_SCHEMA, [(1, QUESTION)])
    assert collect_records(find_contamination(docs.limit(0), items)) == []
    [row] = collect_records(find_contamination(docs, items.limit(0)))
    assert (row["n_words"], row["n_hit"], row["hit_spans"], row["item_ids"]) == (
        15,
        0,
        [],
        [],
    )


def test_common_phrase_adds_no_candidates_and_plans_have_no_python_udfs(
    frame, monkeypatch
):
    plans, candidate_counts = [], []
    original_materialize = decontamination.materialize
    original_verify = decontamination._verified

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    common_phrase = "which of the following is true of every single"
    docs = frame(DOCS_SCHEMA, [(n, f"{common_phrase} thing{n}") for n in range(300)])
    result_df = materialize_spy(
        find_contamination(docs, frame(ITEMS_SCHEMA, [(1, f"{common_phrase} thing7")]))
    )
    assert [row["doc_id"] for row in collect_records(result_df.where("n_hit > 0"))] == [
        7
    ]
    assert candidate_counts == [1]
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans))


def test_drop_contaminated_leaves_remaining_rows_unchanged(frame):
    rows = [
        (1, QUESTION, "en", "web"),
        (2, f"{generate_prose(2, 200)} {QUESTION}", None, "web"),
    ]
    rows += [(3, generate_prose(3, 30), "ka", None), (None, None, None, None)]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows), "n_hit")
    items = frame(ITEMS_SCHEMA, [(1, QUESTION)])
    for max_share, expected_rows in ((0.0, rows[2:]), (0.1, rows[1:])):
        result_df = drop_contaminated(docs, items, max_share=max_share)
        assert result_df.dtypes == docs.dtypes
        assert_passed_through(collect_records(result_df), expected_rows)


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 11}, {"shingle_words": 0}, {"containment": 0}]
)
def test_rejects_invalid_match_config(wrong):
    with pytest.raises(ValueError):
        MatchConfig(**wrong)
