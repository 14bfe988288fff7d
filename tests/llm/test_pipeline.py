import math
from collections import Counter

import pytest

import corpus_pipeline
from fairline.llm.quality import score_quality
from fairline.llm.queries import QUALITY_THRESHOLD, train_quality_model
from fairline.sources.scratch import materialize
from tests.helpers import data_dir, collect_records
from tests.llm.brute_force import (
    find_duplicate_spans,
    sha256,
    allocate_source_targets,
    remove_spans,
    split_words,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = f"{DOCS_SCHEMA}, n_chars long"


def count_documents(records: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in records
    )


@pytest.fixture(scope="module")
def odd_rows_after(spark, frame):
    docs = frame(SCHEMA, make_edge_case_rows())
    return lambda name: count_documents(
        collect_records(STAGES[name](spark, docs, data_dir("sf0.001")))
    )


def test_each_stage_output_propagates_downstream(spark):
    input_dir, outputs = data_dir("sf0.001"), {}
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, stage in STAGES.items():
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, input_dir))
        outputs[name] = collect_records(docs)

    accepted_ids = {row["doc_id"] for row in outputs["quality"]}
    labels = read_sample_table("labels", "sf0.001")
    assert sum(
        (row["doc_id"] in accepted_ids) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)

    deduplicated = {row["doc_id"]: row["text"] for row in outputs["near_duplicates"]}
    assert deduplicated.keys() < accepted_ids and len(
        set(deduplicated.values())
    ) == len(outputs["near_duplicates"])

    cleaned = {row["doc_id"]: row["text"] for row in outputs["repeated_passages"]}
    assert (
        0
        < sum(text != deduplicated[doc_id] for doc_id, text in cleaned.items())
        < len(cleaned)
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in outputs["repeated_passages"]
    )

    copy_counts = Counter(
        (row["doc_id"], sha256(row["text"].encode())) for row in outputs["source_mix"]
    )
    assert set(copy_counts.values()) == {1, 2}
    assert all(row["text"] == cleaned[row["doc_id"]] for row in outputs["source_mix"])

    for tokens in (
        outputs["tokens"],
        collect_records(corpus_pipeline.run(spark, input_dir)),
    ):
        assert (
            Counter((row["doc_id"], row["decoded_sha256"]) for row in tokens)
            == copy_counts
        )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, frame, name):
    docs = with_conflicting_columns(
        frame(SCHEMA, make_edge_case_rows()),
        "score",
        "size",
        "removed",
        "kept_text",
        "ids",
    )
    result = STAGES[name](spark, docs, data_dir("sf0.001"))
    actual = collect_records(result)
    assert actual
    if name == "tokens":
        expected = [
            (row[0], sha256((row[1] or "").encode())) for row in make_edge_case_rows()
        ]
        assert Counter(
            (row["doc_id"], row["decoded_sha256"]) for row in actual
        ) == Counter(expected)
    else:
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == column
            for row in actual
            for column in (*CONFLICTING_COLUMNS, "removed")
        )
    assert (
        collect_records(STAGES[name](spark, frame(SCHEMA, []), data_dir("sf0.001")))
        == []
    )


def test_quality_stage_drops_edge_cases_with_low_scores_or_no_words(
    spark, frame, odd_rows_after
):
    model = train_quality_model(spark, data_dir("sf0.001"))
    scored = collect_records(score_quality(frame(SCHEMA, make_edge_case_rows()), model))
    accepted = [
        row
        for row in scored
        if row["score"] >= QUALITY_THRESHOLD and split_words(row["text"])
    ]
    assert odd_rows_after("quality") == count_documents(accepted)


def test_near_duplicates_stage_deduplicates_blank_and_repeated_rows(odd_rows_after):
    edge_cases = make_edge_case_rows()
    assert odd_rows_after("near_duplicates") == Counter(
        edge_cases[n] for n in (0, 3, 4, 5, 6, 8, 9)
    )


def test_repeated_passages_stage_removes_only_spans_seen_in_lower_ids(odd_rows_after):
    edge_cases = make_edge_case_rows()
    expected = Counter()
    for (doc_id, text, *rest), spans in zip(
        edge_cases, find_duplicate_spans([row[:2] for row in edge_cases], 50)
    ):
        remaining_text = remove_spans(text, spans).decode() if spans else text
        if remaining_text or not spans:
            expected[doc_id, remaining_text, *rest] += 1
    assert (
        odd_rows_after("repeated_passages") == expected
        and expected.total() == len(edge_cases) - 1
    )


def test_source_mix_stage_samples_edge_cases_at_their_source_rate(odd_rows_after):
    input_counts = Counter(make_edge_case_rows())
    sizes = Counter()
    output_counts = odd_rows_after("source_mix")
    for _, text, _, source in input_counts.elements():
        sizes[source] += len(split_words(text))
    targets = allocate_source_targets(sizes, (5, 2, 1), 1.5, 2)
    assert output_counts.keys() <= input_counts.keys()
    for row, n_input in input_counts.items():
        sampling_rate = targets[row[3]] / sizes[row[3]]
        assert (
            n_input * math.floor(sampling_rate)
            <= output_counts[row]
            <= n_input * math.ceil(sampling_rate)
        )


def test_drops_documents_emptied_by_passage_removal(spark, frame):
    passage = generate_prose(1, 60)
    rows = [(1, passage), (2, passage[20:200]), (3, f"«{passage}»"), (4, ""), (5, None)]
    cleaned = corpus_pipeline.cut_repeated_passages(
        spark, frame(SCHEMA, rows), data_dir("sf0.001")
    )
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_records(cleaned)
    }
    assert actual == {
        1: (passage, len(passage)),
        3: ("«»", 2),
        4: ("", 0),
        5: (None, None),
    }
