"""Validate the built-in jobs on the sample tables against SQL, brute force or held-out labels."""

import zlib
from collections import Counter

import pytest

from fairline.llm import queries
from tests.comparison import assert_same_rows, run_queries, run_sql
from tests.helpers import data_dir
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import read_sample_table

JOBS = (
    queries.document_languages,
    queries.similar_documents,
    queries.token_round_trip,
    queries.repeated_passages,
    queries.document_quality,
    queries.source_mix,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.infilling_round_trip,
)


@pytest.fixture(scope="module")
def result(spark):
    futures = run_queries(spark, JOBS, data_dir("sf0.01"))
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def per_document(result):
    """Return a function that joins a job's output to the input documents on doc_id."""

    def join_documents(job):
        output_rows = result(job).sort_by("doc_id").to_pylist()
        docs = read_sample_table("documents")
        docs.sort(key=lambda doc: doc["doc_id"])
        assert [row["doc_id"] for row in output_rows] == [doc["doc_id"] for doc in docs]
        return [doc | row for doc, row in zip(docs, output_rows)]

    return join_documents


def test_source_mix(result):
    expected = run_sql(queries.SOURCE_TARGETS_SQL, data_dir("sf0.01"))
    assert_same_rows(result(queries.source_mix).select(expected.column_names), expected)
    for _, rows in result(queries.source_mix).to_pandas().groupby("source"):
        assert abs(rows["taken"].sum() - rows["target"].max()) < rows["size"].max()
        assert (rows["taken"] <= 2 * rows["size"]).all()


def test_document_languages(per_document):
    rows = per_document(queries.document_languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(correct) >= 0.98 * len(correct)


def test_url_verdicts(result):
    urls = {page["page_id"]: page["url"] for page in read_sample_table("pages")}
    rows = result(queries.url_verdicts).to_pylist()
    assert sorted(row["page_id"] for row in rows) == sorted(urls)
    assert all(f"://{row['host']}{row['path']}" in urls[row["page_id"]] for row in rows)
    matched_rules = {(row["rule"], row["verdict"]) for row in rows if row["rule"]}
    assert matched_rules == {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }


def test_document_quality(per_document):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_table("labels")}
    held_out = [
        row for row in per_document(queries.document_quality) if row["held_out"]
    ]
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in held_out
        if row["doc_id"] in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_similar_documents(per_document):
    rows = per_document(queries.similar_documents)
    expected = brute_force.compute_components_and_degrees(
        [(row["doc_id"], row["text"]) for row in rows]
    )
    assert [(row["class_id"], row["n_links"]) for row in rows] == expected


def test_nearest_embeddings(result):
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, data_dir("sf0.01"))
    assert_same_rows(result(queries.nearest_embeddings), expected)


def test_repeated_passages(per_document):
    rows = per_document(queries.repeated_passages)
    expected = brute_force.find_duplicate_spans(
        [(row["doc_id"], row["text"]) for row in rows], 50
    )
    for row, spans in zip(rows, expected):
        assert row["n_bytes"] == len(row["text"].encode())
        assert (row["n_spans"], row["n_removed"]) == (
            len(spans),
            sum(end - start for start, end in spans),
        )
        assert row["kept_sha256"] == sha256(
            brute_force.remove_spans(row["text"], spans)
        )


def test_token_round_trip(per_document):
    encode = brute_force.build_reference_encoder(queries.load_multilingual_ranks())
    for row in per_document(queries.token_round_trip):
        ids = encode(row["text"])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)).encode())
        assert row["decoded_sha256"] == sha256(row["text"].encode())


def test_document_shards(per_document):
    rows = per_document(queries.document_shards)
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(
        range(40), len(rows) // 40
    )
    for row in rows:
        data = row["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))


def test_benchmark_overlap(result):
    actual = result(queries.benchmark_overlap)
    assert_same_rows(actual, run_sql(queries.BENCHMARK_OVERLAP_SQL, data_dir("sf0.01")))
    assert set(actual["contaminated"].to_pylist()) == {True, False}


def test_infilling_round_trip(result):
    expected = run_sql(queries.INFILLING_ROUND_TRIP_SQL, data_dir("sf0.01"))
    assert_same_rows(result(queries.infilling_round_trip), expected)
