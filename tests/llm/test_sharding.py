from collections import Counter

import pyarrow.parquet as pq
import pytest

from fairline.llm.sharding import assign_shards, write_shards
from tests.helpers import collect_records, settings, collect_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    with_conflicting_columns,
)

SOURCES = ["web"] * 1900 + ["books"] * 700 + ["code"] * 70 + [None] * 140
ROWS = [
    (n, f"text {n % 9}", "ka", source) for n, source in enumerate(SOURCES)
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def assigned(frame):
    return collect_records(
        assign_shards(
            with_conflicting_columns(frame(DOCS_SCHEMA, ROWS), "shard", "slot"), 7
        )
    )


def test_shards_are_balanced_with_contiguous_slots(assigned):
    assert_passed_through(assigned, ROWS)
    slots_by_shard = [
        sorted(row["slot"] for row in assigned if row["shard"] == n) for n in range(7)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert {len(slots) for slots in slots_by_shard} == {
        len(ROWS) // 7,
        len(ROWS) // 7 + 1,
    }


def test_shards_are_stratified_by_source_and_shuffled(assigned):
    counts = Counter((row["source"], row["shard"]) for row in assigned)
    for source, total in Counter(row[3] for row in ROWS).items():
        assert all(abs(counts[source, shard] - total / 7) < 3 for shard in range(7))
    assert len({row["shard"] for row in assigned if row["doc_id"] in range(60)}) == 7


def test_assignment_depends_on_seed_not_partitioning(frame, assigned):
    def collect_assignments(seed):
        reassigned = assign_shards(
            frame(DOCS_SCHEMA, ROWS[::-1]).repartition(3), 7, seed=seed
        )
        return set(collect_sorted_tuples(reassigned, "doc_id", "text", "shard", "slot"))

    baseline = {
        (row["doc_id"], row["text"], row["shard"], row["slot"]) for row in assigned
    }
    assert collect_assignments(0) == baseline != collect_assignments(1)


def test_fewer_rows_than_shards(frame):
    assert collect_sorted_tuples(
        assign_shards(frame(DOCS_SCHEMA, ROWS[:2]), 5), "shard", "slot"
    ) == [(0, 0), (2, 0)]
    assert collect_records(assign_shards(frame(DOCS_SCHEMA, []), 5)) == []


def test_small_shard_is_written_as_one_file_in_slot_order(frame, tmp_path):
    write_shards(assign_shards(frame(DOCS_SCHEMA, ROWS[:30]), 3), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(10))
    ] * 3


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(frame, spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            assign_shards(frame(DOCS_SCHEMA, ROWS[:400]), 2), f"{tmp_path}/shards"
        )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 2 and slots == list(range(200))
