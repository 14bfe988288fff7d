import numpy as np
import pyarrow as pa
import pytest

from fairline.llm.blocks import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    PartitionedCorpus,
    Request,
    choose_radix,
    distinct_items,
)
from fairline.llm.bpe import encode
from fairline.llm.parcels import pack, unpack
from fairline.llm.repeats import remove_repeats
from tests.helpers import collect_records
from tests.llm.brute_force import (
    build_reference_encoder,
    find_duplicate_spans,
    remove_spans,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    generate_prose,
    with_conflicting_columns,
)

BLOCK_BYTES = 10_000
# Skewed input: two duplicated rows each make up a third of the table, and one has a null id.
ROWS = [
    *[(n, generate_prose(n, 20), "ka", "web") for n in range(200)],
    *[(150, generate_prose(3, 20) + generate_prose(160, 20), "ka", "web")] * 200,
    *[(None, generate_prose(900, 20), None, None)] * 200,
]


@pytest.fixture(scope="module")
def docs(frame):
    return with_conflicting_columns(frame(DOCS_SCHEMA, ROWS), "all", "one")


def test_duplicate_rows_are_distributed_across_blocks(docs, frame):
    def count_rows(block):
        return {"n_rows": pa.array([len(block.texts)] * len(block.texts))}

    actual = collect_records(
        PartitionedCorpus(docs, BLOCK_BYTES).finish(
            frame(MESSAGE_SCHEMA, []), count_rows, "n_rows long"
        )
    )
    assert_passed_through(actual, ROWS)
    assert max(row["n_rows"] for row in actual) < 80


def test_span_deduplication_ignores_copies_of_same_row_across_blocks(docs):
    actual = collect_records(remove_repeats(docs, block_bytes=BLOCK_BYTES))
    assert_passed_through(actual, ROWS)
    expected_spans = find_duplicate_spans(
        [(row["doc_id"], row["text"]) for row in actual], 50
    )
    for row, spans in zip(actual, expected_spans):
        assert row["kept_bytes"] == remove_spans(row["text"], spans)


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3])
def test_encodes_every_duplicate_row_across_blocks(docs, fan_out):
    ranks = {bytes([value]): value for value in range(256)} | {b"ka": 256, b" ka": 257}
    actual = collect_records(
        encode(docs, ranks, block_bytes=BLOCK_BYTES, fan_out=fan_out)
    )
    assert_passed_through(actual, ROWS)
    reference_encoder = build_reference_encoder(ranks)
    assert all(row["ids"] == reference_encoder(row["text"]) for row in actual)


def test_pack_unpack_round_trips_items_and_offsets():
    items = pa.record_batch(
        {
            "small": np.array([0, 1, 2, 255], np.int64),
            "signed": np.array([-(2**63), -1, 0, 2**63 - 1]),
            "word": pa.array(
                [b"", b"\x00\xff", b"a" * 70_000, b"b"], pa.large_binary()
            ),
            "ids": pa.array([[], [70_000, 1], [], [2]], pa.list_(pa.int32())),
        }
    )
    unpacked, offsets = unpack(pack(items, np.array([0, 1, 1, 4])))
    assert unpacked.equals(items)
    assert list(offsets) == [0, 1, 1, 4]
    packed_slices = [
        pack(items[part], np.array([0, 2])) for part in (slice(2), slice(2, 4))
    ]
    assert unpack(pa.concat_arrays(packed_slices))[0].equals(items)


def test_level_count_grows_logarithmically_with_block_count():
    actual = [
        choose_radix(n_blocks, FAN_OUT)
        for n_blocks in (1, 256, 257, 65_536, 12_500_000)
    ]
    assert actual == [(1, 1), (256, 1), (17, 2), (256, 2), (233, 3)]
    with pytest.raises(ValueError):
        choose_radix(5, 1)


def test_hot_key_occurrences_per_group_are_bounded_by_fan_out(frame):
    docs = frame("doc_id long, text string", [(n, "") for n in range(500)])
    corpus = PartitionedCorpus(docs, block_bytes=1200, fan_out=3)
    n_buckets = corpus.count

    def build_request(block):
        doc_ids = block.doc_ids.to_numpy()
        keys = np.append(-1, doc_ids[np.argsort(doc_ids % n_buckets, kind="stable")])
        counts = {
            "n_rows": np.where(keys < 0, len(doc_ids), 1),
            "most_met": np.ones_like(keys),
        }
        buckets = np.maximum(keys, 0) % n_buckets
        return Request(pa.record_batch({"bucket": buckets, "key": keys, **counts}))

    def aggregate_by_key(items):
        distinct, inverse_indices = distinct_items(
            items.select(["bucket", "key"]), "key"
        )
        n_rows = np.bincount(inverse_indices, items["n_rows"].to_numpy()).astype(
            np.int64
        )
        max_fan_in = np.bincount(inverse_indices)
        np.maximum.at(max_fan_in, inverse_indices, items["most_met"].to_numpy())
        aggregated = distinct.append_column("n_rows", pa.array(n_rows))
        return (
            aggregated.append_column("most_met", pa.array(max_fan_in)),
            inverse_indices,
        )

    def get_hot_key_stats(block):
        assert block.answers["key"].equals(build_request(block).items["key"])
        hot_key_indices = np.zeros(len(block.texts), int)
        return {
            name: block.answers[name].take(hot_key_indices)
            for name in ("n_rows", "most_met")
        }

    responses = corpus.ask(build_request, aggregate_by_key, lambda items: items)
    actual = collect_records(
        corpus.finish(responses, get_hot_key_stats, "n_rows long, most_met long")
    )
    assert n_buckets >= 27
    assert [(row["n_rows"], row["most_met"]) for row in actual] == [(500, 3)] * 500
