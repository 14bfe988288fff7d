import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairline.llm.bit_slices import (
    read_values,
    slice_columns,
    to_bitmap,
    top_rows,
    weighted_sums,
)
from fairline.llm.search import PASS_BYTES, build_index, search
from tests.helpers import INF, NAN, records, tuples
from tests.llm.corpus import with_clashes

VECTORS = "vec_id long, embedding array<double>"


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 2**32), st.integers(1, 140), st.sampled_from([0, 1, 2, 128, 2**28])
)
def test_bitmap_arithmetic_finds_the_highest_inner_products(seed, n_rows, largest):
    draw = np.random.default_rng(seed)
    rows, weights = (draw.integers(-largest, largest + 1, (n, 4)) for n in (n_rows, 3))
    eligible = draw.random((3, n_rows)) < 0.8
    products = weights @ rows.T
    scores = weighted_sums(slice_columns(rows), weights)
    queries, chosen = top_rows(scores, to_bitmap(eligible), 5)
    assert list(read_values(scores, queries, chosen)) == list(products[queries, chosen])
    for query in range(3):
        best = [
            row
            for row in np.argsort(-products[query], kind="stable")
            if eligible[query, row]
        ]
        assert list(chosen[queries == query]) == sorted(best[:5])


def test_scores_beyond_64_bits_are_refused():
    huge = np.full((1, 2), 2**40)
    with pytest.raises(OverflowError):
        weighted_sums(slice_columns(huge), huge)


@pytest.mark.parametrize(("block_rows", "pass_bytes"), [(70, PASS_BYTES), (15, 1500)])
def test_search_over_many_blocks_equals_brute_force(frame, block_rows, pass_bytes):
    """The small limit takes several passes, and one query alone exceeds it."""
    draw = random.Random(1)
    usable = [(n, [draw.uniform(-1, 1) for _ in range(6)]) for n in range(200)]
    usable += [(n, [0.9] * 6) for n in range(200, 300)]
    usable += [usable[10], (20, [1.0, -1.0]), (300, []), (310, [-40.5] * 300)]
    unusable = [
        (None, [9.0]),
        (400, None),
        (410, [9.0, None]),
        (420, [NAN]),
        (430, [-INF]),
    ]
    vectors = with_clashes(frame(VECTORS, usable + unusable), "score", "query_id")
    index = build_index(vectors, block_rows=block_rows)
    queries = vectors.filter("vec_id % 10 = 0 OR vec_id IS NULL")
    found = search(index, queries, 4, block_rows=12, pass_bytes=pass_bytes)

    whole = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in usable
    ]
    expected = []
    for query_id, query in {row for row in whole if row[0] % 10 == 0}:
        others = [
            (-sum(map(int.__mul__, query, row)), n) for n, row in whole if n != query_id
        ]
        best = enumerate(sorted(others)[:4], start=1)
        expected += [
            (query_id, rank, vec_id, -negated) for rank, (negated, vec_id) in best
        ]
    assert tuples(found) == sorted(expected)


def test_the_repeats_of_one_row_do_not_swell_a_block(frame):
    index = build_index(
        frame(VECTORS, [(1, [1.0])] * 900 + [(2, [2.0])]), block_rows=100
    )
    sizes = [len(block["vec_ids"]) for block in records(index.blocks)]
    assert sum(sizes) == 901 and max(sizes) <= 100
    found = tuples(search(index, frame(VECTORS, [(0, [1 / 256])]), 3))
    assert found == [(0, 1, 2, 512), (0, 2, 1, 256), (0, 3, 1, 256)]


def test_fewer_rows_than_asked_for(frame):
    two = frame(VECTORS, [(1, [1.0]), (2, [-0.001])])
    none = frame(VECTORS, [])
    index = build_index(two)
    assert tuples(search(index, two, 5)) == [(1, 1, 2, -256), (2, 1, 1, -256)]
    assert (
        records(search(index, none, 5))
        == records(search(build_index(none), two, 5))
        == []
    )
