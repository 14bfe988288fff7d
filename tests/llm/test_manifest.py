import pytest

from fairline.llm.manifest import (
    DEFAULT_FIELDS,
    TOP_TREE_ID,
    Manifest,
    build_manifest,
    verify_rows,
)
from tests.helpers import collect_by_key, collect_records, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passed_through,
    make_edge_case_rows,
    with_conflicting_columns,
)

SCHEMA = f"{DOCS_SCHEMA}, n_chars long"
# A single leaf, full and overflowing levels, and keys that sort differently in UTF-8 and UTF-16.
GROUP_SIZES = {
    None: 3,
    "": 1,
    "Z": 8,
    "a": 9,
    "b": 64,
    "c": 65,
    "d": 2,
    "￮": 27,
    "🙂": 700,
}
ROWS = [
    (7 * n - 100, f"Text {n} é", lang, "web", n)
    for n, lang in enumerate(
        lang for lang, size in GROUP_SIZES.items() for _ in range(size)
    )
]


def postorder(levels, arity, level, index=0):
    children = range(len(levels[level - 1]) if level else 0)[
        index * arity : (index + 1) * arity
    ]
    descendants = [
        node
        for child in children
        for node in postorder(levels, arity, level - 1, child)
    ]
    return [*descendants, levels[level][index]]


def assert_proofs_valid(actual, arity=8):
    trees, proofs = brute_force.build_merkle_forest(actual, arity)
    for row in actual:
        assert row["leaf"] == brute_force.hash_leaf(
            *[row[name] for name in DEFAULT_FIELDS]
        )
        assert (row["subroot"], row["proof"]) == proofs[row["leaf"]]
        assert row["verified"] and row["folded_root"] == row["root"] == trees[-1][-1][0]


@pytest.mark.parametrize(("arity", "builder_nodes"), [(8, 4096), (8, 1), (3, 30)])
def test_log_stores_trees_in_postorder_and_all_proofs_verify(
    frame, arity, builder_nodes
):
    docs = frame(SCHEMA, ROWS).repartition(3)
    manifest = build_manifest(docs, arity=arity, builder_nodes=builder_nodes)
    trees, _ = brute_force.build_merkle_forest(collect_records(docs), arity)
    assert collect_sorted_tuples(manifest.log) == [
        (tree_id, position, digest)
        for tree_id in range(TOP_TREE_ID, len(GROUP_SIZES))
        for position, digest in enumerate(
            postorder(trees[tree_id], arity, len(trees[tree_id]) - 1)
        )
    ]
    actual = collect_records(verify_rows(docs, manifest))
    assert len(actual) == len(ROWS)
    assert_proofs_valid(actual, arity)


def test_persisted_manifest_detects_modified_and_unknown_rows(spark, frame, tmp_path):
    build_manifest(frame(SCHEMA, ROWS[:30])).write(f"{tmp_path}/manifest")
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    # Deliberately modify the text, the group key, and the boundary between two fields.
    modified_rows = [
        (ROWS[5][0], "text 5 é", *ROWS[5][2:]),
        (*ROWS[0][:2], "", *ROWS[0][3:]),
        (*ROWS[20][:2], "ba", "we", 20),
    ]
    unknown_row = (1, "new", "a", "web", 3)
    actual = collect_by_key(
        verify_rows(frame(SCHEMA, [*modified_rows, unknown_row, ROWS[9]]), manifest),
        "doc_id",
    )
    assert [doc_id for doc_id, row in actual.items() if row["verified"]] == [ROWS[9][0]]
    assert [actual[1][name] for name in ("leaf", "proof", "folded_root")] == [None] * 3
    for doc_id, *_ in modified_rows:
        row = actual[doc_id]
        recomputed_leaf = brute_force.hash_leaf(*[row[name] for name in DEFAULT_FIELDS])
        assert brute_force.fold(row["leaf"], row["proof"]) == manifest.root
        assert brute_force.fold(recomputed_leaf, row["proof"]) == row["folded_root"]


def test_every_edge_case_row_has_a_leaf(frame):
    docs = with_conflicting_columns(
        frame(SCHEMA, make_edge_case_rows()), "leaf", "tree", "index", "group", "proof"
    )
    manifest = build_manifest(docs)
    actual = collect_records(verify_rows(docs, manifest))
    assert manifest.entries.count() == len(make_edge_case_rows())
    assert_proofs_valid(actual)
    assert_passed_through(
        [row | {"root": "root"} for row in actual], make_edge_case_rows()
    )


def test_root_is_leaf_for_single_row_and_none_for_empty_input(frame):
    single_row_df = frame(SCHEMA, ROWS[:1])
    [row] = collect_records(verify_rows(single_row_df, build_manifest(single_row_df)))
    assert (
        row["leaf"] == row["subroot"] == row["root"]
        and row["proof"] == []
        and row["verified"]
    )
    empty_manifest = build_manifest(single_row_df.limit(0))
    assert (
        empty_manifest.root is None
        and collect_records(verify_rows(single_row_df.limit(0), empty_manifest)) == []
    )
    assert collect_sorted_tuples(
        verify_rows(single_row_df, empty_manifest), "verified"
    ) == [(False,)]
