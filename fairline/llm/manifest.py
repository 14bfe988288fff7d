"""Merkle manifest for a dataset: a single root hash and a short inclusion proof for each row.

Each group has its own tree with rows as leaves. The group roots (*subroots*) are the leaves of a
top-level tree. On each level with more than one node, every ``arity`` consecutive nodes (possibly
fewer at the end) form a parent: the SHA-256 of their concatenated lowercase hex digests.

Trees are stored as append-only logs in postorder, so a node directly follows its last child and
its position can be computed from the sizes of the preceding subtrees. This lets tasks build aligned
subtrees of the same log without coordination. The log needs no pointers, because the same formula
locates the siblings in a proof.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from fairline.llm.frames import SEGMENT_ROWS, AliasedFrame, columns
from fairline.operators.keyed import join_lookup
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Per-group trees are numbered from 0 in group sort order.
TOP_TREE_ID = -1
BUILDER_NODES = 4096
_NODE_SCHEMA = (
    "tree long, n_leaves long, level long, index long, position long, digest string"
)
_HEADER_SCHEMA = "root string, fields array<string>, arity int"
_TABLES = ("entries", "trees", "log")


@dataclass(frozen=True)
class Manifest:
    """Merkle manifest whose ``root`` covers the ``fields`` of all rows (None if there are no rows).

    - ``entries`` (doc_id, leaf, tree, index) maps each row to its leaf;
    - ``trees`` (tree, group, n_leaves, height, subroot) lists all trees, including the top-level one;
    - ``log`` (tree, position, digest) holds all nodes.
    """

    root: str | None
    fields: Sequence[str]
    arity: int
    entries: DataFrame
    trees: DataFrame
    log: DataFrame

    def write(self, path: str) -> None:
        """Write to a new directory. The header is written last so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        header = [(self.root, list(self.fields), self.arity)]
        self.log.sparkSession.createDataFrame(header, _HEADER_SCHEMA).coalesce(
            1
        ).write.json(f"{path}/head")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        header = spark.read.json(f"{path}/head", _HEADER_SCHEMA).first()
        return cls(*header, *[spark.read.parquet(f"{path}/{name}") for name in _TABLES])


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    group_by: str = "lang",
    arity: int = 8,
    builder_nodes: int = BUILDER_NODES,
) -> Manifest:
    """Hash every row, regardless of text length, and build Merkle trees over the digests.

    Groups are sorted bytewise and their leaves by ``doc_id``, both ascending with nulls first. Ties
    are broken by digest, and each duplicate row gets its own leaf. Null and empty values hash
    differently, and columns outside ``fields`` are not hashed. Empty input has no root.

    Only digests are shuffled. Regardless of group size, each subtree builder receives at most
    ``max(builder_nodes, arity)`` digests. ``builder_nodes`` does not affect the result.
    """
    if arity < 2:
        raise ValueError("A node must be able to have at least two children.")
    build_trees = partial(
        _build_trees,
        arity=arity,
        span=max(_tree_height(builder_nodes + 1, arity) - 1, 1),
    )
    hashed = materialize(
        docs.select("doc_id", struct(col(group_by)).alias("group"), leaf_digest(fields))
    )
    group_sizes = materialize(hashed.groupBy("group").agg(count("*").alias("n_leaves")))
    prefix_sum_exprs = {"tree": lit(1), "leaves_before": col("n_leaves")}
    groups = materialize(
        with_preceding_sums(group_sizes, [], ["group"], prefix_sum_exprs)
    )
    n_groups, max_leaves = groups.agg(count("*"), F.max("n_leaves")).first()

    sort_keys = ["group", "doc_id", "leaf"]
    ranked = with_preceding_sums(hashed, [], sort_keys, {"place": lit(1)}, SEGMENT_ROWS)
    leaf_index = (col("place") - col("leaves_before")).alias("index")
    entries = materialize(
        join_lookup(ranked, groups, ["group"]).select(
            "doc_id", "leaf", "tree", leaf_index, "n_leaves"
        )
    )
    group_nodes = build_trees(
        entries.withColumnRenamed("leaf", "digest"), max_leaves or 0
    )
    subroots = _select_roots(group_nodes, arity)
    top_leaf_cols = {
        "index": col("tree"),
        "tree": lit(TOP_TREE_ID),
        "n_leaves": lit(n_groups),
    }
    top_nodes = build_trees(subroots.withColumns(top_leaf_cols), n_groups)
    trees = materialize(
        subroots.unionByName(_select_roots(top_nodes, arity))
        .join(groups.select("tree", "group.*").toDF("tree", "group"), "tree", "left")
        .selectExpr("tree", "group", "n_leaves", "level AS height", "digest AS subroot")
    )
    root_row = trees.filter(col("tree") == TOP_TREE_ID).first()
    log = group_nodes.union(top_nodes).select("tree", "position", "digest")
    return Manifest(
        root_row and root_row.subroot,
        fields,
        arity,
        entries.drop("n_leaves"),
        trees,
        log,
    )


def verify_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row's current contents against the manifest. Adds:

    - ``leaf``, ``subroot`` and ``root``: the digests recorded in the manifest for the row;
    - ``proof``: the ``left`` and ``right`` siblings on each level, from the leaf up to the root;
    - ``folded_root``: the root recomputed from the row's current contents and the proof;
    - ``verified``: whether the recomputed root matches ``root``.

    Each row is matched to the first leaf with the same digest, falling back to the first with the
    same ``doc_id`` (null-safe). Unmatched rows fail verification and have only a ``root``. All rows
    are returned, other columns pass through, and empty input produces empty output.
    """
    first_entry = F.min(struct("tree", "index", "leaf"))
    null_safe_id = array("doc_id").cast("string")
    by_digest = manifest.entries.groupBy(col("leaf").alias("now")).agg(
        first_entry.alias("same")
    )
    by_id = manifest.entries.groupBy(null_safe_id.alias("named")).agg(
        first_entry.alias("namesake")
    )
    aliased = AliasedFrame(docs, named=null_safe_id, now=leaf_digest(manifest.fields))
    joined = join_lookup(aliased.rows, by_digest, ["now"], "left")
    joined = join_lookup(joined, by_id, ["named"], "left")
    with_entry = joined.withColumn("entry", coalesce("same", "namesake"))
    proof_rows = with_proofs(
        with_entry.select(*aliased.columns, "now", "entry.*"), manifest
    )
    recomputed = proof_rows.withColumn(
        "folded_root", compute_root_from_proof(col("now"), col("proof"))
    )
    expected_root = lit(manifest.root).cast("string")
    return aliased.restore(
        recomputed,
        **columns("leaf", "subroot"),
        root=expected_root,
        **columns("proof", "folded_root"),
        verified=coalesce(col("folded_root") == expected_root, lit(False)),
    )


def with_proofs(entries: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to rows that identify a leaf by ``tree`` and ``index``."""
    sibling_groups = materialize(_read_sibling_groups(manifest))
    is_top_tree = col("tree") == TOP_TREE_ID
    empty_proof = array().cast(
        "array<struct<left: array<string>, right: array<string>>>"
    )
    top_tree = manifest.trees.filter(is_top_tree).withColumn("proof", empty_proof)
    top_leaves = manifest.trees.filter(~is_top_tree).select(
        struct("*").alias("own"),
        lit(TOP_TREE_ID).alias("tree"),
        col("tree").alias("index"),
    )
    subroots = materialize(
        _build_proofs(top_leaves, top_tree, sibling_groups, manifest.arity).select(
            "own.*", "proof"
        )
    )
    return _build_proofs(entries, subroots, sibling_groups, manifest.arity)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(
        concat(*[coalesce(value, lit("-")) for value in length_prefixed]), 256
    ).alias("leaf")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["left"], node, step["right"]), 256)

    return aggregate(proof, leaf, hash_with_siblings)


def proof_siblings(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


def log_position(level: Column, index: Column, arity: int, height: int) -> Column:
    """Return a node's postorder position in a tree of ``n_leaves`` leaves, at most ``height`` high.

    The node's last leaf is preceded by the complete subtrees of every size formed by earlier
    leaves. From that leaf up to the node, the position advances by one per level.
    """
    last_leaf = (
        least((index + 1) * _subtree_leaf_count(level, arity), col("n_leaves")) - 1
    )
    return sum((_int_div(last_leaf, arity**power) for power in range(height)), level)


def _tree_height(n_leaves: int, arity: int) -> int:
    return next(height for height in range(64) if arity**height >= n_leaves)


def _subtree_leaf_count(level: Column, arity: int) -> Column:
    """Return the number of leaves in a full subtree rooted at ``level``."""
    powers = [
        lit(arity**power).cast("long") for power in range(_tree_height(2**63, arity))
    ]
    return get(array(*powers), level.cast("int"))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _select_roots(nodes: DataFrame, arity: int) -> DataFrame:
    return nodes.filter(_subtree_leaf_count(col("level"), arity) >= col("n_leaves"))


def _build_trees(
    leaves: DataFrame, most_leaves: int, arity: int, span: int
) -> DataFrame:
    """Build all tree nodes bottom-up from the leaves, adding ``span`` levels per pass."""
    height = _tree_height(most_leaves, arity)
    index = col("index")
    input_nodes = leaves.select(
        *[col(name).cast("long") for name in ("tree", "n_leaves")],
        lit(0).cast("long").alias("level"),
        index,
        log_position(lit(0), index, arity, height).cast("long").alias("position"),
        "digest",
    )
    tiers = []
    for level in range(0, height, span):
        with_builder_id = input_nodes.withColumn(
            "builder", _int_div(index, arity**span)
        )
        build_subtree = partial(_append_nodes, arity=arity, span=span)
        tier = with_builder_id.groupBy("tree", "builder").applyInArrow(
            lambda table: build_subtree(table), _NODE_SCHEMA
        )
        tiers.append(materialize(tier))
        input_nodes = tiers[-1].filter(col("level") == level + span)
    return reduce(DataFrame.union, tiers or [input_nodes])


def _append_nodes(given: pa.Table, arity: int, span: int) -> pa.Table:
    """Build one subtree's nodes in postorder, buffering pending sibling digests for each level."""
    nodes = given.drop_columns("builder").sort_by("index")
    log = []
    sibling_buffers = [[] for _ in range(span)]
    for node in nodes.to_pylist():
        if node["level"] == 0:
            log.append(node)
        for siblings in sibling_buffers:
            siblings.append(node["digest"])
            is_last_in_level = (node["index"] + 1) * arity ** node["level"] >= node[
                "n_leaves"
            ]
            is_root = is_last_in_level and node["index"] == 0
            if is_root or not (is_last_in_level or len(siblings) == arity):
                break
            node = node | {
                "level": node["level"] + 1,
                "index": node["index"] // arity,
                "position": node["position"] + 1,
                "digest": hashlib.sha256("".join(siblings).encode()).hexdigest(),
            }
            log.append(node)
            siblings.clear()
    return pa.Table.from_pylist(log, nodes.schema)


def _read_sibling_groups(manifest: Manifest) -> DataFrame:
    """Return each parent's ordered child digests as ``run``, looked up in the log by position.

    Each node is derived from its first leaf, so no single task has to enumerate a whole tree.
    """
    arity = manifest.arity
    level = col("level")
    index = col("index")
    max_height = manifest.trees.agg(F.max("height")).first()[0] or 0
    subroots = manifest.trees.filter(col("tree") != TOP_TREE_ID).select(
        lit(TOP_TREE_ID), "tree"
    )
    leaves = manifest.entries.select("tree", "index").union(subroots)
    tree_sizes = manifest.trees.filter(col("height") > 0).select(
        "tree", "n_leaves", "height"
    )
    children = (
        join_lookup(leaves, tree_sizes, ["tree"])
        .withColumn("level", explode(sequence(lit(0), col("height") - 1)))
        .filter(index % _subtree_leaf_count(level, arity) == 0)
        .withColumn("index", _int_div(index, _subtree_leaf_count(level, arity)))
        .withColumn("position", log_position(level, index, arity, max_height))
    )
    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    return (
        children.join(manifest.log, ["tree", "position"])
        .groupBy(
            "tree", (level + 1).alias("level"), _int_div(index, arity).alias("node")
        )
        .agg(ordered_digests.alias("run"))
    )


def _build_proofs(
    target_leaves: DataFrame, roots: DataFrame, sibling_groups: DataFrame, arity: int
) -> DataFrame:
    """Build proofs for ``target_leaves`` top-down, extending each root's ``proof`` level by level.

    Each sibling group joins to one row, which avoids the skew of a bottom-up lookup where every
    leaf joins to the topmost group. Sibling leaves share all but the leaf-level step, so only one
    proof per sibling group is shuffled.
    """

    def extend_proof(child_pos: Column) -> Column:
        left = F.slice("run", 1, child_pos)
        right = F.slice("run", child_pos + 2, arity)
        return concat(array(struct(left.alias("left"), right.alias("right"))), "proof")

    def join_child_digests(nodes: DataFrame, level: int) -> DataFrame:
        level_roots = roots.filter(greatest("height", lit(1)) == level).select(
            *nodes.columns
        )
        level_groups = sibling_groups.filter(col("level") == level).drop("level")
        return nodes.union(level_roots).join(level_groups, ["tree", "node"], "left")

    roots = roots.withColumn("node", lit(0).cast("long"))
    nodes = roots.select("tree", "node", "subroot", "proof").limit(0)
    for level in range(roots.agg(F.max("height")).first()[0] or 0, 1, -1):
        children = join_child_digests(nodes, level).select("*", posexplode("run"))
        child_cols = {
            "node": col("node") * arity + col("pos"),
            "proof": extend_proof(col("pos")),
        }
        nodes = children.withColumns(child_cols).select(*nodes.columns)
    with_parent = target_leaves.withColumn("node", _int_div(col("index"), arity))
    with_parent = join_lookup(
        with_parent, join_child_digests(nodes, 1), ["tree", "node"], "left"
    )
    leaf_proof = extend_proof((col("index") % arity).cast("int"))
    proof = when(col("run").isNull(), col("proof")).otherwise(leaf_proof)
    return with_parent.withColumn("proof", proof).drop("node", "run")
