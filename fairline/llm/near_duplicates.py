"""Near-duplicate detection using a Jaccard similarity self-join on word shingle sets.

1. Deduplicate identical texts and compute a MinHash sketch for each text's shingle set.
2. Partition the sets into buckets of likely matches with the Chosen Path algorithm.
3. Compare all pairs in each bucket, splitting large buckets into tiles. Sketches select clusters
   of candidates, which are then verified against the full shingle sets.
4. Group the resulting links into connected components.

Pairs are never shuffled. Each pair is evaluated only in the first bucket its sets share, so a tile
only needs to emit a link count per member and a spanning forest.

Counting links requires every pair in a cluster, but finding the cluster does not. When only
clusters are needed, each slice of a large bucket is first searched independently, which connects
near duplicates at linear cost. Only sets that are still in different components are then compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from fairline.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    portions,
    struct_array,
)
from fairline.llm.chosen_path import MIN_LOAD, ChosenPathConfig, build_leaf_buckets
from fairline.llm.components import connected_components
from fairline.llm.frames import (
    CHUNK_BYTES,
    AliasedFrame,
    columns,
    release_memory,
    text_or_empty,
    text_udf,
    with_group_aggregates,
)
from fairline.llm.shingles import (
    label_components,
    minhash_signatures,
    count_pairwise_overlaps,
    shingle_sets,
)
from fairline.operators.keyed import join_lookup
from fairline.sources.scratch import materialize

TILE_KEYS = ("bucket", "low_slice", "high_slice")
# Number of large buckets per set used in the initial within-slice pass. Only affects performance.
INITIAL_SLICES = 3


def cluster_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_links`` and ``class_id`` columns.

    Two rows are linked if the Jaccard similarity of their shingles meets the threshold. Each link
    is verified against the full texts and is found with probability at least ``settings.recall``.
    ``class_id`` is the minimum ``doc_id`` in the row's connected component.

    Words are split on ASCII whitespace and lowercased. A text shorter than the shingle size yields
    one shingle of all its words, so null, empty and blank texts are duplicates of each other.
    Identical rows are linked like any other duplicates. ``class_id`` is null only if every
    ``doc_id`` in the cluster is null, and clusters share a ``class_id`` only if ``doc_id`` is not
    unique. Other columns pass through, and empty input produces empty output.
    """
    aliased = AliasedFrame(docs, digest=_text_digest())
    similarity_join = SimilarityJoin(docs, settings)
    clusters = similarity_join.classes(similarity_join.all_links()).withColumn(
        "class_id", col("leader.doc_id")
    )
    return aliased.restore(
        aliased.rows.join(clusters, "digest"), **columns("class_id", "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing one with the minimum ``doc_id``.

    Finds the same clusters as ``cluster_near_duplicates``, but skips comparisons between sets
    already known to be in the same cluster.
    """
    aliased = AliasedFrame(docs, leader=_row_key())
    similarity_join = SimilarityJoin(docs, settings)
    clusters = similarity_join.classes(similarity_join.spanning_links())
    representatives = clusters.filter(col("leader.digest") == col("digest"))
    representative_rows = aliased.rows.join(representatives, "leader", "left_semi")
    tiebreak_cols = [
        column
        for column, name in zip(aliased.columns, docs.columns)
        if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy("leader").orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    ranked = representative_rows.withColumn("place", row_number().over(dedup_window))
    return aliased.restore(ranked.filter(col("place") == 1))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _row_key() -> Column:
    """Return a key of ``doc_id`` and text digest that sorts by ``doc_id`` with nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, _text_digest().alias("digest")
    )


class SimilarityJoin:
    """Similarity self-join over a DataFrame's distinct texts, using Chosen Path buckets.

    Links are returned as rows of a set's ``id``, its ``root`` (the minimum id reachable within one
    tile) and its ``n_links`` in that tile.
    """

    def __init__(self, docs: DataFrame, settings: ChosenPathConfig):
        self._settings = settings
        self._texts = docs.select(
            _row_key().alias("holder"), text_or_empty().alias("text")
        )
        self._sets = _build_distinct_sets(self._texts, settings)
        self._leaves = build_leaf_buckets(self._sets, settings)

    def all_links(self) -> DataFrame:
        """Find each link once. Large buckets get one tile per slice and one per pair of slices."""
        n_slices = self._n_slices(col("load"))
        return self._links(_assign_slices(self._leaves, _slice_id(n_slices), n_slices))

    def spanning_links(self) -> DataFrame:
        """Return a subset of ``all_links`` that yields the same connected components."""
        n_slices = self._n_slices(col("load"))
        small_buckets = self._leaves.filter(n_slices == 1)
        large_buckets = self._leaves.filter(n_slices > 1)
        if not large_buckets.count():
            return self.all_links()
        bucket_rank = row_number().over(Window.partitionBy("id").orderBy("bucket"))
        initial_buckets = (
            large_buckets.withColumn("turn", bucket_rank)
            .filter(col("turn") <= INITIAL_SLICES)
            .drop("turn")
        )
        sliced_buckets = initial_buckets.withColumn(
            "bucket", xxhash64("bucket", _slice_id(n_slices))
        )
        links = self._links(
            _assign_slices(small_buckets.union(sliced_buckets), lit(0), lit(1))
        )
        roots = _find_component_roots(links)
        known_links = roots.withColumn("n_links", lit(0)).union(
            links.withColumn("root", col("id"))
        )
        return known_links.union(self._links(self._seats_apart(large_buckets, roots)))

    def classes(self, links: DataFrame) -> DataFrame:
        """Return ``n_links`` and the cluster representative's key (``leader``) per text ``digest``."""
        link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        with_roots = (
            self._sets.join(link_counts, "id", "left")
            .join(_find_component_roots(links), "id", "left")
            .select(
                "holder",
                coalesce("root", "id").alias("root"),
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
        with_representative = with_group_aggregates(
            materialize(with_roots), "root", leader=F.min("holder")
        )
        return materialize(
            with_representative.select("holder.digest", "leader", "n_links")
        )

    def _n_slices(self, load: Column) -> Column:
        return ceil(load / (self._settings.small_bucket * MIN_LOAD))

    def _links(self, assignments: DataFrame) -> DataFrame:
        candidates = _find_candidates(self._sets, assignments, self._settings)
        return materialize(
            _verify_candidates(candidates, self._sets, self._texts, self._settings)
        )

    def _seats_apart(self, large_buckets: DataFrame, roots: DataFrame) -> DataFrame:
        """Assign slices so each bucket's largest known component is only compared with other sets."""
        weight = greatest("n_shingles", lit(MIN_LOAD)).alias("weight")
        with_roots = large_buckets.join(self._sets.select("id", weight), "id").join(
            roots, "id", "left"
        )
        members = materialize(with_roots.withColumn("root", coalesce("root", "id")))
        component_weights = members.groupBy("bucket", "root").agg(
            F.sum("weight").alias("weight")
        )
        largest_components = component_weights.groupBy("bucket").agg(
            F.max(struct("weight", "root")).alias("largest")
        )
        n_largest_slices = self._n_slices(col("largest.weight"))
        n_other_slices = self._n_slices(col("load") - col("largest.weight"))
        is_in_largest = col("root") == col("largest.root")
        slice_id = when(is_in_largest, n_other_slices + _slice_id(n_largest_slices))
        return _assign_slices(
            join_lookup(members, largest_components, ["bucket"]).filter(
                n_other_slices > 0
            ),
            slice_id.otherwise(_slice_id(n_other_slices)),
            when(is_in_largest, n_other_slices).otherwise(
                n_other_slices + n_largest_slices
            ),
            known_class="root",
        )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.filter(col("root") < col("id")))


def _slice_id(n_slices: Column) -> Column:
    """Hash a set to a slice, salted by bucket so slices of different buckets overlap and connect."""
    return pmod(xxhash64("id", "bucket"), n_slices)


def _assign_slices(
    leaves: DataFrame,
    slice_id: Column,
    n_paired_slices: Column,
    known_class: str = "id",
) -> DataFrame:
    """Assign each set to ``slice_id`` and pair it with its bucket's first ``n_paired_slices`` slices."""
    return leaves.select(
        "id",
        "bucket",
        slice_id.alias("slice"),
        n_paired_slices.alias("n_faced"),
        xxhash64(known_class).alias("known_class"),
    )


def _build_distinct_sets(texts: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Return one row per distinct text, materialized to keep the generated ``id`` stable."""

    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(batch, settings.shingle_words)
        signatures = minhash_signatures(
            shingles, offsets, settings.sketch_size, settings.seed
        )
        sketches = list_array(
            signatures.ravel(), np.arange(len(offsets)) * settings.sketch_size
        )
        return struct_array(sketch=sketches, n_shingles=np.diff(offsets))

    summary = text_udf(compute_sketches, "sketch array<int>, n_shingles long")("text")
    deduplicated = (
        texts.select("holder", summary.alias("summary"))
        .groupBy("holder.digest")
        .agg(
            F.min("holder").alias("holder"),
            count("*").alias("copies"),
            first("summary").alias("summary"),
        )
    )
    with_ids = deduplicated.withColumn("id", monotonically_increasing_id())
    return materialize(with_ids.select("id", "holder", "copies", "summary.*"))


def _find_candidates(
    sets: DataFrame, assignments: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Return tile members with similar sketches, labeled with their ``cluster`` within the tile.

    A tile is a pair of slices to compare. Sets in the same known component are treated as already
    compared.
    """
    assignment_list = collect_list(struct("bucket", "slice", "n_faced")).alias("seats")
    earlier_buckets = F.filter(
        "buckets", lambda other_bucket: other_bucket < col("bucket")
    )
    members = (
        sets.join(
            assignments.groupBy("id").agg(
                assignment_list, F.min("known_class").alias("known")
            ),
            "id",
        )
        .select(
            "id",
            "sketch",
            "known",
            col("seats.bucket").alias("buckets"),
            inline("seats"),
        )
        .withColumn("earlier", array_append(earlier_buckets, col("known")))
        .withColumn("other_slice", explode(sequence(lit(0), col("n_faced") - 1)))
        .withColumn("low_slice", least("slice", "other_slice"))
        .withColumn("high_slice", greatest("slice", "other_slice"))
        .select(
            "id",
            struct(*TILE_KEYS).alias("tile"),
            "slice",
            "other_slice",
            "earlier",
            "sketch",
        )
    )
    schema = members.drop("sketch").withColumn("cluster", col("id")).schema
    compare = partial(_compare_sketches, least_agreement=settings.least_agreement())
    return _group_tile_members(members, "tile").mapInArrow(compare, schema)


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, texts: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Verify each candidate cluster using exact Jaccard similarity.

    Returns each linked member's ``n_links`` and ``root`` (minimum reachable id) within the cluster.
    """
    candidates_by_id = candidates.groupBy("id").agg(
        collect_list(struct("*")).alias("places")
    )
    candidate_sets = candidates_by_id.join(sets, "id").select(
        "holder", "copies", "places"
    )
    with_texts = candidate_sets.join(texts, "holder").dropDuplicates(["holder"])
    members = with_texts.select(inline("places"), "copies", "text")
    compare = partial(
        _compare_sets, threshold=settings.threshold, n_words=settings.shingle_words
    )
    grouped = _group_tile_members(members, "tile", "cluster")
    return grouped.mapInArrow(compare, "id long, root long, n_links long")


def _group_tile_members(members: DataFrame, *keys: str) -> DataFrame:
    """Collect members into one row per tile or tile subgroup. Slice size bounds the row size."""
    return (
        members.groupBy(*keys)
        .agg(collect_list(struct("*")).alias("members"))
        .drop(*keys)
    )


class TileBatch:
    """An Arrow batch of grouped tile rows, flattened into one table of members."""

    def __init__(self, batch: pa.RecordBatch):
        members, self._offsets = flatten_lists(batch["members"])
        self.members = pa.RecordBatch.from_struct_array(members)
        self.ids = self.members["id"].to_numpy()
        self._slices = self.members["slice"].to_numpy()
        self._other_slices = self.members["other_slice"].to_numpy()
        earlier, self._earlier_offsets = flatten_lists(self.members["earlier"])
        self._earlier = earlier.to_numpy()

    def own_pairs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tile's row range and a mask of pairs to compare, skipping tiles with none."""
        for start, stop in pairwise(self._offsets):
            offsets = self._earlier_offsets[start : stop + 1]
            earlier_overlaps = count_pairwise_overlaps(
                self._earlier[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            slices_match = (
                self._slices[start:stop, None] == self._other_slices[start:stop]
            )
            pair_mask = slices_match & (earlier_overlaps == 0)
            np.fill_diagonal(pair_mask, False)
            if pair_mask.any():
                yield slice(start, stop), pair_mask


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    for tiles in map(TileBatch, batches):
        sketches = (
            tiles.members["sketch"].flatten().to_numpy().reshape(len(tiles.ids), -1)
        )
        sketch_size = sketches.shape[1]
        is_candidate = np.zeros(len(tiles.ids), bool)
        cluster_ids = tiles.ids.copy()
        for rows, pair_mask in tiles.own_pairs():
            tokens = sketches[rows].astype(np.int64) * sketch_size + np.arange(
                sketch_size
            )
            match_counts = count_pairwise_overlaps(
                tokens.ravel(), np.arange(len(pair_mask) + 1) * sketch_size
            )
            is_similar = pair_mask & (match_counts >= least_agreement)
            is_candidate[rows], cluster_ids[rows] = is_similar.any(
                axis=1
            ), label_components(is_similar, tiles.ids[rows])
        result = tiles.members.drop_columns("sketch").append_column(
            "cluster", pa.array(cluster_ids)
        )
        yield result.filter(is_candidate)
    release_memory()


def _compare_sets(
    batches: Iterator[pa.RecordBatch], threshold: float, n_words: int
) -> Iterator[pa.RecordBatch]:
    for tiles in map(TileBatch, batches):
        copies = tiles.members["copies"].to_numpy()
        texts = tiles.members["text"]
        n_links = np.zeros_like(tiles.ids)
        roots = tiles.ids.copy()
        for rows, pair_mask in tiles.own_pairs():
            is_linked = pair_mask & (_jaccard_matrix(texts[rows], n_words) >= threshold)
            n_links[rows], roots[rows] = is_linked @ copies[rows], label_components(
                is_linked, tiles.ids[rows]
            )
        result = pa.record_batch({"id": tiles.ids, "root": roots, "n_links": n_links})
        yield result.filter(n_links > 0)
    release_memory()


def _jaccard_matrix(texts: pa.Array, n_words: int) -> np.ndarray:
    chunks = portions(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    shingles, offsets = zip(*[shingle_sets(texts[chunk], n_words) for chunk in chunks])
    set_sizes = np.concatenate(
        [np.diff(chunk_offsets) for chunk_offsets in offsets]
    ).astype(np.int32)
    intersection_sizes = count_pairwise_overlaps(
        np.concatenate(shingles), lengths_to_offsets(set_sizes)
    )
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
