"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from fairline.llm.frames import with_group_aggregates
from fairline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``id`` to a smaller ``root``, map each vertex to its component's minimum id.

    The result has one row per vertex, excluding each component's minimum. A chain of n vertices
    takes about log n iterations, each of which is materialized. No task has to collect all the
    edges of a vertex.
    """
    edges = materialize(edges.select("id", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_apply_small_star(materialize(_apply_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "id")).toDF("vertex", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree one."""
    by_vertex = _symmetrize_edges(edges).groupBy("vertex")
    stats = by_vertex.agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    return not stats.filter(
        (col("least") < col("vertex")) & (col("degree") > 1)
    ).count()


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_id = F.min(least("vertex", "neighbour"))
    with_min_id = with_group_aggregates(
        _symmetrize_edges(edges), "vertex", least=min_id
    )
    larger_neighbours = with_min_id.filter(col("neighbour") > col("vertex"))
    return larger_neighbours.select("neighbour", "least").toDF("id", "root")


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    with_min_id = with_group_aggregates(edges, "id", least=F.min("root"))
    source_id = when(col("root") == col("least"), col("id")).otherwise(col("root"))
    return with_min_id.select(source_id, "least").toDF("id", "root").distinct()
