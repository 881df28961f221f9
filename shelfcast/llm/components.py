"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.staging import prepare_for_skew_join, store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the minimum id in its component. The minimum id itself gets no row.

    ``pairs`` has two id columns and should be cheap to read twice. A node's neighbours are only aggregated or joined,
    never collected into a list. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    endpoints = F.greatest(*pairs.columns).alias("larger"), F.least(
        *pairs.columns
    ).alias("smaller")
    edges_df = pairs.select(*endpoints).filter("larger > smaller")
    while edge_count := _count_edges_unless_converged(edges_df):
        edges_df = store(
            _small_star(_large_star(edges_df, edge_count), edge_count), edge_count
        )
    return edges_df.toDF("doc_id", "component_id")


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _find_min_neighbours(edges, edge_count).withColumnRenamed(
        "larger", "smaller"
    )
    return edges.join(min_neighbours_df, "smaller", "left").select(
        "larger", F.coalesce("lowest", "smaller").alias("smaller")
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours_df = _find_min_neighbours(edges, edge_count)
    source_node = F.when(
        F.col("smaller") == F.col("lowest"), F.col("larger")
    ).otherwise(F.col("smaller"))
    return (
        edges.join(min_neighbours_df, "larger")
        .select(source_node.alias("larger"), F.col("lowest").alias("smaller"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("larger").agg(F.min("smaller").alias("lowest")), 2 * edge_count
    )


def _count_edges_unless_converged(edges: DataFrame) -> int:
    """Return the edge count, or 0 on convergence, when every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("smaller", "larger")).alias("is_larger", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("is_larger").alias("downward"), F.count("*").alias("degree")
    )
    edge_count, unconverged_count = degrees_df.agg(
        F.sum("downward"), F.expr("count_if(downward > 0 AND degree > 1)")
    ).first()
    return edge_count if unconverged_count else 0
