"""Connected components using joins and aggregations.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long paths shrink geometrically, the edge count
never grows, and no component has to be collected on a single worker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_lookup
from tillwise.storage import materialize


def find_component_roots(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    Roots, and nodes that have only self-loops, are omitted from the result.
    """
    edges = materialize(
        input_edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    small_star_changed = large_star_changed = True
    while small_star_changed or large_star_changed:
        # Once no node has multiple lower neighbours, that stays true and only large-star is needed.
        if small_star_changed:
            edges, small_star_changed = _checkpoint_edges(_apply_small_star(edges))
        edges, large_star_changed = _checkpoint_edges(_apply_large_star(edges))
    return edges.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    return (
        join_lookup(edges, _find_min_neighbours(edges), "high")
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "low > lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Truncate lineage via shared storage, and return the edges and whether any changed."""
    checkpointed_edges = materialize(edges)
    return (
        checkpointed_edges.drop("moved"),
        not checkpointed_edges.filter("moved").isEmpty(),
    )
