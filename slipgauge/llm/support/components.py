"""Connected components, computed locally on arrays or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipgauge.operators.joins import lookup_join
from slipgauge.runtime.workspace import materialize, supersede


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest and return it. ``roots`` maps each element to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for each node of a two-column edge list that is connected to a smaller id.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond") until
    each component is a star. The edge count never grows, and even a long chain converges in a logarithmic number of
    steps. To handle skew, a high-degree node's minimum is aggregated map-side and its edges are split across tasks.
    """
    edges = materialize(_orient_edges(edges_df).distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = supersede(edges, step(edges))
    return edges.toDF("id", "component_id")


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has no other neighbor."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of its neighborhood."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), "low", spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), "high", spread_by="low")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
