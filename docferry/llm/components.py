"""In-memory and distributed connected components."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame

from docferry.functions.columns import alias_columns
from docferry.operators.joins import skew_safe_join
from docferry.storage import materialize_with_metric


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place; ``roots`` maps each node to the minimum node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (id, component) for a two-column edge list; component is the minimum reachable id.

    The minimum id of each component gets no row. Small-star and large-star steps (Kiveris et al.,
    2014) alternate until every component is a star. No step increases the edge count or collects a
    node's neighbours. Each step is materialized, so executor loss recomputes at most one step.
    """
    oriented = edge_list.toDF("a", "b").filter("a != b")
    oriented = oriented.selectExpr("greatest(a, b) AS id", "least(a, b) AS component")
    edges, num_edges = materialize_with_metric(oriented, "links", "count(*)")
    steps = cycle([_small_star, _large_star])
    stable_steps = 0
    while num_edges and stable_steps < 2:
        next_edges = (
            next(steps)(edges)
            .groupBy("id", "component")
            .agg(*alias_columns(moved="max(moved)"))
        )
        materialized, num_changed = materialize_with_metric(
            next_edges, "links", "count_if(moved)"
        )
        edges = materialized.drop("moved")
        stable_steps = 0 if num_changed else stable_steps + 1
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("id").agg(*alias_columns(lowest="min(component)"))
    return skew_safe_join(edges, min_neighbours, ["id"]).selectExpr(
        "IF(component = lowest, id, component) AS id",
        "lowest AS component",
        "component != lowest AS moved",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("id").min("component").toDF("component", "lowest")
    return skew_safe_join(edges, min_neighbours, ["component"], "left").selectExpr(
        "id", "coalesce(lowest, component) AS component", "lowest IS NOT NULL AS moved"
    )
