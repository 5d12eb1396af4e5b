"""Graph algorithms on edge lists with the columns ``source`` and ``target``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.sources.literals import create_literal_df
from starloom.sources.scratch import IterativeMaterializer, materialize
from starloom.tables import DOUBLE

MAX_DENSE_NODES = 1_000


def _select_edges(df: DataFrame, source_expr: str, target_expr: str) -> DataFrame:
    return df.selectExpr(f"{source_expr} AS source", f"{target_expr} AS target")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("source").alias("target")).agg(
        F.min("target").alias("lowest")
    )
    return _select_edges(
        skew_join(edges, min_neighbours, "target"), "source", "coalesce(lowest, target)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("lowest"))
    return _select_edges(
        skew_join(edges, min_neighbours, "source"),
        "IF(target = lowest, source, target)",
        "lowest",
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, source, 1, target, 0) AS (node, outgoing)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(outgoing) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), with edges directed from the larger node
    to the smaller. Long chains take a logarithmic number of iterations in practice, the edge count never grows, and
    no neighbourhood is collected in a single task.
    """
    oriented = _select_edges(
        edges.filter("source <> target"),
        "greatest(source, target)",
        "least(source, target)",
    )
    materializer = IterativeMaterializer()
    edges = materializer.advance(oriented.distinct())
    while not _is_star_forest(edges):
        edges = materializer.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_dense_nodes: int = MAX_DENSE_NODES,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Edges must be distinct and have a ``weight``.

    The random walk teleports with probability ``1 - damping``, and always from a dangling node. A graph of up to
    ``max_dense_nodes`` nodes is solved exactly as one linear system, a larger one by distributed power iteration.
    """
    node_rows = nodes.take(max_dense_nodes + 1)
    if len(node_rows) > max_dense_nodes:
        return _iterate_ranks(nodes, edges, damping, tolerance)
    node_index = {row.node: position for position, row in enumerate(node_rows)}
    weights = np.zeros((len(node_index), len(node_index)))
    for edge in edges.collect():
        weights[node_index[edge.source], node_index[edge.target]] = edge.weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.divide(weights, out_weights, out=weights, where=out_weights > 0)
    # Teleportation is uniform, so it only scales the solution, and normalizing accounts for it.
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transitions.T, np.ones(len(node_index))
    )
    rows = zip(node_index, (scores / scores.sum()).tolist(), strict=True)
    return create_literal_df(
        nodes.sparkSession, rows, dict(node=nodes.schema["node"].dataType, score=DOUBLE)
    )


def _iterate_ranks(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_edges = skew_join(edges, out_weights, "source").selectExpr(
        "source AS node", "target", "weight / total AS share"
    )
    transitions = materialize(normalized_edges)
    num_nodes = nodes.count()
    non_dangling = out_weights.selectExpr("source AS node", "true AS leads_on")
    materializer = IterativeMaterializer()
    ranks = materializer.advance(
        nodes.join(non_dangling, "node", "left").withColumn(
            "score", F.lit(1 / num_nodes)
        )
    )
    metrics = {"followed": non_dangling.count() / num_nodes, "change": 1.0}
    while metrics["change"] > tolerance:
        contributions = skew_join(transitions, ranks, "node").selectExpr(
            "target AS node", "score * share AS flow"
        )
        inflows = contributions.groupBy("node").agg(F.sum("flow").alias("inflow"))
        score = (1 - damping * metrics["followed"]) / num_nodes + damping * F.coalesce(
            "inflow", F.lit(0.0)
        )
        observation = Observation()
        ranks = materializer.advance(
            ranks.join(inflows, "node", "left")
            .withColumns({"before": F.col("score"), "score": score})
            .observe(
                observation,
                F.expr("sum(IF(leads_on, score, 0)) AS followed"),
                F.expr("sum(abs(score - before)) AS change"),
            )
            .select("node", "leads_on", "score")
        )
        metrics = observation.get
    return ranks.select("node", "score")
