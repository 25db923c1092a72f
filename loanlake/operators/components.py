"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with a ``component``, which is one of that component's nodes.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then contracts
    the edges onto those representatives. Ranking by a reseeded hash halves any path on average, so
    the number of iterations is logarithmic, and each runs on the previous one's contracted graph.
    The first iteration ranks by node ID, which collapses a star centred on its minimum ID at once.
    """
    edges = materialize(edges.toDF("a", "b").filter("a != b"), "links")
    labels = edges.selectExpr("a AS node", "b AS component").limit(0)
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = materialize(_contract_edges(edges, mappings[-1]), "links")

    for representatives in reversed(mappings):
        joined = join_lookup(
            representatives, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(node_col, F.lit(seed)) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    min_endpoint = F.least(rank_node("a"), rank_node("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = join_lookup(
            edges, representatives.toDF(side, f"{side}_leader"), side, "inner"
        )
    return (
        edges.filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )
