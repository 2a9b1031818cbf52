"""Distributed connected components using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each connected `node` to a representative of its `component`, given undirected numeric edges `a`, `b`.

    Each iteration merges every node into the lowest-ranked of itself and its neighbors, using a pseudo-random
    ranking. A ranking is reused for two iterations, enough to collapse any star; a chain takes O(log n) iterations.
    To handle skew from high-degree nodes, neighbors are aggregated before the shuffle, and both sides of each join
    are materialized so Spark can split skewed partitions.
    """
    leader_dfs = []
    edges = _deduplicate_edges(links)
    while not edges.isEmpty():
        leader_dfs.append(leaders := _elect_leaders(edges, seed=len(leader_dfs) // 2))
        for endpoint in "ab":
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = _deduplicate_edges(edges)

    labels = (leader_dfs.pop() if leader_dfs else edges).toDF("node", "component")
    for leaders in reversed(leader_dfs):
        joined_df = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return materialize(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    candidates_df = links.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return materialize(
        candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
    )
