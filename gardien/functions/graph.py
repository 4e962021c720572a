"""Connected components of large edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gardien.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint(eager=True)
    return (
        both.where(F.col("v") > F.col("u")).join(mins, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them; every edge points down."""
    mins = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    spokes = edges.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return spokes.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of the edges (u, v): (node, component = smallest node id).

    Alternating large-star and small-star contraction (Kiveris et al., 2014), each
    round a few joins and aggregations, repeated until nothing changes. The edges are
    checkpointed to the shared checkpoint folder every round so that lineage stays short
    and a lost executor only recomputes one round. So are the smallest neighbours, before they are
    joined: Spark then splits the edges of a hub over many tasks. Loops and repeated edges are harmless.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select(
        F.greatest("u", "v").cast("bigint").alias("u"), F.least("u", "v").cast("bigint").alias("v"),
    ).where(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
    state = _state(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        before, state = state, _state(current)
        if state == before:
            break
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())
