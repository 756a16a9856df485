"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(``id``, ``component_id``) for every id in ``links`` (columns ``a`` and ``b``): the smallest id it can reach.

    Each round points every larger neighbour at the smallest one and then every node's smaller neighbours at the
    smallest of them, until each component is a star around its smallest id. The number of rounds grows with the
    logarithm of the longest chain. Every round is written under ``folder``, so lost executors cost one round.
    Links between an id and itself are ignored; an empty table gives an empty result.
    """
    def stored(edges: DataFrame, step: int) -> DataFrame:
        edges.write.parquet(f"{folder}/round-{step}")
        return spark.read.parquet(f"{folder}/round-{step}")

    def summary(edges: DataFrame) -> tuple:
        sums = (F.sum(c.cast("decimal(38,0)")) for c in (F.col("v"), F.xxhash64("u", "v")))
        return tuple(edges.agg(F.count("*"), *sums).first())

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), 0)
    before, step = summary(edges), 0
    while before[0]:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        large = stored(large, 2 * step + 1)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.filter("u <> v").distinct(), 2 * step + 2)
        after = summary(edges)
        if after == before:
            break
        before, step = after, step + 1
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())
