"""Audit of topic positions: which offsets of a partition were consumed, lost or delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "topic_partition"]
RANGE = 1_000_000


def partition_audit(messages: DataFrame, routes: DataFrame, range_size: int = RANGE) -> DataFrame:
    """One row per consumed or expected topic partition, with its lost, repeated and conflicting offsets.

    Offsets are looked at in ranges of ``range_size``, so a busy partition is spread over many tasks: runs of missing
    offsets are counted within each range, and those between two ranges from one row per range. Partitions expected by
    ``routes`` that never delivered have no first or last offset. Offsets before the first and after the last message
    can't be judged.
    """
    digest = F.sha2("value", 256)
    positions = messages.groupBy(*PARTITION, "topic_offset").agg(
        F.count("*").alias("copies"), (F.min(digest) != F.max(digest)).alias("differ"))
    within = [*PARTITION, "range"]
    previous = F.lag("topic_offset").over(Window.partitionBy(*within).orderBy("topic_offset"))
    ranges = (positions.withColumn("range", F.floor(F.col("topic_offset") / range_size))
              .withColumn("breaks", F.col("topic_offset") > previous + 1)
              .groupBy(*within).agg(F.sum("copies").alias("messages"), F.count("*").alias("positions"),
                                    F.min("topic_offset").alias("first"), F.max("topic_offset").alias("last"),
                                    F.count_if("breaks").alias("gaps"), F.count_if("differ").alias("conflicting")))
    before = F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("range"))
    found = (ranges.withColumn("edge", (F.col("first") > before + 1).cast("long")).groupBy(*PARTITION)
             .agg(*(F.sum(c).alias(c) for c in ("messages", "positions", "conflicting")),
                  F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                  (F.sum("gaps") + F.coalesce(F.sum("edge"), F.lit(0))).alias("gaps")))
    expected = routes.filter("topic_partitions > 0").select(
        "topic", F.explode(F.sequence(F.lit(0), F.col("topic_partitions") - 1)).alias("topic_partition")).distinct()
    lost = F.col("last_offset") - F.col("first_offset") + 1 - F.col("positions")
    both = found.join(expected, PARTITION, "full_outer")
    return both.select(
        *PARTITION, F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("positions", F.lit(0)).alias("positions"),
        "first_offset", "last_offset", F.coalesce(lost, F.lit(0)).alias("lost"), F.coalesce("gaps", F.lit(0)).alias("gaps"),
        F.coalesce(F.col("messages") - F.col("positions"), F.lit(0)).alias("redelivered"),
        F.coalesce("conflicting", F.lit(0)).alias("conflicting"))
