"""Small mergeable summaries kept per day or hour, so that questions about longer spans need no event again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.times import parse_rfc3339, utc_hour

# 2**14 registers put an estimate within 2.5 percent in all but one of a thousand cases.
ID_REGISTERS_LOG2 = 14
# At this size a quantile's rank is off by less than 0.05 percentage points.
LAG_SKETCH_SIZE = 16_384


def daily_id_sketches(rows: DataFrame) -> DataFrame:
    """Per ``day``, a sketch of the distinct receivables and one of the distinct payments with a row on it."""
    payment = F.when(F.col("id_pagamento") != "", F.col("id_pagamento"))
    return rows.groupBy("day").agg(F.hll_sketch_agg("id_recebivel", ID_REGISTERS_LOG2).alias("receivables"),
                                   F.hll_sketch_agg(payment, ID_REGISTERS_LOG2).alias("payments"))


def active_ids(daily: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each day in ``daily``, the estimated distinct ids over the last 1, 7 and 30 calendar days up to it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ahead")
    reached = daily.select("*", ahead).withColumn("until", F.date_add("day", F.col("ahead")))
    counts = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col(c)))), F.lit(0))
              .cast("long").alias(f"{c}_{n}d") for c in ("receivables", "payments") for n in periods]
    # Only days that have rows themselves are reported; `ahead` is 0 for exactly those.
    return reached.groupBy(F.col("until").alias("day")).agg(F.min("ahead").alias("_own"), *counts).filter(
        "_own = 0").drop("_own")


def lag_sketches(events: DataFrame) -> DataFrame:
    """Per topic and UTC hour of arrival, a sketch of how many seconds events arrived after their own time."""
    timed = events.withColumn("_at", parse_rfc3339(F.col("timestamp"))).filter(F.col("_at").isNotNull())
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("_at")) / F.lit(1_000_000.0)
    return timed.groupBy("topic", utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count("*").alias("events"), F.kll_sketch_agg_double(lag, LAG_SKETCH_SIZE).alias("lags"))


def lateness_limits(hourly: DataFrame, percents: tuple[int, ...] = (50, 90, 95, 99)) -> DataFrame:
    """Per topic, and over all (null), the lag in seconds that each percentage of events does not exceed."""
    merged = F.kll_merge_agg_double("lags", LAG_SKETCH_SIZE).alias("lags")
    per_topic = hourly.groupBy("topic").agg(F.sum("events").alias("events"), merged)
    overall = per_topic.groupBy(F.lit(None).cast("string").alias("topic")).agg(F.sum("events").alias("events"), merged)
    limits = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_double("lags", F.lit(p / 100)).alias("limit_seconds"))
              for p in percents]
    both = per_topic.unionByName(overall).select("topic", "events", F.explode(F.array(*limits)).alias("limit"))
    return both.select("topic", "limit.percent", "events", "limit.limit_seconds")
