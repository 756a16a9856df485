"""Jobs over spans of time: item versions, ids active in a period, and limits for late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.times import parse_rfc3339, utc_date
from ledgerfold.operators import sketches, versions
from ledgerfold.plans import common
from ledgerfold.session import run_dir
from ledgerfold.sources import tables


def history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of all item versions, to read history as of any instant (``versions.held_at``)."""
    events, _ = common.parsed_messages(spark, base_dir, keep=["value"])
    path = f"{run_dir(spark, 'history_versions')}/versions"
    common.write_table(versions.item_versions(tables.history(spark, base_dir), events), path)
    return spark.read.parquet(path)


def active_ids_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct receivables and payments per day and in the week and month up to it.

    Writes one row of sketches per day; any range of days can be counted from these without the events.
    """
    attrs = F.col("attrs")
    stored = common.current_history(spark, base_dir).select(
        "id_recebivel", attrs["id_pagamento"].alias("id_pagamento"), attrs["timestamp"].alias("timestamp"))
    events, _ = common.parsed_messages(spark, base_dir)
    rows = stored.union(events.select("id_recebivel", "id_pagamento", "timestamp")).withColumn(
        "day", utc_date(parse_rfc3339(F.col("timestamp")))).filter("day is not null")
    path = f"{run_dir(spark, 'active_ids_by_period')}/daily"
    common.write_table(sketches.daily_id_sketches(rows), path)
    return sketches.active_ids(spark.read.parquet(path))


def lateness_limits(spark: SparkSession, base_dir: str, percents: tuple[int, ...] = (50, 90, 95, 99)) -> DataFrame:
    """Per topic and overall, the lateness limit that accepts each percentage of events.

    Writes one sketch per topic and hour of arrival, which later runs can merge with newer ones.
    """
    events, _ = common.parsed_messages(spark, base_dir, keep=["topic"])
    path = f"{run_dir(spark, 'lateness_limits')}/hourly"
    common.write_table(sketches.lag_sketches(events), path)
    return sketches.lateness_limits(spark.read.parquet(path), percents)
