"""Building blocks shared by the jobs: parsed messages, current history, upserted items and written tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.operators import history as H
from ledgerfold.operators.parse import classify, fail_on_reject, parse_events, typed_event_columns
from ledgerfold.schemas import EVENT_FIELDS, EVENT_SCHEMA
from ledgerfold.sources import tables

# Most receivables whose ids are sent to every task to pick their rows.
MAX_BROADCAST_IDS = 200_000

REJECT_SCHEMA = "msg_seq bigint, topic string, value string, arrival_ts timestamp, reason string"


def parsed_messages(spark: SparkSession, base_dir: str, keep: list[str] | None = None,
                    extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) of the stored topic messages."""
    return parse_events(tables.messages(spark, base_dir), keep=keep, extra=extra)


def current_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current items of the history store."""
    return H.scan_history(tables.history(spark, base_dir))


def items(spark: SparkSession, base_dir: str, key: str = "full", before: dt.datetime | None = None,
          with_history: bool = True, with_messages: bool = True) -> DataFrame:
    """Upserted history items over the stored history and the parsed messages.

    ``before`` keeps only the messages that arrived strictly before it, giving the history as it stood then.
    """
    events = None
    if with_messages:
        events, _ = parsed_messages(spark, base_dir)
        if before is not None:
            events = events.filter(F.col("arrival_ts") < F.lit(before))
    current = current_history(spark, base_dir) if with_history else None
    return H.upsert_history(current, events, key=key)


def stored_items(spark: SparkSession, base_dir: str, job: str, key: str = "full") -> DataFrame:
    """Upserted items written once to the job's folder and read back, for jobs that use them more than once.

    Writing cuts the lineage, so later self-joins and running sums do not parse the messages again.
    """
    from ledgerfold.session import run_dir
    path = f"{run_dir(spark, job)}/items"
    write_table(items(spark, base_dir, key=key), path)
    return spark.read.parquet(path)


def parsed_once(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """The parsed events, written once to the job's folder (with their rejects beside them) and read back."""
    from ledgerfold.session import run_dir
    events_path, _ = write_parsed(spark, tables.messages(spark, base_dir), f"{run_dir(spark, job)}/messages")
    return read_events(spark, events_path)


class Receivables:
    """Picks the rows of some receivables without gathering all rows of a busy one in one task.

    ``inputs`` cuts a table before it is aggregated if the ids are few enough to be sent to every task. If they are
    not, tables are aggregated whole, which combines rows before they move, and ``results`` cuts what comes out.
    """

    def __init__(self, ids: DataFrame, count: int):
        self.ids, self.few = ids, count <= MAX_BROADCAST_IDS

    def inputs(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.ids), "id_recebivel", "left_semi") if self.few else rows

    def results(self, rows: DataFrame) -> DataFrame:
        """``rows`` has one row per receivable; only the ids are held in memory, not the rows."""
        return rows if self.few else rows.join(self.ids.hint("shuffle_hash"), "id_recebivel", "left_semi")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table in overwrite mode, so that re-running the same step rewrites the same output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def id_bucket(buckets: int, col: str = "id_recebivel") -> Column:
    """A stable hash bucket of the receivable id, for partitioned tables that prune to the touched ids."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_parsed(spark: SparkSession, messages: DataFrame, path: str, on_error: str = "reject",
                 buckets: int | None = None) -> tuple[str, str]:
    """Parse messages once and write events and rejects side by side; returns both table paths.

    One pass over the JSON text feeds both tables: the rows go to ``status=event`` or ``status=reject``.
    With ``buckets``, events are also partitioned by ``bucket`` (a hash of the receivable id), so readers that
    need a few receivables list only their folders. With ``on_error="fail"`` the run stops at the first reject.
    """
    staged = classify(messages)
    out = staged.select(
        F.when(F.col("_reason").isNull(), F.lit("event")).otherwise(F.lit("reject")).alias("status"),
        "msg_seq", "topic", "arrival_ts",
        F.when(F.col("_reason").isNotNull(), F.col("value")).alias("value"),
        F.col("_reason").alias("reason"),
        *typed_event_columns(F.col("_p")),
    )
    if buckets:
        out = out.withColumn("bucket", F.when(F.col("status") == "event", id_bucket(buckets)).otherwise(F.lit(-1)))
        # Rejects share one folder but not one task: their number has no bound.
        salt = F.when(F.col("status") == "reject", F.pmod(F.xxhash64("msg_seq"), F.lit(buckets))).otherwise(F.lit(0))
        # A bucket with a busy receivable is split over several tasks.
        spread = out.withColumn("_salt", salt).hint("rebalance", F.col("bucket"), F.col("_salt")).drop("_salt")
        write_table(spread, path, ["status", "bucket"])
    else:
        write_table(out, path, ["status"])
    events_path, rejects_path = f"{path}/status=event", f"{path}/status=reject"
    if on_error == "fail":
        fail_on_reject(read_rejects(spark, rejects_path))
    return events_path, rejects_path


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The events table written by ``write_parsed``; empty when no message became an event."""
    try:
        df = spark.read.parquet(events_path)
    except AnalysisException:
        schema = T.StructType([T.StructField("msg_seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
                               T.StructField("topic", T.StringType()), *EVENT_SCHEMA.fields])
        return spark.createDataFrame([], schema)
    return df.select("msg_seq", "arrival_ts", "topic", *EVENT_FIELDS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system that Spark itself writes with."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The rejects table written by ``write_parsed``; empty when every message became an event."""
    try:
        df = spark.read.parquet(rejects_path)
    except AnalysisException:
        return spark.createDataFrame([], REJECT_SCHEMA)
    return df.select("msg_seq", "topic", "value", "arrival_ts", "reason")
