"""Streaming jobs over a folder of stored topic messages, run until the stored stream is consumed.

Each job reads the message table, one file or a folder of part files, as a file stream. ``files_per_batch`` bounds
what one micro-batch takes, so a folder that receives hourly dumps is processed incrementally; a live deployment
passes ``sources.topics.kafka_messages``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import run_dir
from ledgerfold.sources import tables, topics
from ledgerfold.streaming import windows as SW
from ledgerfold.streaming.lifecycle import LifecycleStream, StreamRules, run_available


def run_lifecycle(spark: SparkSession, base_dir: str, rules: StreamRules, job_name: str,
                  files_per_batch: int | None = None) -> LifecycleStream:
    """Run the lifecycle stream over the stored messages until consumed; returns the finished job."""
    out = run_dir(spark, job_name)
    job = LifecycleStream(spark, f"{out}/output", tables.history(spark, base_dir), rules)
    run_available(job, topics.stored_messages(spark, base_dir, files_per_batch), f"{out}/checkpoint")
    return job


def lifecycle_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topics, store each event, re-fold every touched receivable and upsert its document."""
    job = run_lifecycle(spark, base_dir, StreamRules(), "lifecycle_stream")
    return job.documents().select(
        "id_recebivel", "id_pagamento", "valor_original", "cancelamentos", "negociacoes", "valor_disponivel",
        "valor_total_cancelado", "valor_total_negociado", "quantidade_eventos", "quantidade_cancelamentos",
        "quantidade_negociacoes", "window_start", "window_end", "ultima_atualizacao")


def lifecycle_stream_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream job under the first running rules: per-type history, window count, emit on close."""
    job = run_lifecycle(spark, base_dir, StreamRules.first_rules(), "lifecycle_stream_by_type")
    return job.documents().select(
        "id_recebivel", "id_pagamento", "valor_original", "valor_disponivel", "valor_total_cancelado",
        "valor_total_negociado", "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes",
        "window_start", "window_end")


def lifecycle_stream_merge_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream job under the second running rules: defaults, second bounds, merged writes, stamps."""
    job = run_lifecycle(spark, base_dir, StreamRules.second_rules(), "lifecycle_stream_merge_defaults")
    return job.documents().select(
        "id_recebivel", "id_pagamento", "valor_original", "data_vencimento", "valor_disponivel",
        "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes", "window_start", "window_end",
        "ultima_atualizacao")


def window_stream_updates(spark: SparkSession, base_dir: str, size: str = SW.DEFAULT_SIZE, delay: str = "1 day",
                          files_per_batch: int | None = None) -> DataFrame:
    """Re-emit changed arrival-window groups per trigger; the result is each group's last emitted version.

    Windows stay open for ``delay``, so files may be read out of order by as much without losing a group.
    """
    out = run_dir(spark, "window_stream_updates")
    query = SW.emit_updates(topics.stored_messages(spark, base_dir, files_per_batch), f"{out}/emitted",
                            f"{out}/checkpoint", size, trigger={"availableNow": True}, delay=delay)
    query.awaitTermination()
    emitted = spark.read.parquet(f"{out}/emitted")
    return SW.latest_emissions(emitted).select("id_recebivel", "window_start", "window_end", "event_count")


def late_events_dropped(spark: SparkSession, base_dir: str, size: str = "5 minutes",
                        lateness: str = "1 minute", files_per_batch: int | None = None) -> DataFrame:
    """Event-time windows that accept events up to one minute late; events that come later are dropped.

    Returns the windows with ``dropped``, the number of events refused over the whole run. Every event whose time
    reads is either in the count of its window or in ``dropped``.
    """
    out = run_dir(spark, "late_events_dropped")
    query = SW.count_with_lateness(topics.stored_messages(spark, base_dir, files_per_batch), f"{out}/emitted",
                                   f"{out}/checkpoint", size, lateness, trigger={"availableNow": True})
    query.awaitTermination()
    try:
        counts = spark.read.parquet(f"{out}/emitted/counts")
    except AnalysisException:
        counts = spark.createDataFrame([], "id_recebivel string, window_start timestamp, window_end timestamp, "
                                           "event_count bigint, dropped bigint")
    dropped = counts.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0]
    windows = counts.groupBy("id_recebivel", "window_start", "window_end").agg(
        F.sum("event_count").alias("event_count"))
    return windows.filter(F.col("event_count") > 0).withColumn("dropped", F.lit(dropped).cast("long"))
