"""Windowed streaming aggregations over the message stream, with watermarks so state stays bounded.

Processing-time windows are assigned by the arrival column (the consumer's clock). Tests and replays inject the
recorded arrival time; a live job can pass ``current_timestamp()`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.functions.times import parse_rfc3339
from ledgerfold.operators.parse import classify, key_text, parse_events

DEFAULT_SIZE = "15 seconds"


def arrival_window_counts(messages: DataFrame, size: str = DEFAULT_SIZE, delay: str = "0 seconds") -> DataFrame:
    """Per receivable and arrival window, the number of parsed events; the watermark evicts closed windows.

    The watermark is declared on the raw messages and nothing is filtered before the aggregation, so every
    consumed message moves the clock, even one that fails to parse: rejects are grouped under a null key and
    only counted events survive the filter on the aggregate.
    """
    staged = classify(messages.withWatermark("arrival_ts", delay))
    valid = F.col("_reason").isNull()
    key = F.when(valid, key_text(F.col("_p"))).alias("id_recebivel")
    grouped = staged.groupBy(key, F.window("arrival_ts", size).alias("_w")).agg(
        F.count_if(valid).alias("event_count"))
    return grouped.filter(F.col("event_count") > 0).select(
        "id_recebivel", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "event_count")


def emit_on_close(messages: DataFrame, path: str, checkpoint: str, size: str = DEFAULT_SIZE,
                  trigger: dict | None = None, delay: str = "0 seconds") -> StreamingQuery:
    """Emit each (receivable, window) once, after arrival time passes its end, to a Parquet folder."""
    counts = arrival_window_counts(messages, size, delay)
    return (counts.writeStream.outputMode("append").format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "15 seconds"}))
            .start())


def emit_updates(messages: DataFrame, path: str, checkpoint: str, size: str = DEFAULT_SIZE,
                 trigger: dict | None = None, delay: str = "0 seconds") -> StreamingQuery:
    """Re-emit the groups that changed on every trigger, with their counts so far; closed windows are evicted.

    Each trigger's rows land in their own ``batch_id=N`` folder, rewritten if the batch is re-run.
    """
    counts = arrival_window_counts(messages, size, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def latest_emissions(emitted: DataFrame) -> DataFrame:
    """The last emitted version of each group."""
    from ledgerfold.operators.history import latest
    return latest(emitted, ["id_recebivel", "window_start"], ["batch_id"], ["window_end", "event_count"])


def count_with_lateness(messages: DataFrame, path: str, checkpoint: str, size: str = "5 minutes",
                        lateness: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Count the events of each event-time window, and apart from them those that came after it had closed.

    A window closes when an event arrives whose time is ``lateness`` or more past its end. Spark's own watermark
    moves only between micro-batches and counts refused rows after combining them; here each event is judged by
    all that arrived before it, in its own batch too, so the counts do not depend on where batches are cut.

    Each trigger writes ``counts`` (one row per receivable and window it touched) and ``clock`` (the latest event
    time so far) to its own ``batch_id=N`` folders, rewritten if the batch is re-run.
    """
    arrival = ["arrival_ts", "msg_seq"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events, _ = parse_events(batch)
        timed = events.select("id_recebivel", *arrival, parse_rfc3339(F.col("timestamp")).alias("event_ts"))
        # Written once, so that every reader sees the same cut into contiguous ranges of arrival.
        ordered = timed.filter(F.col("event_ts").isNotNull()).repartitionByRange(*arrival)
        ordered.withColumn("part", F.spark_partition_id()).write.mode("overwrite").parquet(
            f"{path}/events/batch_id={batch_id}")
        ordered = spark.read.parquet(f"{path}/events/batch_id={batch_id}")

        known = F.lit(None).cast("timestamp")
        if batch_id:
            micros = spark.read.parquet(f"{path}/clock/batch_id={batch_id - 1}").select(F.unix_micros("latest"))
            known = F.timestamp_micros(F.lit(micros.first()[0]).cast("long"))
        parts = ordered.groupBy("part").agg(F.max("event_ts").alias("latest"))
        earlier = parts.select(F.col("part").alias("earlier"), "latest")
        before = parts.select("part").join(F.broadcast(earlier), F.col("earlier") < F.col("part"), "left").groupBy(
            "part").agg(F.max("latest").alias("before"))
        inside = Window.partitionBy("part").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
        judged = ordered.join(F.broadcast(before), "part").select(
            "id_recebivel", F.window("event_ts", size).alias("_w"),
            F.greatest("before", F.max("event_ts").over(inside), known).alias("_clock"))
        late = F.coalesce(F.col("_w.end") + F.lit(lateness).cast("interval") <= F.col("_clock"), F.lit(False))
        counts = judged.withColumn("_late", late).groupBy("id_recebivel", "_w").agg(
            F.count_if(~F.col("_late")).alias("event_count"), F.count_if("_late").alias("dropped"))
        counts.select("id_recebivel", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "event_count", "dropped").write.mode("overwrite").parquet(f"{path}/counts/batch_id={batch_id}")
        parts.agg(F.greatest(F.max("latest"), known).alias("latest")).write.mode("overwrite").parquet(
            f"{path}/clock/batch_id={batch_id}")

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "15 seconds"})).start())
