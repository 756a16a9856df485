"""Ingest jobs: parse messages, key them by path, encode store attributes, and look up stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.operators import attributes as A
from ledgerfold.operators import history as H
from ledgerfold.operators import offsets
from ledgerfold.operators import parse as PZ
from ledgerfold.plans import common
from ledgerfold.schemas import EVENT_FIELDS, ITEM_FIELDS
from ledgerfold.session import run_dir
from ledgerfold.sources import tables, topics

EVENT_OUTPUT = ["msg_seq", "arrival_ts", *EVENT_FIELDS]


def parse(spark: SparkSession, base_dir: str, on_error: str = "reject") -> dict[str, str]:
    """Parse every message once, writing events and rejects to their own tables."""
    out = run_dir(spark, "parse_events")
    events, rejects = common.write_parsed(spark, tables.messages(spark, base_dir), f"{out}/messages", on_error)
    return {"events": events, "rejects": rejects}


def parse_events(spark: SparkSession, base_dir: str, on_error: str = "reject") -> DataFrame:
    """Each message as the flat 16-field event; unparsable or keyless messages go to the rejects table."""
    paths = parse(spark, base_dir, on_error)
    return common.read_events(spark, paths["events"]).select(*EVENT_OUTPUT)


def parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages that cannot become events, with the reason."""
    paths = parse(spark, base_dir)
    return common.read_rejects(spark, paths["rejects"])


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    _, rejects = common.parsed_messages(spark, base_dir)
    return PZ.reject_summary(rejects)


def events_of_type(spark: SparkSession, base_dir: str, tipo: str = "cancelado") -> DataFrame:
    """Parsed events of one exact, case-sensitive type."""
    events, _ = common.parsed_messages(spark, base_dir)
    return PZ.events_of_type(events, tipo).select(
        "msg_seq", "id_recebivel", "tipo_evento", "timestamp", "id_cancelamento", "valor_cancelado",
        "id_negociacao", "valor_negociado", "valor_original")


def extract_keys(spark: SparkSession, base_dir: str, id_path: str = "$.id_recebivel",
                 sort_path: str = "$.tipo_evento") -> DataFrame:
    """Key and sort key of every JSON object message by two plain paths, with raw text and attributes."""
    return A.extract_keys(tables.messages(spark, base_dir), id_path, sort_path).drop("arrival_ts")


def encode_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every top-level attribute of every keyed message, tagged S, N or BOOL, for the key-value store."""
    return A.encode_attributes(A.extract_keys(tables.messages(spark, base_dir)))


def sparse_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed events as sparse store items: null and empty fields dropped, numbers as text."""
    events, _ = common.parsed_messages(spark, base_dir)
    return events.select("msg_seq", F.col("id_recebivel").alias("key"), F.col("tipo_evento").alias("sort_key"),
                         H.sparse_attributes(["tipo_evento", *ITEM_FIELDS]).alias("item"))


def lenient_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric history attribute read as a double and as a 32-bit integer, never failing."""
    return A.lenient_numbers(tables.history(spark, base_dir))


def decode_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current history item as one plain attribute map."""
    return A.decode_attributes(common.current_history(spark, base_dir))


def scan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current item of the history store."""
    return common.current_history(spark, base_dir)


def get_history(spark: SparkSession, base_dir: str, id: str | None = None) -> DataFrame:
    """One receivable's current items in sort-key order; the id filter reaches the scan. Defaults to the
    smallest stored id."""
    items = tables.history(spark, base_dir)
    if id is None:
        id = items.agg(F.min("id_recebivel").alias("id")).collect()[0]["id"] or ""
    current = H.scan_history(items.filter(F.col("id_recebivel") == F.lit(id)))
    rank = F.row_number().over(Window.partitionBy("id_recebivel").orderBy("sort_key")).cast("int")
    return current.select(rank.alias("position"), "id_recebivel", "sort_key", "tipo_evento", "attrs",
                          "written_at")


def history_by_customer(spark: SparkSession, base_dir: str, customer: str | None = None) -> DataFrame:
    """Current items whose customer code equals ``customer`` exactly. Defaults to the smallest stored code."""
    items = tables.history(spark, base_dir)
    if customer is None:
        customer = items.agg(F.min(F.col("attrs")["codigo_cliente"]).alias("c")).collect()[0]["c"] or ""
    current = H.scan_history(items)
    return current.filter(F.col("attrs")["codigo_cliente"] == F.lit(customer)).select(
        "id_recebivel", "sort_key", "tipo_evento", "attrs")


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages consumed more than once: redeliveries of one position and producer retries of one value."""
    msgs = tables.messages(spark, base_dir)
    grouped = msgs.groupBy("topic", "msg_key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("topic_partition", "topic_offset").alias("positions"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return grouped.filter(F.col("copies") > 1)


def partition_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition, which positions were consumed, lost or delivered again."""
    return offsets.partition_audit(tables.read_table(spark, base_dir, tables.MESSAGES), tables.routes(spark, base_dir))


def publish_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each parsed event to its type's topic as JSON keyed by receivable id, and write the topics."""
    events, _ = common.parsed_messages(spark, base_dir)
    routed = topics.route_events(events, tables.routes(spark, base_dir))
    out = run_dir(spark, "publish_events")
    topics.publish_files(routed, f"{out}/topics")
    return spark.read.parquet(f"{out}/topics").select("msg_seq", "topic", "key", "value")


def arrival_order(messages: DataFrame, spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Messages with ``seq``, their rank in arrival order (arrival_ts, msg_seq) from 1, without gaps or ties.

    Range-partitions by arrival order (adaptive execution may merge neighbouring ranges, which keeps them
    contiguous), numbers rows within each sorted partition, writes that table, then adds each partition's offset
    from the per-partition counts (one small row per partition), so no task ever holds more than its own range.
    """
    by_range = (messages.repartitionByRange(partitions, "arrival_ts", "msg_seq") if partitions
                else messages.repartitionByRange("arrival_ts", "msg_seq"))
    ranged = (by_range
              .sortWithinPartitions("arrival_ts", "msg_seq")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    common.write_table(ranged, f"{path}/ranged")
    staged = spark.read.parquet(f"{path}/ranged")
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    small = F.broadcast(offsets.select("_pid", "_first", "_offset"))
    return staged.join(small, "_pid").withColumn(
        "seq", (F.col("_offset") + (F.col("_local") - F.col("_first")) + 1).cast("long")
    ).drop("_pid", "_local", "_first", "_offset", "_n")


def read_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All messages of the three topics from the earliest one, with their arrival-order rank ``seq``.

    The stored topics are read as a file stream (``sources.topics.stored_messages``; a live job passes
    ``kafka_messages``, which subscribes from the earliest offset and tolerates lost ones) until consumed, written
    as they come, then ranked by arrival. Nothing is parsed or dropped.
    """
    out = run_dir(spark, "read_topic_messages")
    stream = topics.stored_messages(spark, base_dir)
    query = (stream.select("msg_seq", "topic", "msg_key", "value", "arrival_ts").writeStream.format("parquet")
             .option("path", f"{out}/consumed").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    consumed = spark.read.parquet(f"{out}/consumed")
    return arrival_order(consumed, spark, out).select("msg_seq", "topic", "msg_key", "value", "arrival_ts", "seq")


def compact_history(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Rewrite the store with one current item per (receivable, sort key), all consumed messages folded in.

    The compacted table is written to a new folder, never over the table being read.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    current = common.current_history(spark, base_dir)
    events, _ = common.parsed_messages(spark, base_dir)
    items = H.upsert_history(current, events)
    batch_id = int(now.timestamp())
    compacted = H.compact_history(current, items, batch_id, F.lit(now).cast("timestamp"))
    out = run_dir(spark, "compact_history")
    common.write_table(compacted, f"{out}/history_items")
    return spark.read.parquet(f"{out}/history_items")


def reject_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic, reason and UTC hour of arrival, to see whether bad input comes in bursts."""
    from ledgerfold.functions.times import utc_hour
    _, rejects = common.parsed_messages(spark, base_dir)
    return rejects.groupBy("topic", "reason", utc_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("value").alias("distinct_values"))
