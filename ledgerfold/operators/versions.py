"""Every version of each history item with the span of time in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.operators.attributes import text_map
from ledgerfold.operators.history import FULL_KEY, child_id
from ledgerfold.schemas import UNKNOWN_TYPE


def _write(attrs: Column, tipo: Column, at: str, source: int, *order: str) -> list[Column]:
    """One write of an item: its key, its time, its place among writes of one instant, and its attributes."""
    kept = F.map_filter(attrs, lambda k, v: ~k.isin("id_recebivel", "tipo_evento") & (v != ""))
    place = F.struct(F.lit(source).alias("source"), F.col(order[0]).cast("long").alias("first"),
                     (F.col(order[1]) if order[1:] else F.lit("")).alias("second"))
    return [F.col("id_recebivel"), tipo.alias("tipo_evento"),
            child_id(attrs["id_cancelamento"], attrs["id_negociacao"]).alias("child_id"), F.col(at).alias("valid_from"),
            place.alias("place"), F.array_sort(F.map_entries(kept)).alias("entries")]


def item_versions(stored: DataFrame, events: DataFrame) -> DataFrame:
    """All versions of all items, from every stored write and every event (which needs its message as ``value``).

    A write that changes no attribute gives no version, so replays and redeliveries leave no trace. Of several writes
    at one instant the last counts. A version holds from ``valid_from`` until before ``valid_to``, null for the last.
    """
    writes = stored.select(*_write(F.col("attrs"), F.col("tipo_evento"), "written_at", 0, "batch_id", "sort_key"))
    sent = events.withColumn("attrs", text_map(F.col("value")))
    tipo = F.coalesce(F.col("attrs")["tipo_evento"], F.lit(UNKNOWN_TYPE))
    writes = writes.union(sent.select(*_write(F.col("attrs"), tipo, "arrival_ts", 1, "msg_seq")))
    settled = writes.groupBy(*FULL_KEY, "valid_from").agg(F.max_by("entries", "place").alias("entries"))
    in_time = Window.partitionBy(*FULL_KEY).orderBy("valid_from")
    changed = settled.withColumn("before", F.lag("entries").over(in_time)).filter(~F.col("entries").eqNullSafe(F.col("before")))
    return changed.select(*FULL_KEY, F.row_number().over(in_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), F.map_from_entries("entries").alias("attrs"))


def held_at(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The versions that held at an instant: at most one per item."""
    at = F.lit(instant)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
