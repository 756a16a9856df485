"""Repair of the document index: replace documents that no longer match their events, and add missing ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import documents as D
from ledgerfold.plans import index, lifecycle
from ledgerfold.schemas import CODE_FIELDS, DOCUMENT_FIELDS_STAMPED, HEADER_TEXT
from ledgerfold.session import run_dir
from ledgerfold.sources import tables

LISTS = ["cancelamentos", "negociacoes"]


def _wrong() -> Column:
    """Whether a current document (``i_``) differs from the right one (``f_``); null, '', 0 and [] count as alike."""
    wrong = index.drifted()
    for names, empty in ((HEADER_TEXT, F.lit("")), (CODE_FIELDS, F.lit(0))):
        for c in names:
            wrong = wrong | (F.coalesce(F.col(f"i_{c}"), empty) != F.coalesce(F.col(f"f_{c}"), empty))
    for c in LISTS:
        lengths = [F.coalesce(F.when(F.col(f"{side}_{c}").isNotNull(), F.size(f"{side}_{c}")), F.lit(0)) for side in "if"]
        wrong = wrong | (lengths[0] != lengths[1])
    return wrong


def index_patch(current: DataFrame, right: DataFrame) -> DataFrame:
    """What it takes to turn the ``current`` documents into the ``right`` ones: one row per document to act on.

    ``action`` is ``create`` for a missing document, ``replace`` for a wrong one, and ``orphan`` for one whose
    receivable has no right document; an orphan is only reported. The document's columns are those after the repair,
    ``old_available`` is the available amount before it.
    """
    fields = DOCUMENT_FIELDS_STAMPED[1:]
    sides = [df.select("id_recebivel", F.lit(True).alias(side), *(F.col(c).alias(f"{side}_{c}") for c in fields))
             for df, side in ((current, "i"), (right, "f"))]
    action = (F.when(F.col("i").isNull(), "create").when(F.col("f").isNull(), "orphan").when(_wrong(), "replace"))
    both = sides[0].join(sides[1], "id_recebivel", "full_outer").withColumn("action", action).filter("action is not null")
    return both.select("id_recebivel", "action", F.col("i_valor_disponivel").alias("old_available"),
                       *(F.when(F.col("f").isNull(), F.col(f"i_{c}")).otherwise(F.col(f"f_{c}")).alias(c) for c in fields))


def patch_writes(patch: DataFrame, index_writes: DataFrame, now: dt.datetime) -> DataFrame:
    """The created and replaced documents as new rows of the index's write log, later than every row in it."""
    last = index_writes.agg(F.max("write_id").alias("id"), F.max("written_at").alias("at")).first()
    return patch.filter("action <> 'orphan'").select(
        (F.monotonically_increasing_id() + (last["id"] or 0) + 1).alias("write_id"), *DOCUMENT_FIELDS_STAMPED,
        F.greatest(F.lit(now), F.lit(last["at"]) + F.expr("interval 1 microsecond")).alias("written_at"))


def repair(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> dict[str, str]:
    """Write the patch and the document writes that carry it out; right documents and orphans are left alone.

    Returns the two paths. The repaired index is the write log with the new writes added to it.
    """
    out = run_dir(spark, "repair_index")
    writes = tables.index_writes(spark, base_dir)
    right = spark.read.parquet(lifecycle.backfill(spark, base_dir)["documents"])
    index_patch(D.current_replace(writes), right).write.parquet(f"{out}/patch")
    patch_writes(spark.read.parquet(f"{out}/patch"), writes, now or dt.datetime.now(dt.timezone.utc)).write.parquet(
        f"{out}/index_writes")
    return {"patch": f"{out}/patch", "writes": f"{out}/index_writes"}


def repair_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the index and list every document created, replaced or found without any event."""
    return spark.read.parquet(repair(spark, base_dir)["patch"]).select(
        "id_recebivel", "action", "old_available", "id_pagamento", "valor_original", "valor_disponivel",
        "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes")
