"""Lifecycle jobs: fold history and topic messages into one document per receivable.

Each public function takes a session and the folder holding the stored tables and returns a DataFrame. Jobs that
persist their results write under a fresh folder inside ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.times import DEFAULT_WINDOW_MS, parse_rfc3339, stamp_text, utc_date
from ledgerfold.operators import fold as L
from ledgerfold.operators import history as H
from ledgerfold.plans import common
from ledgerfold.schemas import DOCUMENT_FIELDS, ITEM_FIELDS
from ledgerfold.session import run_dir
from ledgerfold.sources import tables

ITEM_OUTPUT = ["id_recebivel", "tipo_evento", "child_id", *ITEM_FIELDS, "msg_seq", "ord_ts"]


def upsert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every event under (receivable, type, movement id), the last write replacing the item.

    Writes the history table and returns it. The table is a pure function of its inputs, so re-running the
    job rewrites the same rows.
    """
    out = run_dir(spark, "upsert_history")
    common.write_table(common.items(spark, base_dir, key="full"), f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*ITEM_OUTPUT)


def upsert_history_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store events under (receivable, type) only, so a later movement of a type replaces an earlier one."""
    out = run_dir(spark, "upsert_history_by_type")
    common.write_table(common.items(spark, base_dir, key="type"), f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(
        "id_recebivel", "tipo_evento", "child_id", "valor_original", "valor_cancelado", "valor_negociado",
        "id_pagamento", "msg_seq", "ord_ts")


def lifecycle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per receivable from the history store alone; window bounds are null (no arrivals)."""
    return L.fold_lifecycle(common.items(spark, base_dir, with_messages=False)).select(*DOCUMENT_FIELDS)


def backfill(spark: SparkSession, base_dir: str, key: str = "full", window_ms: int = DEFAULT_WINDOW_MS,
             now: dt.datetime | None = None, on_error: str = "reject") -> dict[str, str]:
    """Batch job: parse messages (rejects to their own table), write history, then fold and write documents.

    Returns the paths of the four tables it wrote: ``events``, ``rejects``, ``history`` and ``documents``.
    """
    out = run_dir(spark, "lifecycle_backfill")
    events_path, rejects_path = common.write_parsed(spark, tables.messages(spark, base_dir), f"{out}/messages",
                                                    on_error=on_error)
    events = common.read_events(spark, events_path)
    items = H.upsert_history(common.current_history(spark, base_dir), events, key=key)
    common.write_table(items, f"{out}/history")
    folded = L.fold_lifecycle(spark.read.parquet(f"{out}/history"), window_ms=window_ms)
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    docs = folded.select(*DOCUMENT_FIELDS, stamp_text(stamp, spark).alias("ultima_atualizacao"))
    common.write_table(docs, f"{out}/documents")
    return {"events": events_path, "rejects": rejects_path, "history": f"{out}/history",
            "documents": f"{out}/documents"}


def lifecycle_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold all stored history and all topic messages into one up-to-date document per receivable."""
    paths = backfill(spark, base_dir)
    return spark.read.parquet(paths["documents"])


def lifecycle_by_type_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as a (receivable, type) store key gives them: repeated movements collapse to the last."""
    paths = backfill(spark, base_dir, key="type")
    return spark.read.parquet(paths["documents"]).select(
        "id_recebivel", "valor_original", "valor_disponivel", "valor_total_cancelado", "valor_total_negociado",
        "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes", "window_start", "window_end")


def with_window_count(docs: DataFrame, events: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Replace the lifetime event count by the arrivals in the latest window, as windowed writers count it."""
    counts = L.arrival_window_counts(events, window_ms)
    return (docs.join(counts, "id_recebivel", "left")
            .withColumn("quantidade_eventos", F.col("window_events"))
            .drop("window_events", "window_start_ms"))


def lifecycle_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose event count is the number of arrivals in the latest 15-second window only."""
    paths = backfill(spark, base_dir)
    docs = spark.read.parquet(paths["documents"])
    events = common.read_events(spark, paths["events"])
    return with_window_count(docs, events).select(
        "id_recebivel", "quantidade_eventos", "valor_disponivel", "window_start", "window_end")


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill documents with missing header values filled as '' , 0 and 0.0."""
    docs = L.fill_defaults(lifecycle_backfill(spark, base_dir))
    return docs.select("id_recebivel", "id_pagamento", "codigo_produto", "codigo_produto_parceiro", "modalidade",
                       "valor_original", "data_vencimento", "timestamp", "valor_disponivel")


def stamp_updated(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Backfill documents stamped with a given clock as ISO text ending in Z."""
    now = now or dt.datetime.now(dt.timezone.utc)
    docs = L.fold_lifecycle(common.items(spark, base_dir))
    return docs.select("id_recebivel", stamp_text(F.lit(now), spark).alias("ultima_atualizacao"),
                       "valor_disponivel")


def header_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receivable, the first non-null value of each header field among its opening items."""
    return L.header_fields(common.items(spark, base_dir))


def cancellation_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receivable, its cancellations sorted by id."""
    return L.movement_lists(common.items(spark, base_dir), L.RECEIVABLES.movements[0])


def negotiation_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receivable, its negotiations sorted by id."""
    return L.movement_lists(common.items(spark, base_dir), L.RECEIVABLES.movements[1])


def movement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receivable, totals and counts of cancellations and negotiations."""
    return L.movement_totals(common.items(spark, base_dir))


def available_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receivable, the available amount, never clamped."""
    return L.available_balance(common.items(spark, base_dir))


def receivables_without_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables with no opening item: their header is unknown and their balance negative or zero."""
    items = common.items(spark, base_dir)
    tipo = F.col("tipo_evento")
    is_move = tipo.isin("cancelado", "negociado")
    totals = F.sum(F.when(tipo == "cancelado", F.coalesce(F.col("valor_cancelado"), F.lit(0.0)))
                   .when(tipo == "negociado", F.coalesce(F.col("valor_negociado"), F.lit(0.0))))
    grouped = items.groupBy("id_recebivel").agg(
        F.count_if(tipo == "agendado").alias("_openings"),
        F.count_if(is_move).alias("movements"),
        F.count_if(~is_move & (tipo != "agendado")).alias("other_items"),
        F.coalesce(totals, F.lit(0.0)).alias("_moved"),
    )
    return grouped.filter(F.col("_openings") == 0).select(
        "id_recebivel", "movements", "other_items", (F.lit(0.0) - F.col("_moved")).alias("valor_disponivel"))


def key_collision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables that lose movements when history is keyed by type only, and the money those carry."""
    def profile(df: DataFrame, suffix: str) -> DataFrame:
        tipo = F.col("tipo_evento")
        return df.groupBy("id_recebivel").agg(
            F.count(F.lit(1)).alias(f"n_{suffix}"),
            F.sum(F.when(tipo == "cancelado", F.coalesce(F.col("valor_cancelado"), F.lit(0.0)))).alias(f"c_{suffix}"),
            F.sum(F.when(tipo == "negociado", F.coalesce(F.col("valor_negociado"), F.lit(0.0)))).alias(f"g_{suffix}"),
            (F.coalesce(F.min_by("valor_original", F.when((tipo == "agendado") & F.col("valor_original").isNotNull(),
                                                            F.col("ord"))), F.lit(0.0))).alias(f"o_{suffix}"),
        )
    full = profile(common.items(spark, base_dir, key="full"), "full")
    by_type = profile(common.items(spark, base_dir, key="type"), "type")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    joined = full.join(by_type, "id_recebivel").filter(F.col("n_full") > F.col("n_type"))
    return joined.select(
        "id_recebivel",
        (F.col("n_full") - F.col("n_type")).alias("lost_items"),
        (z("c_full") - z("c_type")).alias("lost_cancelled"),
        (z("g_full") - z("g_type")).alias("lost_negotiated"),
        (F.col("o_full") - z("c_full") - z("g_full")).alias("available_full"),
        (F.col("o_type") - z("c_type") - z("g_type")).alias("available_by_type"),
    )


def cancellation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why receivables are cancelled: cancellations, receivables and amount per reason.

    Letter case and white space around a reason don't count; null, empty and blank reasons form one null row.
    """
    around = r"(?U)^\s++|(?<!\s)\s++\z"
    reason = F.lower(F.regexp_replace("motivo", around, ""))
    cancelled = common.items(spark, base_dir).filter(F.col("tipo_evento") == "cancelado")
    return cancelled.groupBy(F.when(reason != "", reason).alias("reason")).agg(
        F.count("*").alias("cancellations"), F.count_distinct("id_recebivel").alias("receivables"),
        F.coalesce(F.sum("valor_cancelado"), F.lit(0.0)).alias("amount"))


def maturity_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available amounts per due date with their running total, for cash planning.

    Receivables whose due date is missing or unreadable form the last row, with a null date.
    """
    text = F.col("data_vencimento")
    due = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    days = L.fold_lifecycle(common.items(spark, base_dir)).groupBy(due.alias("due_date")).agg(
        F.count("*").alias("receivables"), F.sum("valor_disponivel").alias("available"))
    upto = Window.orderBy(F.col("due_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return days.withColumn("running_available", F.sum("available").over(upto))


def portfolio_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day by day, how the available amount moved from opening to closing balance.

    An original amount counts on the UTC day its receivable was opened, a cancellation or negotiation on its own day.
    Amounts without a readable time come first, on a null day, so that the last closing balance covers everything.
    """
    items = common.stored_items(spark, base_dir, "portfolio_rollforward")
    opened = L.header_fields(items).filter(F.col("valor_original").isNotNull()).select(
        "timestamp", F.lit("agendado").alias("tipo_evento"), F.col("valor_original").alias("amount"))
    moved = items.filter(F.col("tipo_evento").isin("cancelado", "negociado")).select(
        "timestamp", "tipo_evento", F.when(F.col("tipo_evento") == "cancelado", F.col("valor_cancelado"))
        .otherwise(F.col("valor_negociado")).alias("amount"))

    def total(kind: str):
        return F.sum(F.when(F.col("tipo_evento") == kind, F.coalesce("amount", F.lit(0.0))).otherwise(0.0))

    days = opened.union(moved).groupBy(utc_date(parse_rfc3339(F.col("timestamp"))).alias("day")).agg(
        total("agendado").alias("scheduled"), total("cancelado").alias("cancelled"), total("negociado").alias("negotiated"))
    upto = Window.orderBy(F.col("day").asc_nulls_first())  # one row per day
    closing = F.sum(F.col("scheduled") - F.col("cancelled") - F.col("negotiated")).over(
        upto.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("closing", closing).select(
        "day", F.coalesce(F.lag("closing").over(upto), F.lit(0.0)).alias("opening"), "scheduled", "cancelled",
        "negotiated", "closing")
