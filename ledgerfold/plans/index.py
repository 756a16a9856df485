"""Jobs over the document index: current documents, typing, serialization, reports and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import documents as D
from ledgerfold.operators import reconcile as R
from ledgerfold.operators import reports as RP
from ledgerfold.plans import common
from ledgerfold.session import run_dir
from ledgerfold.sources import tables

MONEY = ["valor_original", "valor_disponivel", "valor_total_cancelado", "valor_total_negociado"]

COUNTS = ["quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes"]


class ReconciliationFailed(Exception):
    """Raised by a reconciliation run asked to fail when any document is inconsistent."""


def current_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current documents when each write replaces the whole document; with ``columns``, only these and the key."""
    return D.current_replace(tables.index_writes(spark, base_dir), list(columns) or None)


def current_documents_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index as it stands when the newest write per receivable replaces the document."""
    return current_documents(spark, base_dir)


def current_documents_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index as it stands when each write is merged in, absent fields keeping their earlier value."""
    return D.current_merge(tables.index_writes(spark, base_dir)).select(
        "id_recebivel", "write_id", "id_pagamento", "codigo_produto", "valor_original", "data_vencimento",
        "cancelamentos", "negociacoes", "valor_disponivel", "quantidade_eventos", "window_end", "ultima_atualizacao",
        "written_at")


def get_document(spark: SparkSession, base_dir: str, id: str | None = None) -> DataFrame:
    """One current document by exact id; the filter reaches the Parquet scan. Defaults to the smallest id."""
    writes = tables.index_writes(spark, base_dir)
    if id is None:
        first = writes.agg(F.min("id_recebivel").alias("id")).collect()[0]["id"]
        id = first if first is not None else ""
    return D.current_replace(writes.filter(F.col("id_recebivel") == F.lit(id))).select(
        "id_recebivel", "valor_original", "valor_disponivel", "quantidade_eventos", "cancelamentos", "negociacoes")


def document_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current document as one JSON object, lists nested and null fields kept."""
    docs = current_documents(spark, base_dir)
    return docs.select("id_recebivel", D.document_json(docs).alias("json"))


def normalize_window_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window bounds of every current document in epoch milliseconds, with the unit its writer used."""
    return D.normalize_window_units(current_documents(spark, base_dir, "window_start", "window_end"))


def conform_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents with dates, timestamps and bounds typed as the index maps them."""
    accepted, rejected = D.conform_documents(current_documents(spark, base_dir))
    out = run_dir(spark, "conform_documents")
    common.write_table(rejected, f"{out}/rejects")
    common.write_table(accepted, f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def conform_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents the index's types would refuse, with the fields at fault."""
    _, rejected = D.conform_documents(current_documents(spark, base_dir))
    return rejected


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents and current history items, and the raw write counts of both."""
    writes = tables.index_writes(spark, base_dir)
    items = tables.history(spark, base_dir)
    docs = writes.agg(F.count_distinct("id_recebivel").alias("documents"),
                      F.count(F.lit(1)).alias("index_writes"))
    hist = items.agg(F.count_distinct("id_recebivel", "sort_key").alias("history_items"),
                     F.count(F.lit(1)).alias("history_writes"))
    return RP.one_row_join(docs, hist).select("documents", "history_items", "index_writes", "history_writes")


def portfolio_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.portfolio_totals(current_documents(spark, base_dir, *MONEY))


def portfolio_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.portfolio_means(current_documents(spark, base_dir, "valor_disponivel", "quantidade_eventos"))


def distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.distinct_ids(current_documents(spark, base_dir, "id_pagamento"))


def distinct_ids_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.distinct_ids_approx(current_documents(spark, base_dir, "id_pagamento"))


def overdrawn_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.overdrawn(current_documents(spark, base_dir, *MONEY)).select("id_recebivel", *MONEY)


def documents_with_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    shown = ["quantidade_cancelamentos", "valor_total_cancelado", "cancelamentos"]
    return RP.with_cancellations(current_documents(spark, base_dir, *shown)).select("id_recebivel", *shown)


def latest_documents(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return RP.latest_documents(current_documents(spark, base_dir, "ultima_atualizacao", "valor_disponivel"), k)


def first_documents(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return RP.first_documents(current_documents(spark, base_dir, "valor_disponivel"), n)


def payment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.payment_totals(current_documents(spark, base_dir, "id_pagamento", "valor_original", "valor_disponivel"))


def portfolio_report(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = current_documents(spark, base_dir, "id_pagamento", "quantidade_eventos", *MONEY)
    return RP.portfolio_report(docs, common.current_history(spark, base_dir))


def history_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receivable, the counts and amounts its document should show, from the history store alone."""
    return R.history_profile(common.current_history(spark, base_dir))


def _ids_frame(spark: SparkSession, ids: list[str] | None) -> DataFrame | None:
    if ids is None:
        return None
    return spark.createDataFrame([(i,) for i in ids], "id_recebivel string")


def pair_with_history(spark: SparkSession, base_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Each current document, or each requested id with one, beside its recomputed history profile."""
    paired = R.pair_with_history(current_documents(spark, base_dir), history_profile(spark, base_dir),
                                 _ids_frame(spark, ids))
    return paired.select(
        "id_recebivel", "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes",
        "valor_original", "valor_total_cancelado", "valor_total_negociado",
        *[f"h_{c}" for c in R.PROFILE_COLUMNS])


def documents_without_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents whose receivable has no history item at all."""
    docs = current_documents(spark, base_dir, "valor_disponivel")
    hist = tables.history(spark, base_dir).select("id_recebivel")
    return docs.join(hist, "id_recebivel", "left_anti").select("id_recebivel", "valor_disponivel", "written_at")


def ids_without_document(spark: SparkSession, base_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Requested ids (by default every receivable in history) with no document in the index."""
    current = common.current_history(spark, base_dir)
    wanted = (_ids_frame(spark, ids) if ids is not None
              else tables.history(spark, base_dir).select("id_recebivel")).distinct()
    writes = tables.index_writes(spark, base_dir).select("id_recebivel")
    missing = wanted.join(writes, "id_recebivel", "left_anti")
    counts = current.groupBy("id_recebivel").agg(F.count(F.lit(1)).alias("history_items"))
    return missing.join(counts, "id_recebivel", "left").select(
        "id_recebivel", F.coalesce(F.col("history_items"), F.lit(0)).cast("long").alias("history_items"))


def reconcile_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven checks as true-means-failed columns for every document that has history."""
    paired = R.pair_with_history(current_documents(spark, base_dir), history_profile(spark, base_dir))
    return R.reconcile_checks(paired)


def reconcile_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.reconcile(current_documents(spark, base_dir), history_profile(spark, base_dir))


def run_reconciliation(spark: SparkSession, base_dir: str, fail_on_error: bool = False) -> dict[str, str]:
    """Reconcile every document, save results and summary as JSON reports, optionally failing on any error."""
    out = run_dir(spark, "reconcile_index")
    results = reconcile_results(spark, base_dir)
    common.write_table(results, f"{out}/results_parquet")
    saved = spark.read.parquet(f"{out}/results_parquet")
    saved.write.mode("overwrite").json(f"{out}/report")
    summary = R.reconcile_summary(saved)
    summary.coalesce(1).write.mode("overwrite").json(f"{out}/summary")
    if fail_on_error:
        passed = spark.read.json(f"{out}/summary").select("passed").collect()
        if not passed or not passed[0]["passed"]:
            raise ReconciliationFailed(f"inconsistent documents; see {out}/report")
    return {"results": f"{out}/results_parquet", "report": f"{out}/report", "summary": f"{out}/summary"}


def reconcile_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current document checked against history: OK or ERROR with the failed checks and counters."""
    paths = run_reconciliation(spark, base_dir)
    return spark.read.parquet(paths["results"])


def reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, error rate, pass flag and per-check counts of a reconciliation run."""
    paths = run_reconciliation(spark, base_dir)
    return R.reconcile_summary(spark.read.parquet(paths["results"]))


def reconcile_selected_ids(spark: SparkSession, base_dir: str, ids: list[str] | None = None,
                           default_n: int = 50) -> DataFrame:
    """Reconcile requested ids, by default the first 50 current documents, and save the report."""
    docs = current_documents(spark, base_dir)
    wanted = (_ids_frame(spark, ids).distinct() if ids is not None
              else docs.select("id_recebivel").orderBy("id_recebivel").limit(default_n))
    picked_docs = docs.join(wanted, "id_recebivel", "left_semi")
    profile = history_profile(spark, base_dir).join(wanted, "id_recebivel", "left_semi")
    checked = R.reconcile(picked_docs, profile)
    with_doc = checked.filter(F.col("document_exists"))
    no_doc = wanted.join(picked_docs.select("id_recebivel"), "id_recebivel", "left_anti").join(
        profile.select("id_recebivel", F.col("events").alias("history_events")), "id_recebivel", "left")
    no_doc_rows = no_doc.select(
        "id_recebivel", F.lit(False).alias("document_exists"), "history_events",
        F.lit("ERROR").alias("status"), F.array(F.lit("no_document")).alias("errors"))
    results = with_doc.select("id_recebivel", "document_exists", "history_events", "status", "errors") \
        .unionByName(no_doc_rows)
    out = run_dir(spark, "reconcile_selected_ids")
    common.write_table(results, f"{out}/results_parquet")
    saved = spark.read.parquet(f"{out}/results_parquet")
    saved.write.mode("overwrite").json(f"{out}/report")
    return saved


def drifted() -> Column:
    """Whether the amounts or counts of an indexed document (``i_`` columns) and a fresh one (``f_``) differ."""
    differs = F.lit(False)
    for c in MONEY:
        differs = differs | (F.abs(F.coalesce(F.col(f"i_{c}"), F.lit(0.0)) - F.coalesce(F.col(f"f_{c}"), F.lit(0.0)))
                             > F.lit(0.01))
    for c in COUNTS:
        differs = differs | ~F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}"))
    return differs


def index_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables whose indexed document differs from a fresh fold of history and messages."""
    from ledgerfold.plans.lifecycle import lifecycle_backfill
    current = current_documents(spark, base_dir, *MONEY, *COUNTS)
    fresh = lifecycle_backfill(spark, base_dir)
    a = current.select("id_recebivel", *[F.col(c).alias(f"i_{c}") for c in MONEY + COUNTS],
                       F.lit(True).alias("_i"))
    b = fresh.select("id_recebivel", *[F.col(c).alias(f"f_{c}") for c in MONEY + COUNTS], F.lit(True).alias("_f"))
    both = a.join(b, "id_recebivel", "full_outer")
    kind = (F.when(F.col("_i").isNull(), F.lit("missing_document"))
            .when(F.col("_f").isNull(), F.lit("missing_fold"))
            .when(drifted(), F.lit("differs")))
    return both.select("id_recebivel", kind.alias("kind"),
                       F.col("i_valor_disponivel").alias("index_available"),
                       F.col("f_valor_disponivel").alias("fresh_available"),
                       F.col("i_quantidade_eventos").alias("index_events"),
                       F.col("f_quantidade_eventos").alias("fresh_events")).filter(F.col("kind").isNotNull())


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product code and modality: documents, original and available sums, overdrawn count, mean events."""
    docs = current_documents(spark, base_dir, "codigo_produto", "modalidade", "valor_original", "valor_disponivel",
                             "quantidade_eventos")
    return docs.groupBy("codigo_produto", "modalidade").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("valor_original"), F.lit(0.0)).alias("sum_original"),
        F.coalesce(F.sum("valor_disponivel"), F.lit(0.0)).alias("sum_available"),
        F.count_if(F.col("valor_disponivel") < 0).alias("overdrawn"),
        F.avg("quantidade_eventos").alias("mean_events"))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inconsistent receivables with the payment they belong to, so that fixes can be routed by payment.

    The payment is the current document's, or else that of the latest history item that names one. Errors without
    any payment stay in the result, with null counts.
    """
    results = reconcile_index(spark, base_dir).select("id_recebivel", "status", "errors")
    named = F.col("id_pagamento") != ""
    of_document = current_documents(spark, base_dir, "id_pagamento").filter(named).select(
        "id_recebivel", F.col("id_pagamento").alias("by_document"))
    stored = common.current_history(spark, base_dir).withColumn("id_pagamento", F.col("attrs")["id_pagamento"])
    of_history = stored.filter(named).groupBy("id_recebivel").agg(
        F.max_by("id_pagamento", F.struct("written_at", "batch_id", "sort_key")).alias("by_history"))
    paid = results.join(of_document, "id_recebivel", "left").join(of_history, "id_recebivel", "left").select(
        F.coalesce("by_document", "by_history").alias("id_pagamento"), "id_recebivel", "errors", "status")
    common.write_table(paid, path := f"{run_dir(spark, 'payment_reconciliation')}/payments")
    paid = spark.read.parquet(path)
    counts = paid.filter("id_pagamento is not null").groupBy("id_pagamento").agg(
        F.count("*").alias("receivables"), F.count_if(F.col("status") == "ERROR").alias("failing"))
    return paid.filter("status = 'ERROR'").join(counts, "id_pagamento", "left").select(
        "id_pagamento", "id_recebivel", "errors", "receivables", "failing")
