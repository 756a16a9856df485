"""Reconcile index documents against the history store, every id in one pass.

The history side is a per-receivable profile recomputed from the store alone; the checks are boolean columns of one
join between documents and profiles, so checking millions of ids costs one shuffle, not one lookup each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import lenient_double
from ledgerfold.schemas import AMOUNT_FIELDS

TOLERANCE = 0.01

# Check names in report order.
CHECKS = ["event_count", "cancellation_count", "negotiation_count", "original_amount", "cancelled_total",
          "negotiated_total", "array_size"]

PROFILE_COLUMNS = ["events", "openings", "cancellations", "negotiations", "original", "cancelled_sum",
                   "negotiated_sum"]


def history_profile(current_items: DataFrame) -> DataFrame:
    """Per receivable: item counts by exact type, the last opening's original amount and the movement sums."""
    amounts = [lenient_double(F.col("attrs")[c]).alias(c) for c in AMOUNT_FIELDS]
    return item_profile(current_items.select("id_recebivel", "tipo_evento", *amounts,
                                             F.struct("written_at", "batch_id").alias("ord")))


def item_profile(items: DataFrame) -> DataFrame:
    """The same profile from upserted items, whose amounts are typed and whose order is ``ord``."""
    tipo = F.col("tipo_evento")

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    return items.groupBy("id_recebivel").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(tipo == "agendado").alias("openings"),
        F.count_if(tipo == "cancelado").alias("cancellations"),
        F.count_if(tipo == "negociado").alias("negotiations"),
        F.max_by("valor_original", F.when(tipo == "agendado", F.col("ord"))).alias("original"),
        F.coalesce(F.sum(F.when(tipo == "cancelado", amount("valor_cancelado"))), F.lit(0.0)).alias("cancelled_sum"),
        F.coalesce(F.sum(F.when(tipo == "negociado", amount("valor_negociado"))), F.lit(0.0)).alias("negotiated_sum"),
    )


def pair_with_history(docs: DataFrame, profile: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each document (or each requested id that has one) with its history profile as ``h_*`` columns."""
    if ids is not None:
        docs = docs.join(ids.select("id_recebivel").distinct(), "id_recebivel", "left_semi")
    prof = profile.select("id_recebivel", *[F.col(c).alias(f"h_{c}") for c in PROFILE_COLUMNS])
    return docs.join(prof, "id_recebivel", "left")


def _differs(a: Column, b: Column) -> Column:
    """Null-safe inequality where a null document value always fails."""
    return a.isNull() | ~a.eqNullSafe(b)


def _length(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def check_columns(tol: float = TOLERANCE) -> dict[str, Column]:
    """The seven document-versus-history checks over a paired row; true means the check failed."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return {
        "event_count": _differs(F.col("quantidade_eventos"), F.col("h_events")),
        "cancellation_count": _differs(F.col("quantidade_cancelamentos"), F.col("h_cancellations")),
        "negotiation_count": _differs(F.col("quantidade_negociacoes"), F.col("h_negotiations")),
        "original_amount": (F.col("h_openings") > 0) & (
            F.col("valor_original").isNull() | (F.col("valor_original") != z("h_original"))),
        "cancelled_total": (F.col("h_cancellations") > 0) & (
            F.abs(z("valor_total_cancelado") - F.col("h_cancelled_sum")) > F.lit(tol)),
        "negotiated_total": (F.col("h_negotiations") > 0) & (
            F.abs(z("valor_total_negociado") - F.col("h_negotiated_sum")) > F.lit(tol)),
        "array_size": (_length(F.col("cancelamentos")) != F.col("h_cancellations"))
        | (_length(F.col("negociacoes")) != F.col("h_negotiations")),
    }


def reconcile_checks(paired: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """One row per paired document with history, one never-null boolean per check."""
    checks = check_columns(tol)
    return paired.filter(F.col("h_events").isNotNull()).select(
        "id_recebivel", *[F.coalesce(checks[c], F.lit(True)).alias(c) for c in CHECKS])


def reconcile(docs: DataFrame, profile: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Every id in either side: OK or ERROR, the failed checks in order, and both sides' counters."""
    prof = profile.select("id_recebivel", *[F.col(c).alias(f"h_{c}") for c in PROFILE_COLUMNS],
                          F.lit(True).alias("_has_history"))
    both = docs.withColumn("_has_doc", F.lit(True)).join(prof, "id_recebivel", "full_outer")
    checks = check_columns(tol)
    has_doc = F.coalesce(F.col("_has_doc"), F.lit(False))
    has_hist = F.coalesce(F.col("_has_history"), F.lit(False))
    failed = F.array_compact(F.array(*[F.when(F.coalesce(checks[c], F.lit(True)), F.lit(c)) for c in CHECKS]))
    errors = (F.when(~has_hist, F.array(F.lit("no_history")))
              .when(~has_doc, F.array(F.lit("no_document")))
              .otherwise(failed))
    out = both.select(
        "id_recebivel", has_doc.alias("document_exists"), F.col("h_events").alias("history_events"),
        errors.alias("errors"),
        F.col("quantidade_eventos").alias("doc_events"),
        F.col("quantidade_cancelamentos").alias("doc_cancellations"),
        F.col("quantidade_negociacoes").alias("doc_negotiations"),
        F.col("h_cancellations").alias("history_cancellations"),
        F.col("h_negotiations").alias("history_negotiations"),
    )
    return out.select(
        "id_recebivel", "document_exists", "history_events",
        F.when(F.size("errors") == 0, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        "errors", "doc_events", "doc_cancellations", "doc_negotiations", "history_cancellations",
        "history_negotiations")


def reconcile_summary(results: DataFrame) -> DataFrame:
    """Total, consistent and failing rows, error rate, pass flag and the count of each error name."""
    totals = results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
    )
    per_check = (results.select(F.explode("errors").alias("e")).groupBy("e").agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.map_from_entries(F.collect_list(F.struct("e", "n"))).alias("per_check")))
    joined = totals.withColumn("_one", F.lit(1)).join(per_check.withColumn("_one", F.lit(1)), "_one", "left")
    return joined.select(
        "total", "ok", "errors",
        F.try_divide(F.col("errors").cast("double"), F.col("total")).alias("error_rate"),
        (F.col("errors") == 0).alias("passed"),
        F.coalesce(F.col("per_check"), F.create_map().cast("map<string,bigint>")).alias("per_check"),
    )
