"""Portfolio reports over current documents: counts, money totals, means, distinct ids, filters and top lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import round_money

# Relative standard deviation asked of the approximate distinct counts; 1% keeps estimates well within 5%.
APPROX_RSD = 0.01


def _payment(col: str = "id_pagamento") -> Column:
    """A payment id that counts: neither null nor empty, compared as exact text."""
    return F.when(F.col(col).isNotNull() & (F.col(col) != F.lit("")), F.col(col))


def portfolio_totals(docs: DataFrame) -> DataFrame:
    """Sums of original, available, cancelled and negotiated amounts; nulls skipped, 0 over no values."""
    return docs.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(a) for c, a in [
        ("valor_original", "sum_original"), ("valor_disponivel", "sum_available"),
        ("valor_total_cancelado", "sum_cancelled"), ("valor_total_negociado", "sum_negotiated")]])


def portfolio_means(docs: DataFrame) -> DataFrame:
    """Mean available amount and mean events per document, over non-null values."""
    return docs.agg(F.avg("valor_disponivel").alias("mean_available"),
                    F.avg("quantidade_eventos").cast("double").alias("mean_events"))


def distinct_ids(docs: DataFrame) -> DataFrame:
    """Exact distinct receivables and payments."""
    return docs.agg(F.count_distinct("id_recebivel").alias("receivables"),
                    F.count_distinct(_payment()).alias("payments"))


def distinct_ids_approx(docs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimates of distinct receivables and payments; mergeable, so order does not matter."""
    return docs.agg(F.approx_count_distinct("id_recebivel", rsd).alias("receivables"),
                    F.approx_count_distinct(_payment(), rsd).alias("payments"))


def overdrawn(docs: DataFrame) -> DataFrame:
    """Documents whose available amount is strictly below zero."""
    return docs.filter(F.col("valor_disponivel") < 0)


def with_cancellations(docs: DataFrame) -> DataFrame:
    """Documents that record at least one cancellation."""
    return docs.filter(F.col("quantidade_cancelamentos") > 0)


def ranked_first(docs: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k; Spark plans this as a top-k, not a full sort."""
    top = docs.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_documents(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently updated documents: by update stamp descending (nulls last), then id."""
    order = [F.col("ultima_atualizacao").desc_nulls_last(), F.col("id_recebivel").asc()]
    return ranked_first(docs, order, k).select("rank", "id_recebivel", "ultima_atualizacao", "valor_disponivel")


def first_documents(docs: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable first n documents: the smallest ids in byte order."""
    return ranked_first(docs, [F.col("id_recebivel").asc()], n).select("rank", "id_recebivel", "valor_disponivel")


def payment_totals(docs: DataFrame) -> DataFrame:
    """Per payment shared by receivables: how many, their original and available sums, and how many overdrawn."""
    keyed = docs.withColumn("_pay", _payment()).filter(F.col("_pay").isNotNull())
    return keyed.groupBy(F.col("_pay").alias("id_pagamento")).agg(
        F.count(F.lit(1)).alias("receivables"),
        F.coalesce(F.sum("valor_original"), F.lit(0.0)).alias("sum_original"),
        F.coalesce(F.sum("valor_disponivel"), F.lit(0.0)).alias("sum_available"),
        F.count_if(F.col("valor_disponivel") < 0).alias("overdrawn"),
    )


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def portfolio_report(docs: DataFrame, current_items: DataFrame) -> DataFrame:
    """One row: counts, rounded money totals and means, and exact distinct receivables and payments."""
    agg = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        round_money(F.coalesce(F.sum("valor_original"), F.lit(0.0))).alias("sum_original"),
        round_money(F.coalesce(F.sum("valor_disponivel"), F.lit(0.0))).alias("sum_available"),
        round_money(F.coalesce(F.sum("valor_total_cancelado"), F.lit(0.0))).alias("sum_cancelled"),
        round_money(F.coalesce(F.sum("valor_total_negociado"), F.lit(0.0))).alias("sum_negotiated"),
        round_money(F.avg("valor_disponivel")).alias("mean_available"),
        round_money(F.avg("quantidade_eventos")).cast("double").alias("mean_events"),
        F.count_distinct("id_recebivel").alias("distinct_receivables"),
        F.count_distinct(_payment()).alias("distinct_payments"),
    )
    items = current_items.agg(F.count(F.lit(1)).alias("history_items"))
    return one_row_join(agg, items).select(
        "documents", "history_items", "sum_original", "sum_available", "sum_cancelled", "sum_negotiated",
        "mean_available", "mean_events", "distinct_receivables", "distinct_payments")
