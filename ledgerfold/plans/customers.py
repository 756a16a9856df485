"""What each customer has scheduled, cancelled, negotiated and still available, and a lookup from customer to receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.times import stamp_text
from ledgerfold.operators import fold as L
from ledgerfold.operators import history as H
from ledgerfold.plans import common
from ledgerfold.session import run_dir


def latest_customers(current_items: DataFrame, events: DataFrame) -> DataFrame:
    """(``id_recebivel``, ``codigo_cliente``) from the latest opening of each receivable that names a customer.

    Stored items come before messages. Codes are compared as exact text; ``events`` needs ``codigo_cliente``.
    """
    stored = current_items.select("id_recebivel", "tipo_evento", F.col("attrs")["codigo_cliente"].alias("codigo_cliente"),
                                  F.struct(F.lit(0).alias("src"), F.col("written_at").alias("ts"),
                                           F.col("batch_id").alias("tie"), F.col("sort_key").alias("tie2")).alias("ord"))
    sent = events.select("id_recebivel", "tipo_evento", "codigo_cliente",
                         F.struct(F.lit(1).alias("src"), F.col("arrival_ts").alias("ts"),
                                  F.col("msg_seq").alias("tie"), F.lit(None).cast("string").alias("tie2")).alias("ord"))
    named = stored.union(sent).filter((F.col("tipo_evento") == "agendado") & (F.col("codigo_cliente") != ""))
    return named.groupBy("id_recebivel").agg(F.max_by("codigo_cliente", "ord").alias("codigo_cliente"))


def _documents(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """The lifecycle documents with their customer, null where no opening names one."""
    events, _ = common.parsed_messages(spark, base_dir, extra=("codigo_cliente",))
    common.write_table(events, f"{out}/events")
    events, stored = spark.read.parquet(f"{out}/events"), common.current_history(spark, base_dir)
    documents = L.fold_lifecycle(H.upsert_history(stored, events))
    return documents.join(latest_customers(stored, events), "id_recebivel", "left")


def customer_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the number of receivables and their amounts. Receivables without a customer form one row."""
    def total(column: str, name: str):
        return F.sum(F.coalesce(column, F.lit(0.0))).alias(name)

    return _documents(spark, base_dir, run_dir(spark, "customer_balances")).groupBy("codigo_cliente").agg(
        F.count("*").alias("receivables"), total("valor_original", "original"),
        total("valor_total_cancelado", "cancelled"), total("valor_total_negociado", "negotiated"),
        total("valor_disponivel", "available"))


def customer_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lookup table from customer to receivables, and return it.

    Files hold ascending ranges of customers, so a filter on one customer skips all others by the files' own
    minimum and maximum. A customer with very many receivables spreads over several files.
    """
    out = run_dir(spark, "customer_index")
    rows = _documents(spark, base_dir, out).filter(F.col("codigo_cliente").isNotNull()).select(
        "codigo_cliente", "id_recebivel", "id_pagamento", "data_vencimento", "valor_original", "valor_disponivel",
        "quantidade_eventos", stamp_text(F.current_timestamp(), spark).alias("ultima_atualizacao"))
    order = ["codigo_cliente", "id_recebivel"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{out}/receivables")
    return spark.read.parquet(f"{out}/receivables")
