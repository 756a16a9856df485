"""Small hand-made tables in the stored layout, for tests.

Every receivable id, payment id and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from ledgerfold.schemas import MESSAGE_SCHEMA

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HISTORY_SCHEMA = ("id_recebivel string, sort_key string, tipo_evento string, attrs map<string,string>, "
                  "batch_id bigint, written_at timestamp")
ROUTES = [("agendado", "recebiveis-agendados", 3), ("cancelado", "recebiveis-cancelados", 2),
          ("negociado", "recebiveis-negociados", 2)]
TOPIC_OF = {"agendado": "recebiveis-agendados", "cancelado": "recebiveis-cancelados",
            "negociado": "recebiveis-negociados"}


def opening(rid: str, amount, **extra) -> dict:
    base = {"id_recebivel": rid, "id_pagamento": f"pay-{rid}", "tipo_evento": "agendado",
            "timestamp": "2026-03-02T00:00:00Z", "codigo_produto": 101, "codigo_produto_parceiro": 7,
            "modalidade": 1, "valor_original": amount, "data_vencimento": "2027-03-01", "codigo_cliente": 1001}
    base.update(extra)
    return base


def cancellation(rid: str, cid: str, amount, **extra) -> dict:
    base = {"id_recebivel": rid, "tipo_evento": "cancelado", "timestamp": "2026-03-02T00:01:00Z",
            "id_cancelamento": cid, "data_cancelamento": "2026-03-02", "valor_cancelado": amount,
            "motivo": "Ajuste contratual"}
    base.update(extra)
    return base


def negotiation(rid: str, nid: str, amount, **extra) -> dict:
    base = {"id_recebivel": rid, "tipo_evento": "negociado", "timestamp": "2026-03-02T00:02:00Z",
            "id_negociacao": nid, "data_negociacao": "2026-03-02", "valor_negociado": amount}
    base.update(extra)
    return base


def message_rows(events: list, start_seq: int = 0, seconds: float = 1.0) -> list[tuple]:
    """Message rows for ``events`` (dicts become JSON, strings are sent as they are), one per ``seconds``."""
    rows = []
    for i, ev in enumerate(events):
        if isinstance(ev, tuple):
            ev, at = ev
        else:
            at = (start_seq + i) * seconds
        value = ev if isinstance(ev, str) else json.dumps(ev)
        tipo = ev.get("tipo_evento") if isinstance(ev, dict) else None
        key = ev.get("id_recebivel") if isinstance(ev, dict) else None
        rows.append((start_seq + i, TOPIC_OF.get(tipo, "recebiveis-agendados"), 0, start_seq + i, key, value,
                     EPOCH + dt.timedelta(seconds=at)))
    return rows


def write_base(spark: SparkSession, folder: str, messages: list[tuple] | None = None,
               history: list[tuple] | None = None, index: list | None = None) -> str:
    """Write the stored tables under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(messages or [], MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/topic_messages.parquet")
    spark.createDataFrame(history or [], HISTORY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/history_items.parquet")
    spark.createDataFrame(ROUTES, "tipo_evento string, topic string, topic_partitions int").coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/topic_routes.parquet")
    if index is not None:
        index.coalesce(1).write.mode("overwrite").parquet(f"{folder}/index_docs.parquet")
    return folder


def history_item(rid: str, sort_key: str, tipo: str, attrs: dict, batch_id: int = 1, minute: int = 0) -> tuple:
    return (rid, sort_key, tipo, attrs, batch_id, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
            + dt.timedelta(minutes=minute))
