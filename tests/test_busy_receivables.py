"""A receivable with very many messages is spread over several tasks, with the same documents as before.

All messages are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

import builders as B
from ledgerfold.plans import common, windows
from ledgerfold.schemas import MESSAGE_SCHEMA
from ledgerfold.sources import tables


def messages():
    busy = [B.cancellation("busy", f"c{i % 150}", float(i)) for i in range(200)]
    rest = [event for i in range(20) for event in (B.opening(f"r{i}", 100.0), B.negotiation(f"r{i}", f"n{i}", 1.5))]
    return B.message_rows([B.opening("busy", 1e6), *busy, *rest])


def rows_of(documents):
    return {r["id_recebivel"]: r for r in documents.drop("ultima_atualizacao").collect()}


def first_line(plan: str, word: str) -> int:
    return next(i for i, line in enumerate(plan.splitlines()) if word in line)


def test_refold_of_many_receivables_equals_that_of_few(spark, scratch, monkeypatch):
    base = B.write_base(spark, f"{scratch}/base", messages(), [B.history_item("old", "agendado", "agendado", {"valor_original": "7"})])
    bounds = B.EPOCH, B.EPOCH.replace(minute=4)  # the messages of the last second are left out
    few = rows_of(windows.refold(spark, base, *bounds))
    monkeypatch.setattr(common, "MAX_BROADCAST_IDS", 0, raising=False)
    folded = windows.refold(spark, base, *bounds)
    assert rows_of(folded) == few and "busy" in few and "old" not in few
    plan = folded._jdf.queryExecution().optimizedPlan().toString()
    assert first_line(plan, "LeftSemi") < first_line(plan, "Aggregate")


def test_the_bucket_of_a_busy_receivable_is_written_by_several_tasks(spark, scratch):
    events = [B.cancellation("busy", str(uuid.uuid4()), float(i)) for i in range(2000)]
    sent = spark.createDataFrame(B.message_rows(events), MESSAGE_SCHEMA).repartition(8)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "20kb")
    try:
        path, _ = common.write_parsed(spark, sent, f"{scratch}/parsed", buckets=4)
    finally:
        spark.conf.unset(size)
    bucket, = [f for f in os.listdir(path) if f.startswith("bucket=")]
    assert len([f for f in os.listdir(f"{path}/{bucket}") if f.endswith(".parquet")]) > 1
    assert common.read_events(spark, path).agg(F.count_distinct("id_cancelamento")).first()[0] == 2000
