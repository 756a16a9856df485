"""The daily run, index repair and offset audit: their laws, and small made-up tables against plain versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import EPOCH, cancellation, message_rows, opening, write_base
from pyspark.sql import functions as F

from ledgerfold.operators import documents as D
from ledgerfold.operators import offsets
from ledgerfold.plans import common, daily, lifecycle, repair
from ledgerfold.schemas import DOCUMENT_FIELDS, MESSAGE_SCHEMA
from ledgerfold.sources import tables

FIXED = [c for c in DOCUMENT_FIELDS if c not in ("window_start", "window_end")]


def rows_of(df, columns=None):
    return sorted(map(str, df.select(columns or df.columns).collect()))


def test_lost_repeated_and_silent_partitions(spark):
    at = {0: [5, 6, 6, 9, 10, 21, 22, 40], 1: [7], 9: [0, 3]}
    rows = [(i, "t", p, o, None, f"text {i}" if o == 6 else "same", EPOCH) for p, os_ in at.items() for i, o in enumerate(os_)]
    routes = spark.createDataFrame([("x", "t", 3), ("y", "t", 2), ("z", "quiet", 1)],
                                   "tipo_evento string, topic string, topic_partitions int")
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    for size in (1, 4, 10, 1000):
        got = {tuple(r[:2]): tuple(r[2:]) for r in offsets.partition_audit(messages, routes, size).collect()}
        assert got == {("t", 0): (8, 7, 5, 40, 29, 3, 1, 1), ("t", 1): (1, 1, 7, 7, 0, 0, 0, 0),
                       ("t", 9): (2, 2, 0, 3, 2, 1, 0, 0), ("t", 2): (0, 0, None, None, 0, 0, 0, 0),
                       ("quiet", 0): (0, 0, None, None, 0, 0, 0, 0)}


def test_a_second_repair_finds_only_the_orphans(spark, data_root):
    base = os.path.join(data_root, "odd")
    paths = repair.repair(spark, base)
    writes = tables.index_writes(spark, base)
    after = D.current_replace(writes.unionByName(spark.read.parquet(paths["writes"])))
    right = lifecycle.lifecycle_backfill(spark, base)
    again = repair.index_patch(after, right)
    orphans = spark.read.parquet(paths["patch"]).filter("action = 'orphan'")
    assert rows_of(again) == rows_of(orphans) and orphans.count() > 0
    assert rows_of(after.join(right, "id_recebivel", "left_semi"), ["id_recebivel", "quantidade_eventos"]) == rows_of(
        right, ["id_recebivel", "quantidade_eventos"])


@pytest.fixture()
def store(spark, scratch):
    """Two days of messages for an empty store."""
    events = [opening("a", 100.0), opening("b", 50.0), (cancellation("a", "c1", 10.0), 86_400), ("broken", 86_401),
              (opening("c", 5.0), 86_402)]
    base = write_base(spark, f"{scratch}/tables", message_rows(events))
    index = lifecycle.lifecycle_backfill(spark, base).limit(0).withColumns(
        {"write_id": F.lit(0).cast("long"), "written_at": F.current_timestamp()})
    made = daily.DailyStore.create(spark, f"{scratch}/store", tables.history(spark, base), index)
    return made, tables.messages(spark, base), base


def test_days_add_up_to_a_backfill_and_can_be_repeated(spark, store):
    store, messages, base = store
    first, second = EPOCH.date(), EPOCH.date() + dt.timedelta(days=1)
    for day in (first, second):
        store.run(day, messages)
    want = rows_of(lifecycle.lifecycle_backfill(spark, base), FIXED)
    items = rows_of(store.history())
    assert rows_of(store.documents(), FIXED) == want
    assert [tuple(r) for r in store.report().orderBy("day").collect()] == [
        (first, 2, 0, 2, 2, 2, 150.0, 0, True), (second, 3, 1, 2, 1, 3, 145.0, 0, True)]
    for day in (first, second):
        store.run(day, messages)
    assert rows_of(store.documents(), FIXED) == want and rows_of(store.history()) == items
    assert store.ledger().count() == 5 and store.report().count() == 2


def test_a_failed_day_leaves_the_version_before_it(spark, store, monkeypatch):
    store, messages, _ = store
    store.run(EPOCH.date(), messages)
    before = rows_of(store.documents())
    whole = daily.L.fold_lifecycle
    monkeypatch.setattr(daily.L, "fold_lifecycle", lambda items: whole(items).withColumn("quantidade_eventos", F.lit(-1)))
    with pytest.raises(daily.DayFailed):
        store.run(EPOCH.date() + dt.timedelta(days=1), messages)
    assert rows_of(store.documents()) == before
    assert [r.passed for r in store.report().orderBy("day").collect()] == [True, False]


def test_stored_days(spark, data_root):
    base = os.path.join(data_root, "odd")
    report = daily.daily_update(spark, base).orderBy("day").collect()
    raw = spark.read.parquet(f"{base}/topic_messages.parquet")
    per_day = raw.groupBy(F.to_date("arrival_ts").alias("day")).count().orderBy("day").collect()
    assert [(r.day, r.messages) for r in report] == [tuple(r) for r in per_day]
    events, rejects = common.parsed_messages(spark, base)
    assert sum(r.rejects for r in report) == rejects.count()
    index = spark.read.parquet(f"{base}/index_docs.parquet").select("id_recebivel")
    assert report[-1].documents == index.union(events.select("id_recebivel")).distinct().count()
    touched = events.select(F.to_date("arrival_ts").alias("day"), "id_recebivel").distinct().groupBy("day").count()
    assert {r.day: r.touched for r in report} == {r.day: r["count"] for r in touched.collect()}
    assert all(r.passed == (r.failed <= 0.01 * r.touched) for r in report)
    print(report)


def test_daily_command_starts_and_continues_a_store(spark, data_root, scratch, capsys):
    from ledgerfold.__main__ import main
    base = os.path.join(data_root, "sf0.001")
    for day in ("2026-03-02", "2026-03-03"):
        main(["daily", "--tables", base, "--store", f"{scratch}/store", "--day", day])
        assert f'"day": "{day}"' in capsys.readouterr().out
    assert daily.DailyStore(spark, f"{scratch}/store").ledger().count() == 3
