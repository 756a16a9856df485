"""Streams over a message table stored as part files, delivered newest first; and exact balances."""

from __future__ import annotations

import os

import pytest
from builders import cancellation, message_rows, opening, write_base
from pyspark.sql import functions as F

from ledgerfold.operators.parse import is_object_text
from ledgerfold.plans import ingest, windows
from ledgerfold.schemas import MESSAGE_SCHEMA
from ledgerfold.streaming import jobs


@pytest.fixture()
def newest_first(spark, scratch):
    """Four part files, the one with the latest arrivals oldest on disk, so the stream reads it first."""
    base = write_base(spark, f"{scratch}/tables")
    rows = message_rows([opening(f"r{i}", 10.0) for i in range(40)], seconds=5)
    folder = f"{base}/topic_messages.parquet"
    for k in range(4):
        part = spark.createDataFrame(rows[k * 10:k * 10 + 10], MESSAGE_SCHEMA).coalesce(1)
        part.write.mode("append" if k else "overwrite").parquet(folder)
        for name in os.listdir(folder):
            path = f"{folder}/{name}"
            if name.endswith(".parquet") and os.stat(path).st_mtime > 10_000:
                os.utime(path, (4000 - k * 1000, 4000 - k * 1000))
    return base


def test_window_updates_and_reading_cover_all_part_files(spark, newest_first):
    assert jobs.window_stream_updates(spark, newest_first, files_per_batch=1).count() == 40
    assert ingest.read_topic_messages(spark, newest_first).count() == 40


def test_an_exactly_settled_receivable_is_not_overdrawn(spark, scratch):
    events = [opening("r", 0.12), cancellation("r", "a", 0.02), cancellation("r", "b", 0.10), cancellation("r", "c", 1.0)]
    base = write_base(spark, f"{scratch}/tables", message_rows(events[:3]))
    assert windows.overdraft_episodes(spark, base).count() == 0
    base = write_base(spark, f"{scratch}/more", message_rows(events))
    assert windows.allocate_capped(spark, base).count() == 2


def test_only_one_whole_object_is_an_object(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}junk}', '{"a":1}{"b":1}', '{"a":1},{"b":1}', "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.filter(is_object_text(F.col("t"))).orderBy("i").collect()
    assert [r.i for r in found] == [0, 1]


def test_reading_takes_a_table_stored_as_one_file(spark, data_root):
    base = f"{data_root}/odd"
    assert os.path.isfile(f"{base}/topic_messages.parquet")
    assert ingest.read_topic_messages(spark, base).count() == spark.read.parquet(f"{base}/topic_messages.parquet").count()


def test_balances_take_amounts_of_any_finite_size(spark, scratch):
    events = [opening("r", 2e17), cancellation("r", "a", 1e17), cancellation("r", "b", 5.0), cancellation("r", "c", 1e17),
              opening("s", 1e300), cancellation("s", "d", 1e300), cancellation("s", "e", 1.0),
              opening("t", 10.0), cancellation("t", "f", 1e17)]
    base = write_base(spark, f"{scratch}/tables", message_rows(events))
    granted = {r.child_id: r.granted for r in windows.allocate_capped(spark, base).collect()}
    assert granted == {"a": 1e17, "b": 5.0, "c": pytest.approx(1e17), "d": 1e300, "f": 10.0}
    after = {r.child_id: r.available_after for r in windows.balance_timeline(spark, base).collect()}
    assert after["a"] == 1e17 and after["d"] == 0 and after["f"] == pytest.approx(-1e17)
    assert windows.overdraft_episodes(spark, base).count() > 0
