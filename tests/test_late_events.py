"""Events that arrive after their window has closed are dropped and counted, however the stream is cut."""

from __future__ import annotations

import pytest
from builders import message_rows, opening, write_base

from ledgerfold.schemas import MESSAGE_SCHEMA
from ledgerfold.streaming import jobs

# Made-up event times in order of arrival. Of the five events of window 00:00, one comes while the window still
# accepts events (latest time 00:05:59) and two come once it has closed.
TIMES = ["00:01:00", "00:04:00", "00:05:59", "00:02:00", "00:06:00", "00:03:00", "00:03:30", "00:07:00"]


@pytest.mark.parametrize("files", [1, 4])
def test_late_events_are_dropped_and_counted(spark, scratch, files):
    rows = message_rows([opening("r", 10.0, timestamp=f"2026-03-02T{t}Z") for t in TIMES])
    base = write_base(spark, f"{scratch}/tables", rows[:len(rows) // files])
    for k in range(1, files):
        part = rows[k * len(rows) // files:(k + 1) * len(rows) // files]
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{base}/topic_messages.parquet")
    found = jobs.late_events_dropped(spark, base, files_per_batch=1).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.event_count, r.dropped) for r in found] == [(0, 3, 2), (5, 3, 2)]


def test_a_table_stored_as_a_single_file_is_streamed(spark, data_root):
    found = jobs.late_events_dropped(spark, f"{data_root}/sf0.001").collect()
    assert found and found[0].dropped > 0
