"""Messages that do not parse are stored by many tasks, however many there are."""

from __future__ import annotations

import os

from builders import message_rows, opening
from pyspark.sql import functions as F

from ledgerfold.operators.attributes import extract_keys, without_key
from ledgerfold.plans import common
from ledgerfold.schemas import MESSAGE_SCHEMA


def test_rejects_of_a_bucketed_write_go_through_several_tasks(spark, scratch):
    broken = [f"not json {i}" for i in range(200)]  # made-up broken messages
    messages = spark.createDataFrame(message_rows([*broken, opening("r", 1.0)]), MESSAGE_SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join tasks as small as these
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        events, rejects = common.write_parsed(spark, messages, f"{scratch}/parsed", buckets=32)
    finally:
        spark.conf.set(setting, before)
    assert common.read_rejects(spark, rejects).count() == 200 and common.read_events(spark, events).count() == 1
    assert len([f for f in os.listdir(f"{rejects}/bucket=-1") if f.endswith(".parquet")]) > 1


def test_messages_without_a_key_are_told_by_their_own_text(spark):
    # made-up messages
    rows = [(1, '{"id": "a"}'), (1, '{"other": 1}'), (2, '{"id": null}'), (3, "no json"), (4, None), (None, '{"id": 7}')]
    messages = spark.createDataFrame(rows, "msg_seq long, value string").withColumn("arrival_ts", F.current_timestamp())
    rejected = without_key(messages, "$.id")
    assert {(r.msg_seq, r.value) for r in rejected.collect()} == set(rows[1:5])
    assert extract_keys(messages, "$.id", "$.other").count() == 2
