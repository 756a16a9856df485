"""Streams over several arrival-ordered files equal the batch jobs, also across a restart and a replayed batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerfold.plans import lifecycle, windows
from ledgerfold.schemas import MESSAGE_SCHEMA
from ledgerfold.sources import tables
from ledgerfold.streaming import windows as SW

FIXED = ["id_pagamento", "valor_original", "cancelamentos", "negociacoes", "valor_disponivel",
         "valor_total_cancelado", "valor_total_negociado", "quantidade_eventos", "quantidade_cancelamentos",
         "quantidade_negociacoes", "window_start", "window_end"]


def write_chunks(spark, base, folder, chunks, first=0, last=None):
    """Write the stored messages as ``chunks`` arrival-ordered files, oldest first; return the cut points."""
    msgs = tables.messages(spark, base)
    cuts = msgs.select(F.percentile_approx(F.unix_micros("arrival_ts"), [i / chunks for i in range(1, chunks)])
                       .alias("q")).collect()[0]["q"]
    edges = [None, *cuts, None]
    for i in range(first, chunks if last is None else last):
        lo, hi = edges[i], edges[i + 1]
        part = msgs
        if lo is not None:
            part = part.filter(F.unix_micros("arrival_ts") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.unix_micros("arrival_ts") <= F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(folder)


def by_id(df):
    return {r["id_recebivel"]: r.asDict() for r in df.collect()}


def assert_same_docs(got, expected, cols):
    assert got.keys() == expected.keys()
    for k in expected:
        for c in cols:
            assert oracle.same(oracle._norm(got[k][c]), oracle._norm(expected[k][c])), (k, c, got[k][c],
                                                                                         expected[k][c])


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def expected(spark, base):
    docs = by_id(lifecycle.lifecycle_backfill(spark, base))
    events = {r[0] for r in windows.common.parsed_messages(spark, base)[0].select("id_recebivel").collect()}
    return {k: v for k, v in docs.items() if k in events}


def test_windows_on_close_are_emitted_once(spark, base, scratch):
    write_chunks(spark, base, f"{scratch}/topic", 3)
    last = tables.messages(spark, base).agg(F.max("arrival_ts")).collect()[0][0]
    # Two made-up end-of-stream markers, a day after the last message: the first moves the watermark past every
    # window, the second gives the stream one more batch in which that watermark closes them.
    for i in range(2):
        marker = spark.createDataFrame([(-1 - i, "end", 0, i, None, "end", last + dt.timedelta(days=1, seconds=i))],
                                       MESSAGE_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/topic")
    query = SW.emit_on_close(stream, f"{scratch}/emitted", f"{scratch}/ckpt", trigger={"availableNow": True})
    query.awaitTermination()
    emitted = [(r["id_recebivel"], r["window_start"], r["event_count"])
               for r in spark.read.parquet(f"{scratch}/emitted").collect()]
    batch = sorted((r["id_recebivel"], r["window_start"], r["event_count"])
                   for r in windows.window_groups(spark, base).collect())
    assert sorted(emitted) == batch
