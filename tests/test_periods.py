"""Item versions, active ids and lateness limits against plain versions over the stored tables."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from builders import EPOCH, cancellation, history_item, message_rows, opening, write_base
from pyspark.sql import functions as F

from ledgerfold.functions.times import parse_rfc3339
from ledgerfold.operators import versions
from ledgerfold.plans import common, periods


def at(seconds):
    return (EPOCH + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def test_versions_of_a_rewritten_item(spark, scratch):
    history = [history_item("a", "agendado", "agendado", {"valor_original": "5"}, minute=m, batch_id=m) for m in (0, 1)]
    history += [history_item("a", "agendado", "agendado", {"valor_original": "6"}, minute=2, batch_id=b) for b in (8, 9)]
    sent = [opening("a", 7), opening("a", 7), {**opening("a", 7), "origem": {"x": 1}, "motivo": ""}, opening("a", 7),
            cancellation("a", "c", 1), "broken"]
    made = periods.history_versions(spark, write_base(spark, scratch, message_rows(sent), history))
    rows = made.filter("tipo_evento = 'agendado'").orderBy("version").collect()
    assert [(r.version, r.attrs["valor_original"], r.attrs.get("origem")) for r in rows] == [
        (1, "5", None), (2, "6", None), (3, "7", None), (4, "7", '{"x":1}'), (5, "7", None)]
    assert [r.valid_from for r in rows[2:]] == [at(0), at(2), at(3)]
    assert [r.valid_to for r in rows] == [*[r.valid_from for r in rows[1:]], None]
    assert "motivo" not in rows[3].attrs and "tipo_evento" not in rows[3].attrs
    now = versions.held_at(made, EPOCH + dt.timedelta(seconds=2)).collect()
    assert [r.version for r in now] == [4]


def test_the_last_versions_are_the_upserted_items(spark, data_root):
    base = f"{data_root}/odd"
    made = periods.history_versions(spark, base)
    key = ["id_recebivel", "tipo_evento", "child_id"]
    last = made.filter("valid_to is null")
    assert last.count() == last.dropDuplicates(key).count() == common.items(spark, base).count()
    assert made.filter("valid_to <= valid_from").count() == 0


@pytest.fixture(scope="module")
def timed(spark, data_root):
    events, _ = common.parsed_messages(spark, f"{data_root}/odd", keep=["topic"])
    return events.withColumn("at", parse_rfc3339(F.col("timestamp"))).filter("at is not null")


def test_active_ids_are_close_to_the_exact_counts(spark, data_root, timed):
    base = f"{data_root}/odd"
    attrs = F.col("attrs")
    stored = common.current_history(spark, base).select(
        "id_recebivel", attrs["id_pagamento"], parse_rfc3339(attrs["timestamp"]).alias("at")).filter("at is not null")
    seen = defaultdict(lambda: (set(), set()))
    for rid, payment, when in stored.union(timed.select("id_recebivel", "id_pagamento", "at")).collect():
        seen[when.date()][0].add(rid)
        seen[when.date()][1].update([payment] if payment else [])
    got = periods.active_ids_by_period(spark, base).collect()
    assert {r.day for r in got} == seen.keys()
    for r in got:
        for k, name in enumerate(("receivables", "payments")):
            for n in (1, 7, 30):
                exact = len(set().union(*(seen[d][k] for d in seen.keys() & {r.day - dt.timedelta(days=i) for i in range(n)})))
                assert abs(r[f"{name}_{n}d"] - exact) <= max(1, 0.05 * exact)


def test_lateness_limits_accept_their_share_of_events(spark, data_root, timed):
    lags = defaultdict(list)
    for topic, lag in timed.select("topic", (F.unix_micros("arrival_ts") - F.unix_micros("at")) / 1e6).collect():
        lags[topic].append(lag)
        lags[None].append(lag)
    got = periods.lateness_limits(spark, f"{data_root}/odd").collect()
    assert len(got) == 4 * len(lags)
    for r in got:
        known = sorted(lags[r.topic])
        assert r.events == len(known)
        assert 100 * bisect.bisect_right(known, r.limit_seconds) / len(known) >= r.percent - 0.1
        assert 100 * bisect.bisect_left(known, r.limit_seconds) / len(known) <= r.percent + 0.1
