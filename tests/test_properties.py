"""Property tests: random event histories against small brute-force versions of the same rules."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import cancellation, message_rows, negotiation, opening, write_base
from ledgerfold.plans import lifecycle, windows

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.floats(min_value=0, max_value=10_000, allow_nan=False).map(lambda x: round(x, 2)))
child_ids = st.sampled_from(["a", "b", "c", "d"])


@st.composite
def histories(draw):
    """Events of a few made-up receivables in arrival order, with repeated ids, redeliveries and odd types."""
    events = []
    for r in range(draw(st.integers(1, 4))):
        rid = f"r{r}"
        for _ in range(draw(st.integers(1, 7))):
            kind = draw(st.sampled_from(["open", "cancel", "negotiate", "other", "again"]))
            if kind == "open":
                events.append(opening(rid, draw(amounts)))
            elif kind == "cancel":
                events.append(cancellation(rid, draw(child_ids), draw(amounts)))
            elif kind == "negotiate":
                events.append(negotiation(rid, draw(child_ids), draw(amounts)))
            elif kind == "other":
                events.append({"id_recebivel": rid, "tipo_evento": draw(st.sampled_from(["CANCELADO", "x"]))})
            elif events:
                events.append(events[-1])
    return events


def brute_force_fold(events: list[dict]) -> dict:
    """The lifecycle rules applied one event at a time, in arrival order."""
    items: dict = {}
    order: dict = {}
    for pos, ev in enumerate(events):
        tipo = ev.get("tipo_evento") or "unknown"
        child = ev.get("id_cancelamento") or ev.get("id_negociacao")
        key = (ev["id_recebivel"], tipo, child)
        items[key] = ev
        order[key] = pos
    docs: dict = {}
    for (rid, tipo, _), ev in sorted(items.items(), key=lambda kv: order[kv[0]]):
        d = docs.setdefault(rid, {"original": None, "cancelled": 0.0, "negotiated": 0.0, "events": 0,
                                  "cancellations": 0, "negotiations": 0})
        d["events"] += 1
        if tipo == "agendado" and d["original"] is None and ev.get("valor_original") is not None:
            d["original"] = ev["valor_original"]
        if tipo == "cancelado":
            d["cancelled"] += ev.get("valor_cancelado") or 0.0
            d["cancellations"] += 1
        if tipo == "negociado":
            d["negotiated"] += ev.get("valor_negociado") or 0.0
            d["negotiations"] += 1
    for d in docs.values():
        d["available"] = (d["original"] or 0.0) - d["cancelled"] - d["negotiated"]
    return docs


def brute_force_grants(events: list[dict]) -> dict:
    docs = brute_force_fold(events)
    items: dict = {}
    order: dict = {}
    for pos, ev in enumerate(events):
        tipo = ev.get("tipo_evento") or "unknown"
        child = ev.get("id_cancelamento") or ev.get("id_negociacao")
        items[(ev["id_recebivel"], tipo, child)] = ev
        order[(ev["id_recebivel"], tipo, child)] = pos
    grants = {}
    remaining = {rid: d["original"] for rid, d in docs.items()}
    for key in sorted(items, key=lambda k: order[k]):
        rid, tipo, child = key
        amount = items[key].get("valor_cancelado" if tipo == "cancelado" else "valor_negociado")
        if tipo not in ("cancelado", "negociado") or amount is None or amount < 0:
            continue
        left = remaining[rid]
        if left is None or docs[rid]["original"] is None or docs[rid]["original"] <= 0:
            continue
        grant = min(amount, left)
        remaining[rid] = left - grant
        if grant > 0:
            grants[key] = (grant, remaining[rid])
    return grants


@SETTINGS
@given(events=histories())
def test_fold_equals_event_by_event_rules(spark, events):
    import tempfile
    base = write_base(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), message_rows(events))
    got = {r["id_recebivel"]: r for r in lifecycle.lifecycle_backfill(spark, base).collect()}
    want = brute_force_fold(events)
    assert got.keys() == want.keys()
    for rid, d in want.items():
        g = got[rid]
        assert g["valor_original"] == d["original"]
        assert g["valor_disponivel"] == pytest.approx(d["available"], abs=1e-6)
        assert g["valor_total_cancelado"] == pytest.approx(d["cancelled"], abs=1e-6)
        assert (g["quantidade_eventos"], g["quantidade_cancelamentos"], g["quantidade_negociacoes"]) == (
            d["events"], d["cancellations"], d["negotiations"])
        assert len(g["cancelamentos"]) == g["quantidade_cancelamentos"]
        total = g["valor_disponivel"] + g["valor_total_cancelado"] + g["valor_total_negociado"]
        assert total == pytest.approx(g["valor_original"] or 0.0, abs=1e-6)


@SETTINGS
@given(events=histories())
def test_capped_grants_equal_a_sequential_loop(spark, events):
    import tempfile
    base = write_base(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), message_rows(events))
    got = {(r["id_recebivel"], r["tipo_evento"], r["child_id"]): (r["granted"], r["remaining_after"])
           for r in windows.allocate_capped(spark, base).collect()}
    want = brute_force_grants(events)
    assert got.keys() == want.keys()
    for k, (grant, left) in want.items():
        assert got[k][0] == pytest.approx(grant, abs=1e-6)
        assert got[k][1] == pytest.approx(left, abs=1e-6)
    per_receivable: dict = {}
    for (rid, _, _), (grant, _) in got.items():
        per_receivable[rid] = per_receivable.get(rid, 0.0) + grant
    originals = brute_force_fold(events)
    for rid, total in per_receivable.items():
        assert total <= originals[rid]["original"] + 1e-6


def test_chunked_running_sum_equals_a_plain_running_sum(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from ledgerfold.plans.windows import chunked_running_sum
    rows = [("hot", i, float(i % 7)) for i in range(2000)] + [("cold", i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = chunked_running_sum(df, "k", ["t"], F.floor(F.col("t") / 100), "v", "cum")
    plain = df.withColumn("cum2", F.sum("v").over(Window.partitionBy("k").orderBy("t")
                                                   .rowsBetween(Window.unboundedPreceding, 0)))
    joined = got.join(plain, ["k", "t"])
    assert joined.count() == len(rows)
    assert joined.filter(F.abs(F.col("cum") - F.col("cum2")) > 1e-9).count() == 0
    assert os.environ.get("TEST_DATA_DIR") is not None


def brute_force_episodes(events: list[dict]) -> dict:
    """Overdraft runs per receivable, walking its movements in arrival order."""
    docs = brute_force_fold(events)
    items: dict = {}
    order: dict = {}
    for pos, ev in enumerate(events):
        tipo = ev.get("tipo_evento") or "unknown"
        child = ev.get("id_cancelamento") or ev.get("id_negociacao")
        items[(ev["id_recebivel"], tipo, child)] = ev
        order[(ev["id_recebivel"], tipo, child)] = pos
    out: dict = {}
    balance = {rid: (d["original"] or 0.0) for rid, d in docs.items()}
    state: dict = {}
    for key in sorted(items, key=lambda k: order[k]):
        rid, tipo, _ = key
        if tipo not in ("cancelado", "negociado"):
            continue
        amount = items[key].get("valor_cancelado" if tipo == "cancelado" else "valor_negociado") or 0.0
        balance[rid] -= amount
        runs = out.setdefault(rid, [])
        if balance[rid] < 0:
            if not state.get(rid):
                runs.append({"movements": 0, "lowest": balance[rid], "recovered": False})
                state[rid] = True
            runs[-1]["movements"] += 1
            runs[-1]["lowest"] = min(runs[-1]["lowest"], balance[rid])
        elif state.get(rid):
            runs[-1]["recovered"] = True
            state[rid] = False
    return {rid: runs for rid, runs in out.items() if runs}


@SETTINGS
@given(events=histories())
def test_overdraft_episodes_equal_a_walk_through_the_movements(spark, events):
    import tempfile
    base = write_base(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), message_rows(events))
    got: dict = {}
    for r in windows.overdraft_episodes(spark, base).orderBy("id_recebivel", "episode").collect():
        got.setdefault(r["id_recebivel"], []).append(
            {"movements": r["movements"], "lowest": r["lowest"], "recovered": r["recovered_at"] is not None})
    want = brute_force_episodes(events)
    assert got.keys() == want.keys()
    for rid in want:
        assert len(got[rid]) == len(want[rid])
        for g, w in zip(got[rid], want[rid]):
            assert g["movements"] == w["movements"] and g["recovered"] == w["recovered"]
            assert g["lowest"] == pytest.approx(w["lowest"], abs=1e-6)


def test_chunked_previous_crosses_chunk_boundaries(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from ledgerfold.plans.windows import chunked_previous
    rows = [("hot", i, i * 3) for i in range(0, 600, 2)] + [("cold", 1, 7)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = chunked_previous(df, "k", ["t"], F.floor(F.col("t") / 50), "v", "prev")
    plain = df.withColumn("prev2", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    joined = got.join(plain, ["k", "t"])
    assert joined.count() == len(rows)
    assert joined.filter(~F.col("prev").eqNullSafe(F.col("prev2"))).count() == 0
