"""Hand-made receivables, one case each, run through the batch jobs end to end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import cancellation, history_item, message_rows, negotiation, opening, write_base
from ledgerfold.operators import attributes as A
from ledgerfold.plans import index, ingest, lifecycle, windows


def docs_of(spark, scratch, events, history=None, key="full"):
    base = write_base(spark, os.path.join(scratch, "base"), message_rows(events), history)
    if key == "full":
        df = lifecycle.lifecycle_backfill(spark, base)
    else:
        paths = lifecycle.backfill(spark, base, key="type")
        df = spark.read.parquet(paths["documents"])
    return {r["id_recebivel"]: r for r in df.collect()}, base


def test_templates_fold_to_the_available_balance(spark, scratch):
    docs, _ = docs_of(spark, scratch, [opening("r1", 10000.0), cancellation("r1", "c1", 1500.0),
                                       negotiation("r1", "n1", 500.0)])
    d = docs["r1"]
    assert d["valor_disponivel"] == pytest.approx(8000.0)
    assert d["quantidade_eventos"] == 3
    assert d["valor_total_cancelado"] == pytest.approx(1500.0)
    assert d["ultima_atualizacao"].endswith("Z")


def test_two_cancellations_are_kept_and_sorted_by_id(spark, scratch):
    events = [opening("r1", 10000.0), cancellation("r1", "cb", 1000.0), cancellation("r1", "ca", 500.0),
              negotiation("r1", "n1", 500.0)]
    docs, _ = docs_of(spark, scratch, events)
    d = docs["r1"]
    assert d["valor_disponivel"] == pytest.approx(8000.0)
    assert [c["id_cancelamento"] for c in d["cancelamentos"]] == ["ca", "cb"]
    assert d["quantidade_cancelamentos"] == 2


def test_type_key_keeps_only_the_last_movement_of_a_type(spark, scratch):
    events = [opening("r1", 10000.0), cancellation("r1", "cb", 1000.0), cancellation("r1", "ca", 500.0),
              negotiation("r1", "n1", 500.0)]
    docs, _ = docs_of(spark, scratch, events, key="type")
    d = docs["r1"]
    assert d["valor_disponivel"] == pytest.approx(9000.0)
    assert [c["valor_cancelado"] for c in d["cancelamentos"]] == [500.0]
    assert d["quantidade_eventos"] == 3


def test_opening_only_gives_empty_lists_and_zero_totals(spark, scratch):
    docs, _ = docs_of(spark, scratch, [opening("r1", 100.0)])
    d = docs["r1"]
    assert d["valor_disponivel"] == 100.0
    assert d["cancelamentos"] == [] and d["negociacoes"] == []
    assert d["valor_total_cancelado"] == 0.0 and d["valor_total_negociado"] == 0.0
    assert d["quantidade_cancelamentos"] == 0


def test_no_opening_leaves_a_null_header_and_a_negative_balance(spark, scratch):
    docs, base = docs_of(spark, scratch, [cancellation("r1", "c1", 30.0)])
    d = docs["r1"]
    assert d["id_pagamento"] is None and d["valor_original"] is None and d["codigo_produto"] is None
    assert d["valor_disponivel"] == -30.0
    filled = {r["id_recebivel"]: r for r in lifecycle.fill_defaults(spark, base).collect()}["r1"]
    assert filled["id_pagamento"] == "" and filled["codigo_produto"] == 0 and filled["valor_original"] == 0.0
    assert filled["valor_disponivel"] == -30.0
    orphans = {r["id_recebivel"]: r for r in lifecycle.receivables_without_opening(spark, base).collect()}
    assert orphans["r1"]["movements"] == 1 and orphans["r1"]["valor_disponivel"] == -30.0


def test_overdrawn_balance_is_not_clamped(spark, scratch):
    docs, _ = docs_of(spark, scratch, [opening("r1", 100.0), cancellation("r1", "c1", 80.0),
                                       negotiation("r1", "n1", 50.0)])
    assert docs["r1"]["valor_disponivel"] == pytest.approx(-30.0)


def test_redelivery_changes_no_amount(spark, scratch):
    c = cancellation("r1", "c1", 30.0)
    events = [opening("r1", 100.0), c, c]
    docs, base = docs_of(spark, scratch, events)
    assert docs["r1"]["valor_disponivel"] == pytest.approx(70.0)
    assert docs["r1"]["quantidade_eventos"] == 2
    groups = windows.window_groups(spark, base, size="1 hour").collect()
    assert sum(g["event_count"] for g in groups) == 3


def test_upper_case_types_move_no_money(spark, scratch):
    events = [opening("r1", 100.0, tipo_evento="AGENDADO"), cancellation("r1", "c1", 10.0, tipo_evento="CANCELADO"),
              negotiation("r1", "n1", 10.0, tipo_evento=" negociado")]
    docs, _ = docs_of(spark, scratch, events)
    d = docs["r1"]
    assert d["valor_original"] is None and d["valor_disponivel"] == 0.0
    assert d["quantidade_eventos"] == 3 and d["quantidade_cancelamentos"] == 0


def test_missing_amount_is_listed_and_adds_nothing(spark, scratch):
    c = cancellation("r1", "c1", None)
    del c["valor_cancelado"]
    docs, _ = docs_of(spark, scratch, [opening("r1", 100.0), c])
    d = docs["r1"]
    assert d["valor_disponivel"] == 100.0
    assert len(d["cancelamentos"]) == 1 and d["cancelamentos"][0]["valor_cancelado"] is None


def test_text_amounts_are_read_leniently(spark, scratch):
    docs, _ = docs_of(spark, scratch, [opening("r1", "100.5"), cancellation("r1", "c1", "abc")])
    assert docs["r1"]["valor_original"] == 100.5
    assert docs["r1"]["valor_disponivel"] == 100.5


def test_codes_must_be_whole_numbers(spark, scratch):
    base = write_base(spark, os.path.join(scratch, "base"), message_rows(
        [opening("r1", 1.0, codigo_produto="12.0", modalidade="7", codigo_produto_parceiro=3.5)]))
    ev = ingest.parse_events(spark, base).collect()[0]
    assert ev["codigo_produto"] is None and ev["modalidade"] == 7 and ev["codigo_produto_parceiro"] is None


def test_missing_type_is_stored_as_unknown(spark, scratch):
    docs, base = docs_of(spark, scratch, [{"id_recebivel": "r1"}])
    assert docs["r1"]["valor_disponivel"] == 0.0 and docs["r1"]["quantidade_eventos"] == 1
    ev = ingest.parse_events(spark, base).collect()[0]
    assert ev["tipo_evento"] == "unknown"


def test_bad_input_goes_to_rejects(spark, scratch):
    # Made-up broken messages: truncated JSON, trailing junk, a non-object, no id, an empty id, a numeric id.
    events = ['{"id_recebivel": "r1", "tipo_evento": "agen', '{"id_recebivel": "r2"} junk', "[1, 2]",
              {"tipo_evento": "agendado"}, {"id_recebivel": ""}, '{"id_recebivel": 5}', opening("ok", 1.0)]
    base = write_base(spark, os.path.join(scratch, "base"), message_rows(events))
    rejects = {r["msg_seq"]: r["reason"] for r in ingest.parse_rejects(spark, base).collect()}
    assert rejects == {0: "malformed", 1: "malformed", 2: "malformed", 3: "missing_id", 4: "missing_id",
                       5: "missing_id"}
    assert [r["id_recebivel"] for r in ingest.parse_events(spark, base).collect()] == ["ok"]
    docs = lifecycle.lifecycle_backfill(spark, base).collect()
    assert [d["id_recebivel"] for d in docs] == ["ok"]


def test_fail_on_first_reject(spark, scratch):
    from ledgerfold.operators.parse import RejectedMessages
    base = write_base(spark, os.path.join(scratch, "base"), message_rows(["not json", opening("ok", 1.0)]))
    with pytest.raises(RejectedMessages):
        ingest.parse_events(spark, base, on_error="fail")


def test_null_attribute_is_left_out_of_sparse_items(spark, scratch):
    base = write_base(spark, os.path.join(scratch, "base"),
                      message_rows([cancellation("r1", "c1", 0.0, motivo=None, id_pagamento="")]))
    item = ingest.sparse_items(spark, base).collect()[0]["item"]
    assert "motivo" not in item and "id_pagamento" not in item
    assert item["valor_cancelado"] == "0.0" and item["tipo_evento"] == "cancelado"


def test_history_items_are_folded_before_messages(spark, scratch):
    history = [history_item("r1", "agendado", "agendado", {"valor_original": "1.0e+02", "id_pagamento": "p"}),
               history_item("r1", "cancelado", "cancelado", {"id_cancelamento": "c1", "valor_cancelado": "10"}),
               history_item("r1", "cancelado", "cancelado", {"id_cancelamento": "c1", "valor_cancelado": "20"},
                            batch_id=2, minute=5)]
    docs, _ = docs_of(spark, scratch, [cancellation("r1", "c2", 5.0)], history)
    d = docs["r1"]
    assert d["valor_original"] == 100.0
    assert d["valor_total_cancelado"] == pytest.approx(25.0)
    assert d["quantidade_eventos"] == 3


def test_replace_and_merge_of_index_writes(spark, scratch):
    from ledgerfold.operators.documents import current_merge, current_replace
    rows = [("r1", 1, "pay", 100.0, 1), ("r1", 2, None, 90.0, 2)]
    writes = spark.createDataFrame(rows, "id_recebivel string, write_id bigint, id_pagamento string, "
                                         "valor_disponivel double, minute int").withColumn(
        "written_at", F.timestamp_seconds(F.col("minute") * 60)).drop("minute")
    replaced = current_replace(writes).collect()[0]
    merged = current_merge(writes).collect()[0]
    assert replaced["id_pagamento"] is None and replaced["valor_disponivel"] == 90.0
    assert merged["id_pagamento"] == "pay" and merged["valor_disponivel"] == 90.0 and merged["write_id"] == 2


def F_ms(ts) -> int:
    import datetime as dt
    return int((ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
               .total_seconds() * 1000)


def test_capped_grants_draw_on_one_balance(spark, scratch):
    events = [opening("r1", 100.0), cancellation("r1", "c1", 60.0), negotiation("r1", "n1", 70.0),
              cancellation("r1", "c2", 10.0)]
    base = write_base(spark, os.path.join(scratch, "base"), message_rows(events))
    grants = {r["child_id"]: r for r in windows.allocate_capped(spark, base).collect()}
    assert set(grants) == {"c1", "n1"}
    assert grants["c1"]["granted"] == 60.0 and grants["n1"]["granted"] == pytest.approx(40.0)
    assert grants["n1"]["remaining_after"] == 0.0


def test_stamp_uses_the_given_clock(spark, scratch):
    import datetime as dt
    base = write_base(spark, os.path.join(scratch, "base"), message_rows([opening("r1", 1.0)]))
    now = dt.datetime(2026, 5, 1, 12, 30, 45, 123456, tzinfo=dt.timezone.utc)
    row = lifecycle.stamp_updated(spark, base, now=now).collect()[0]
    assert row["ultima_atualizacao"] == "2026-05-01T12:30:45.123456Z"


def test_paths_other_than_plain_fields_are_refused(spark, scratch):
    from ledgerfold.operators.attributes import UnsupportedPath
    base = write_base(spark, os.path.join(scratch, "base"), message_rows([opening("r1", 1.0)]))
    with pytest.raises(UnsupportedPath):
        ingest.extract_keys(spark, base, id_path="$..id_recebivel")
    with pytest.raises(UnsupportedPath):
        ingest.extract_keys(spark, base, sort_path="$.items[?(@.x)]")


def test_encode_attributes_tags(spark, scratch):
    # Made-up event with one attribute of each JSON kind.
    raw = '{"id_recebivel":"r1","tipo_evento":"agendado","s":"x","n":1.5,"b":true,"z":null,"o":{"k":[1,2]}}'
    base = write_base(spark, os.path.join(scratch, "base"), message_rows([raw]))
    got = {r["name"]: (r["tag"], r["text"]) for r in ingest.encode_attributes(spark, base).collect()}
    assert got == {"s": ("S", "x"), "n": ("N", "1.5"), "b": ("BOOL", "true"), "z": ("S", "null"),
                   "o": ("S", '{"k":[1,2]}')}


def test_attribute_types_are_read_once_per_message(spark, capsys):
    """The plan, last step first, reads the types before it makes one row per attribute."""
    messages = spark.createDataFrame([], "msg_seq long, value string, arrival_ts timestamp")
    A.encode_attributes(A.extract_keys(messages.union(messages))).explain("extended")
    plan = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized")[0]
    assert "variant" in plan.lower() and "VariantType" not in plan.split("Generate")[0]


def test_lenient_numbers(spark):
    from ledgerfold.functions.numbers import lenient_double, lenient_int
    texts = [" 12 ", "12.0", "1.5E+03", "abc", "1e2", "99999999999", "-7", "", None, "0x1p3", "12d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["i"]) for r in df.select("t", lenient_double(F.col("t")).alias("d"),
                                                         lenient_int(F.col("t")).alias("i")).collect()}
    assert got[" 12 "] == (12.0, 12) and got["12.0"] == (12.0, None) and got["1.5E+03"] == (1500.0, None)
    assert got["abc"] == (None, None) and got["1e2"] == (100.0, None) and got["99999999999"] == (99999999999.0, None)
    assert got["-7"] == (-7.0, -7) and got[""] == (None, None) and got["0x1p3"] == (None, None)
    assert got["12d"] == (None, None)


def test_reconciliation_tolerance(spark):
    from ledgerfold.operators.reconcile import check_columns
    rows = [("a", 10.01, 10.0), ("b", 10.02, 10.0)]
    df = spark.createDataFrame(rows, "id_recebivel string, valor_total_cancelado double, h_cancelled_sum double")
    df = df.withColumn("h_cancellations", F.lit(1))
    got = {r["id_recebivel"]: r["f"] for r in df.select("id_recebivel",
                                                        check_columns()["cancelled_total"].alias("f")).collect()}
    assert got == {"a": False, "b": True}


def test_injected_faults_fail_exactly_their_checks(spark, scratch):
    """Corrupt documents on purpose and check that each fault trips exactly its checks."""
    from ledgerfold.operators.reconcile import history_profile, reconcile
    from ledgerfold.operators.history import scan_history
    history = [history_item("r1", "agendado", "agendado", {"valor_original": "100"}),
               history_item("r1", "cancelado#c1", "cancelado", {"id_cancelamento": "c1", "valor_cancelado": "10"}),
               history_item("r1", "negociado#n1", "negociado", {"id_negociacao": "n1", "valor_negociado": "5"})]
    hist = spark.createDataFrame(history, "id_recebivel string, sort_key string, tipo_evento string, "
                                          "attrs map<string,string>, batch_id bigint, written_at timestamp")
    profile = history_profile(scan_history(hist))
    doc_schema = ("id_recebivel string, valor_original double, valor_total_cancelado double, "
                  "valor_total_negociado double, quantidade_eventos int, quantidade_cancelamentos int, "
                  "quantidade_negociacoes int, cancelamentos array<struct<id_cancelamento:string>>, "
                  "negociacoes array<struct<id_negociacao:string>>")
    good = ("r1", 100.0, 10.0, 5.0, 3, 1, 1, [("c1",)], [("n1",)])
    cases = {
        "good": (good, []),
        "missing_cancellation": (("r1", 100.0, 0.0, 5.0, 3, 0, 1, [], [("n1",)]),
                                 ["cancellation_count", "cancelled_total", "array_size"]),
        "null_original": (("r1", None, 10.0, 5.0, 3, 1, 1, [("c1",)], [("n1",)]), ["original_amount"]),
        "missing_negotiation": (("r1", 100.0, 10.0, 0.0, 3, 1, 0, [("c1",)], []),
                                ["negotiation_count", "negotiated_total", "array_size"]),
        "stale_count": (("r1", 100.0, 10.0, 5.0, 2, 1, 1, [("c1",)], [("n1",)]), ["event_count"]),
    }
    for name, (doc, expected) in cases.items():
        docs = spark.createDataFrame([doc], doc_schema)
        got = reconcile(docs, profile).collect()[0]
        assert got["errors"] == expected, name
        assert got["status"] == ("OK" if not expected else "ERROR")
    orphan_doc = spark.createDataFrame([("r9", 1.0, 0.0, 0.0, 1, 0, 0, [], [])], doc_schema)
    got = {r["id_recebivel"]: r["errors"] for r in reconcile(orphan_doc, profile).collect()}
    assert got == {"r9": ["no_history"], "r1": ["no_document"]}


def test_get_document_filter_reaches_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    ids = [r["id_recebivel"] for r in index.first_documents(spark, base, n=1).collect()]
    df = index.get_document(spark, base, ids[0])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id_recebivel), EqualTo(id_recebivel," in plan
    assert df.count() == 1


def test_dates_and_hours_are_utc_whatever_the_session_zone(spark):
    from ledgerfold.functions.times import utc_date, utc_hour
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2026-03-02T01:30:00Z",)], "t string").select(
            F.to_timestamp("t").alias("ts"))
        row = df.select(utc_date(F.col("ts")).alias("d"), F.unix_seconds(utc_hour(F.col("ts"))).alias("h")).collect()[0]
        assert str(row["d"]) == "2026-03-02"
        assert row["h"] == 1772413200
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_reconcile_command_signals_failure(spark, data_root):
    from ledgerfold.__main__ import main
    assert main(["reconcile", "--tables", os.path.join(data_root, "odd")]) == 1


def test_conform_rejects_unreadable_dates_and_times(spark, scratch):
    import datetime as dt
    import oracle
    from ledgerfold.plans import index_sql
    schema = ("write_id bigint, id_recebivel string, data_vencimento string, timestamp string, "
              "cancelamentos array<struct<id_cancelamento:string,data_cancelamento:string,valor_cancelado:double,"
              "motivo:string>>, negociacoes array<struct<id_negociacao:string,data_negociacao:string,"
              "valor_negociado:double>>, valor_disponivel double, window_start bigint, window_end bigint, "
              "written_at timestamp")
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up documents: one clean, and one fault of each kind the index would refuse.
    rows = [(1, "good", "2026-05-01", "2026-03-02T00:00:00-03:00", [("c1", "2026-03-02", 1.0, "m")], [], 9.0,
             1772409600, 1772409615, at),
            (2, "bad_due", "2026-13-40", "", [], [], 1.0, 1772409600000, 1772409615000, at),
            (3, "bad_time", None, "yesterday", [], [("n1", "02/03/2026", 1.0)], 1.0, None, None, at),
            (4, "bad_list", "", None, [("c1", "2026-3-2", 1.0, None)], None, 1.0, None, None, at)]
    docs = spark.createDataFrame(rows, schema)
    base = write_base(spark, os.path.join(scratch, "base"), index=docs)
    rejects = {r["id_recebivel"]: r["fields"] for r in index.conform_rejects(spark, base).collect()}
    assert rejects == {"bad_due": ["data_vencimento"], "bad_time": ["data_negociacao", "timestamp"],
                       "bad_list": ["data_cancelamento"]}
    accepted = index.conform_documents(spark, base).collect()
    assert [r["id_recebivel"] for r in accepted] == ["good"]
    good = accepted[0]
    assert str(good["data_vencimento"]) == "2026-05-01"
    assert good["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() == 1772409600
    assert not oracle.compare(index.conform_rejects(spark, base), index_sql.CONFORM_REJECTS_SQL, base,
                              ["id_recebivel"])
    assert not oracle.compare(index.conform_documents(spark, base), index_sql.CONFORM_DOCUMENTS_SQL, base,
                              ["id_recebivel"])


def test_window_documents_follow_changing_openings(spark, scratch):
    import oracle
    from ledgerfold.plans import windows_sql
    # Made-up receivable: a stored opening without amount, then openings re-sent across windows with new amounts,
    # a second opening item (carrying a movement id) and movements in between.
    events = [(opening("r1", None), 1), (cancellation("r1", "c1", 5.0), 2), (opening("r1", 100.0), 20),
              (opening("r1", 100.0), 21), (opening("r1", 90.0, id_negociacao="x"), 40),
              (negotiation("r1", "n1", 10.0), 41), (opening("r1", None), 60), (cancellation("r1", "c1", 7.0), 61)]
    history = [history_item("r1", "agendado", "agendado", {"id_pagamento": "p"})]
    base = write_base(spark, os.path.join(scratch, "base"), message_rows(events), history)
    got = windows.window_documents(spark, base)
    assert got.count() == 4
    assert not oracle.compare(got, windows_sql.WINDOW_DOCUMENTS_SQL, base, ["doc_id"])
    by_end = {r["window_end"]: r for r in got.collect()}
    values = [by_end[k]["valor_original"] for k in sorted(by_end)]
    assert values == [None, 100.0, 100.0, 90.0]
