"""Each checkable job against its reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import os

import pytest

import oracle
from ledgerfold.plans import customers, customers_sql, index, index_sql, ingest, lifecycle, lifecycle_sql, repair, upkeep_sql, windows, windows_sql
from ledgerfold.plans.common import parsed_messages
from ledgerfold.streaming import jobs as streams

ID = ["id_recebivel"]

CASES = [
    ("parse_events", ingest.parse_events, lifecycle_sql.PARSE_EVENTS_SQL, ["msg_seq"]),
    ("parse_rejects", ingest.parse_rejects, lifecycle_sql.PARSE_REJECTS_SQL, ["msg_seq"]),
    ("scan_history", ingest.scan_history, lifecycle_sql.SCAN_HISTORY_SQL, ["id_recebivel", "sort_key"]),
    ("upsert_history", lifecycle.upsert_history, lifecycle_sql.UPSERT_HISTORY_SQL,
     ["id_recebivel", "tipo_evento", "child_id"]),
    ("upsert_history_by_type", lifecycle.upsert_history_by_type, lifecycle_sql.UPSERT_HISTORY_BY_TYPE_SQL,
     ["id_recebivel", "tipo_evento"]),
    ("lifecycle_documents", lifecycle.lifecycle_documents, lifecycle_sql.LIFECYCLE_DOCUMENTS_SQL, ID),
    ("lifecycle_backfill", lifecycle.lifecycle_backfill, lifecycle_sql.LIFECYCLE_BACKFILL_SQL, ID),
    ("lifecycle_by_type_key", lifecycle.lifecycle_by_type_key, lifecycle_sql.LIFECYCLE_BY_TYPE_KEY_SQL, ID),
    ("lifecycle_window_count", lifecycle.lifecycle_window_count, lifecycle_sql.LIFECYCLE_WINDOW_COUNT_SQL, ID),
    ("header_fields", lifecycle.header_fields, lifecycle_sql.HEADER_FIELDS_SQL, ID),
    ("cancellation_list", lifecycle.cancellation_list, lifecycle_sql.CANCELLATION_LIST_SQL, ID),
    ("negotiation_list", lifecycle.negotiation_list, lifecycle_sql.NEGOTIATION_LIST_SQL, ID),
    ("movement_totals", lifecycle.movement_totals, lifecycle_sql.MOVEMENT_TOTALS_SQL, ID),
    ("available_balance", lifecycle.available_balance, lifecycle_sql.AVAILABLE_BALANCE_SQL, ID),
    ("fill_defaults", lifecycle.fill_defaults, lifecycle_sql.FILL_DEFAULTS_SQL, ID),
    ("receivables_without_opening", lifecycle.receivables_without_opening,
     lifecycle_sql.RECEIVABLES_WITHOUT_OPENING_SQL, ID),
    ("cancellation_reasons", lifecycle.cancellation_reasons, lifecycle_sql.CANCELLATION_REASONS_SQL, ["reason"]),
    ("maturity_schedule", lifecycle.maturity_schedule, lifecycle_sql.MATURITY_SCHEDULE_SQL, ["due_date"]),
    ("customer_balances", customers.customer_balances, customers_sql.CUSTOMER_BALANCES_SQL, ["codigo_cliente"]),
    ("customer_index", lambda spark, folder: customers.customer_index(spark, folder).drop("ultima_atualizacao"),
     customers_sql.CUSTOMER_INDEX_SQL, ID),
    ("portfolio_rollforward", lifecycle.portfolio_rollforward, windows_sql.PORTFOLIO_ROLLFORWARD_SQL, ["day"]),
    ("payment_reconciliation", index.payment_reconciliation, index_sql.PAYMENT_RECONCILIATION_SQL, ID),
    ("current_documents_replace", index.current_documents_replace, index_sql.CURRENT_DOCUMENTS_REPLACE_SQL, ID),
    ("current_documents_merge", index.current_documents_merge, index_sql.CURRENT_DOCUMENTS_MERGE_SQL, ID),
    ("normalize_window_units", index.normalize_window_units, index_sql.NORMALIZE_WINDOW_UNITS_SQL, ID),
    ("table_counts", index.table_counts, index_sql.TABLE_COUNTS_SQL, []),
    ("portfolio_totals", index.portfolio_totals, index_sql.PORTFOLIO_TOTALS_SQL, []),
    ("portfolio_means", index.portfolio_means, index_sql.PORTFOLIO_MEANS_SQL, []),
    ("distinct_ids", index.distinct_ids, index_sql.DISTINCT_IDS_SQL, []),
    ("overdrawn_documents", index.overdrawn_documents, index_sql.OVERDRAWN_DOCUMENTS_SQL, ID),
    ("documents_with_cancellations", index.documents_with_cancellations,
     index_sql.DOCUMENTS_WITH_CANCELLATIONS_SQL, ID),
    ("latest_documents", index.latest_documents, index_sql.LATEST_DOCUMENTS_SQL, ["rank"]),
    ("first_documents", index.first_documents, index_sql.FIRST_DOCUMENTS_SQL, ["rank"]),
    ("payment_totals", index.payment_totals, index_sql.PAYMENT_TOTALS_SQL, ["id_pagamento"]),
    ("portfolio_report", index.portfolio_report, index_sql.PORTFOLIO_REPORT_SQL, []),
    ("history_profile", index.history_profile, index_sql.HISTORY_PROFILE_SQL, ID),
    ("pair_with_history", index.pair_with_history, index_sql.PAIR_WITH_HISTORY_SQL, ID),
    ("reconcile_checks", index.reconcile_checks, index_sql.RECONCILE_CHECKS_SQL, ID),
    ("reconcile_index", index.reconcile_index, index_sql.RECONCILE_INDEX_SQL, ID),
    ("documents_without_history", index.documents_without_history, index_sql.DOCUMENTS_WITHOUT_HISTORY_SQL, ID),
    ("ids_without_document", index.ids_without_document, index_sql.IDS_WITHOUT_DOCUMENT_SQL, ID),
    ("window_groups", windows.window_groups, windows_sql.WINDOW_GROUPS_SQL, ["id_recebivel", "window_start"]),
    ("explode_window_events", windows.explode_window_events, windows_sql.EXPLODE_WINDOW_EVENTS_SQL, ["msg_seq"]),
    ("event_time_windows", windows.event_time_windows, windows_sql.EVENT_TIME_WINDOWS_SQL,
     ["id_recebivel", "window_start"]),
    ("customer_window_rollup", windows.customer_window_rollup, windows_sql.CUSTOMER_WINDOW_ROLLUP_SQL,
     ["codigo_cliente", "janela_tempo"]),
    ("arrival_lag", windows.arrival_lag, windows_sql.ARRIVAL_LAG_SQL, ["topic", "hour"]),
    ("daily_movements", windows.daily_movements, windows_sql.DAILY_MOVEMENTS_SQL, ["day", "tipo_evento"]),
    ("reject_summary", ingest.reject_summary, windows_sql.REJECT_SUMMARY_SQL, ["topic", "reason"]),
    ("events_of_type", ingest.events_of_type, windows_sql.EVENTS_OF_TYPE_SQL, ["msg_seq"]),
    ("redelivered_messages", ingest.redelivered_messages, windows_sql.REDELIVERED_MESSAGES_SQL,
     ["topic", "msg_key", "value"]),
    ("lenient_numbers", ingest.lenient_numbers, windows_sql.LENIENT_NUMBERS_SQL,
     ["id_recebivel", "sort_key", "written_at", "name"]),
    ("get_history", ingest.get_history, windows_sql.GET_HISTORY_SQL, ["position"]),
    ("history_by_customer", ingest.history_by_customer, windows_sql.HISTORY_BY_CUSTOMER_SQL,
     ["id_recebivel", "sort_key"]),
    ("allocate_capped", windows.allocate_capped, windows_sql.ALLOCATE_CAPPED_SQL,
     ["id_recebivel", "tipo_evento", "child_id"]),
    ("key_collision_impact", lifecycle.key_collision_impact, windows_sql.KEY_COLLISION_IMPACT_SQL, ID),
    ("refold_touched", windows.refold_touched, windows_sql.REFOLD_TOUCHED_SQL, ID),
    ("window_documents", windows.window_documents, windows_sql.WINDOW_DOCUMENTS_SQL, ["doc_id"]),
    ("balance_timeline", windows.balance_timeline, windows_sql.BALANCE_TIMELINE_SQL,
     ["id_recebivel", "tipo_evento", "child_id"]),
    ("product_totals", index.product_totals, index_sql.PRODUCT_TOTALS_SQL, ["codigo_produto", "modalidade"]),
    ("reject_trend", ingest.reject_trend, windows_sql.REJECT_TREND_SQL, ["topic", "reason", "hour"]),
    ("overdraft_episodes", windows.overdraft_episodes, windows_sql.OVERDRAFT_EPISODES_SQL,
     ["id_recebivel", "episode"]),
    ("attach_history", windows.attach_history, windows_sql.ATTACH_HISTORY_SQL, ["id_recebivel", "window_start"]),
    ("generic_path_aggregation", windows.generic_path_aggregation, windows_sql.GENERIC_PATH_AGGREGATION_SQL,
     ["doc_id"]),
    ("lifecycle_stream", streams.lifecycle_stream, windows_sql.LIFECYCLE_STREAM_SQL, ID),
    ("lifecycle_stream_by_type", streams.lifecycle_stream_by_type, windows_sql.LIFECYCLE_STREAM_BY_TYPE_SQL, ID),
    ("lifecycle_stream_merge_defaults", streams.lifecycle_stream_merge_defaults,
     windows_sql.LIFECYCLE_STREAM_MERGE_DEFAULTS_SQL, ID),
    ("window_stream_updates", streams.window_stream_updates, windows_sql.WINDOW_COUNTS_SQL,
     ["id_recebivel", "window_start"]),
    ("read_topic_messages", ingest.read_topic_messages, windows_sql.READ_TOPIC_MESSAGES_SQL, ["msg_seq"]),
    ("get_document", index.get_document, index_sql.GET_DOCUMENT_SQL, ID),
    ("reconcile_selected_ids", index.reconcile_selected_ids, index_sql.RECONCILE_SELECTED_IDS_SQL, ID),
    ("reconcile_summary", index.reconcile_summary, index_sql.RECONCILE_SUMMARY_SQL, []),
    ("conform_documents", index.conform_documents, index_sql.CONFORM_DOCUMENTS_SQL, ID),
    ("conform_rejects", index.conform_rejects, index_sql.CONFORM_REJECTS_SQL, ID),
    ("index_drift", index.index_drift, windows_sql.INDEX_DRIFT_SQL, ID),
    ("partition_audit", ingest.partition_audit, upkeep_sql.PARTITION_AUDIT_SQL, ["topic", "topic_partition"]),
    ("repair_index", repair.repair_index, upkeep_sql.REPAIR_INDEX_SQL, ID),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql, key):
    base = os.path.join(data_root, folder)
    problems = oracle.compare(job(spark, base), sql, base, key)
    assert not problems, problems


def test_parse_law_every_message_lands_once(spark, data_root):
    base = os.path.join(data_root, "odd")
    events, rejects = parsed_messages(spark, base)
    total = spark.read.parquet(f"{base}/topic_messages.parquet").count()
    assert events.count() + rejects.count() == total
    assert events.select("msg_seq").intersect(rejects.select("msg_seq")).count() == 0


def test_fold_laws_hold_on_dirty_data(spark, data_root):
    from pyspark.sql import functions as F
    docs = lifecycle.lifecycle_backfill(spark, os.path.join(data_root, "odd"))
    law = F.abs(F.col("valor_disponivel") + F.col("valor_total_cancelado") + F.col("valor_total_negociado")
                - F.coalesce(F.col("valor_original"), F.lit(0.0)))
    assert docs.filter(law > 1e-6).count() == 0
    assert docs.filter((F.size("cancelamentos") != F.col("quantidade_cancelamentos"))
                       | (F.size("negociacoes") != F.col("quantidade_negociacoes"))).count() == 0
    assert docs.groupBy("id_recebivel").count().filter("count > 1").count() == 0


def test_approximate_distinct_ids_stay_within_five_percent(spark, data_root):
    for folder in ["sf0.001", "sf0.01", "odd"]:
        base = os.path.join(data_root, folder)
        exact = index.distinct_ids(spark, base).collect()[0]
        approx = index.distinct_ids_approx(spark, base).collect()[0]
        for c in ["receivables", "payments"]:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_arrival_order_rank_has_no_gaps_or_ties(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = ingest.read_topic_messages(spark, base).collect()
    ordered = sorted(rows, key=lambda r: (r["arrival_ts"], r["msg_seq"]))
    assert [r["seq"] for r in ordered] == list(range(1, len(rows) + 1))


def test_compacted_history_reads_back_unchanged(spark, data_root):
    from ledgerfold.operators.history import scan_history
    base = os.path.join(data_root, "odd")
    compacted = ingest.compact_history(spark, base)
    again = scan_history(compacted)
    assert compacted.count() == again.count() == lifecycle.upsert_history(spark, base).count()


def test_conform_splits_every_document(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = index.current_documents(spark, base).count()
    assert index.conform_documents(spark, base).count() + index.conform_rejects(spark, base).count() == docs


def test_publish_routes_by_exact_type(spark, data_root):
    import json
    base = os.path.join(data_root, "odd")
    routed = {r["msg_seq"]: r for r in ingest.publish_events(spark, base).collect()}
    events = {r["msg_seq"]: r for r in ingest.parse_events(spark, base).collect()}
    routes = {"agendado": "recebiveis-agendados", "cancelado": "recebiveis-cancelados",
              "negociado": "recebiveis-negociados"}
    assert routed.keys() == events.keys()
    for seq, ev in events.items():
        r = routed[seq]
        assert r["topic"] == routes.get(ev["tipo_evento"], ev["tipo_evento"])
        assert r["key"] == ev["id_recebivel"]
        body = json.loads(r["value"])
        assert body == {k: v for k, v in ev.asDict().items() if v is not None and k not in ("msg_seq", "arrival_ts")}


def test_generic_enrichment_agrees_with_attached_history(spark, data_root):
    from pyspark.sql import functions as F
    base = os.path.join(data_root, "odd")
    enriched = windows.enrich_generic(spark, base)
    attached = windows.attach_history(spark, base).select("id_recebivel", "window_start", "history_size")
    joined = enriched.join(attached, ["id_recebivel", "window_start"])
    assert joined.count() == enriched.count() == attached.count()
    assert joined.filter((F.size("historical") != F.col("history_size"))
                         | (F.col("total_event_count") != F.col("event_count") + F.size("historical"))
                         | (F.size("current_events") != F.col("event_count"))).count() == 0
    keys = enriched.select(F.explode("historical").alias("m")).select(F.col("m")["sort_key"].alias("k"))
    assert keys.filter(F.col("k").isNull()).count() == 0
