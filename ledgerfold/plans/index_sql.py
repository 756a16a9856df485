"""Reference SQL (DuckDB dialect) for the index jobs, over views named after the stored tables."""

from __future__ import annotations

from ledgerfold.plans.lifecycle_sql import CURRENT_ITEMS_CTE, _double

_DOC_COLS = ("id_pagamento, codigo_produto, codigo_produto_parceiro, modalidade, valor_original, data_vencimento, "
             "timestamp, cancelamentos, negociacoes, valor_disponivel, valor_total_cancelado, valor_total_negociado, "
             "quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes, window_start, window_end, "
             "ultima_atualizacao")

CURRENT_DOCUMENTS_CTE = """
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_recebivel ORDER BY written_at DESC, write_id DESC) AS rn
    FROM index_docs) WHERE rn = 1
)"""

_WITH_DOCS = "WITH " + CURRENT_DOCUMENTS_CTE.strip()

CURRENT_DOCUMENTS_REPLACE_SQL = _WITH_DOCS + f"""
SELECT id_recebivel, write_id, {_DOC_COLS}, written_at FROM docs"""

_MERGED = ",\n  ".join(
    f"last({c} ORDER BY written_at, write_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in _DOC_COLS.split(", "))

CURRENT_DOCUMENTS_MERGE_SQL = f"""
SELECT id_recebivel,
  last(write_id ORDER BY written_at, write_id) AS write_id,
  {_MERGED},
  max(written_at) AS written_at
FROM index_docs GROUP BY id_recebivel"""

NORMALIZE_WINDOW_UNITS_SQL = _WITH_DOCS + """
SELECT id_recebivel,
  CASE WHEN window_end IS NULL THEN NULL WHEN window_end < 100000000000 THEN 's' ELSE 'ms' END AS unit,
  CASE WHEN window_start < 100000000000 THEN window_start * 1000 ELSE window_start END AS window_start_ms,
  CASE WHEN window_end < 100000000000 THEN window_end * 1000 ELSE window_end END AS window_end_ms
FROM docs"""

TABLE_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT id_recebivel) FROM index_docs) AS documents,
  (SELECT count(*) FROM (SELECT DISTINCT id_recebivel, sort_key FROM history_items)) AS history_items,
  (SELECT count(*) FROM index_docs) AS index_writes,
  (SELECT count(*) FROM history_items) AS history_writes"""

PORTFOLIO_TOTALS_SQL = _WITH_DOCS + """
SELECT coalesce(sum(valor_original), 0) AS sum_original, coalesce(sum(valor_disponivel), 0) AS sum_available,
  coalesce(sum(valor_total_cancelado), 0) AS sum_cancelled, coalesce(sum(valor_total_negociado), 0) AS sum_negotiated
FROM docs"""

PORTFOLIO_MEANS_SQL = _WITH_DOCS + """
SELECT avg(valor_disponivel) AS mean_available, avg(quantidade_eventos) AS mean_events FROM docs"""

DISTINCT_IDS_SQL = _WITH_DOCS + """
SELECT count(DISTINCT id_recebivel) AS receivables,
  count(DISTINCT id_pagamento) FILTER (WHERE id_pagamento <> '') AS payments FROM docs"""

OVERDRAWN_DOCUMENTS_SQL = _WITH_DOCS + """
SELECT id_recebivel, valor_original, valor_disponivel, valor_total_cancelado, valor_total_negociado
FROM docs WHERE valor_disponivel < 0"""

DOCUMENTS_WITH_CANCELLATIONS_SQL = _WITH_DOCS + """
SELECT id_recebivel, quantidade_cancelamentos, valor_total_cancelado, cancelamentos
FROM docs WHERE quantidade_cancelamentos > 0"""

LATEST_DOCUMENTS_SQL = _WITH_DOCS + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ultima_atualizacao DESC NULLS LAST, id_recebivel)::INTEGER AS rank,
    id_recebivel, ultima_atualizacao, valor_disponivel FROM docs) WHERE rank <= 10"""

FIRST_DOCUMENTS_SQL = _WITH_DOCS + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id_recebivel)::INTEGER AS rank, id_recebivel, valor_disponivel FROM docs)
WHERE rank <= 10"""

PAYMENT_TOTALS_SQL = _WITH_DOCS + """
SELECT id_pagamento, count(*) AS receivables, coalesce(sum(valor_original), 0) AS sum_original,
  coalesce(sum(valor_disponivel), 0) AS sum_available, count(*) FILTER (WHERE valor_disponivel < 0) AS overdrawn
FROM docs WHERE id_pagamento IS NOT NULL AND id_pagamento <> '' GROUP BY id_pagamento"""

PORTFOLIO_REPORT_SQL = "WITH " + CURRENT_DOCUMENTS_CTE.strip() + "," + CURRENT_ITEMS_CTE + """
SELECT count(*) AS documents, (SELECT count(*) FROM current_items) AS history_items,
  round_even(coalesce(sum(valor_original), 0), 2) AS sum_original,
  round_even(coalesce(sum(valor_disponivel), 0), 2) AS sum_available,
  round_even(coalesce(sum(valor_total_cancelado), 0), 2) AS sum_cancelled,
  round_even(coalesce(sum(valor_total_negociado), 0), 2) AS sum_negotiated,
  round_even(avg(valor_disponivel), 2) AS mean_available,
  round_even(avg(quantidade_eventos), 2) AS mean_events,
  count(DISTINCT id_recebivel) AS distinct_receivables,
  count(DISTINCT id_pagamento) FILTER (WHERE id_pagamento <> '') AS distinct_payments
FROM docs"""

HISTORY_PROFILE_CTE = CURRENT_ITEMS_CTE + """,
profile AS (
  SELECT id_recebivel, count(*) AS events,
    count(*) FILTER (WHERE tipo_evento = 'agendado') AS openings,
    count(*) FILTER (WHERE tipo_evento = 'cancelado') AS cancellations,
    count(*) FILTER (WHERE tipo_evento = 'negociado') AS negotiations,
    last(""" + _double("attrs['valor_original']") + """ ORDER BY written_at, batch_id)
      FILTER (WHERE tipo_evento = 'agendado') AS original,
    coalesce(sum(coalesce(""" + _double("attrs['valor_cancelado']") + """, 0))
      FILTER (WHERE tipo_evento = 'cancelado'), 0) AS cancelled_sum,
    coalesce(sum(coalesce(""" + _double("attrs['valor_negociado']") + """, 0))
      FILTER (WHERE tipo_evento = 'negociado'), 0) AS negotiated_sum
  FROM current_items GROUP BY id_recebivel
)"""

HISTORY_PROFILE_SQL = "WITH " + HISTORY_PROFILE_CTE.strip() + """
SELECT * FROM profile"""

_PAIRED = "WITH " + CURRENT_DOCUMENTS_CTE.strip() + "," + HISTORY_PROFILE_CTE + """,
paired AS (
  SELECT d.*, p.events AS h_events, p.openings AS h_openings, p.cancellations AS h_cancellations,
    p.negotiations AS h_negotiations, p.original AS h_original, p.cancelled_sum AS h_cancelled_sum,
    p.negotiated_sum AS h_negotiated_sum
  FROM docs d LEFT JOIN profile p USING (id_recebivel)
),
checks AS (
  SELECT id_recebivel,
    (quantidade_eventos IS NULL OR quantidade_eventos IS DISTINCT FROM h_events) AS event_count,
    (quantidade_cancelamentos IS NULL OR quantidade_cancelamentos IS DISTINCT FROM h_cancellations)
      AS cancellation_count,
    (quantidade_negociacoes IS NULL OR quantidade_negociacoes IS DISTINCT FROM h_negotiations) AS negotiation_count,
    (h_openings > 0 AND (valor_original IS NULL OR valor_original <> coalesce(h_original, 0))) AS original_amount,
    (h_cancellations > 0 AND abs(coalesce(valor_total_cancelado, 0) - h_cancelled_sum) > 0.01) AS cancelled_total,
    (h_negotiations > 0 AND abs(coalesce(valor_total_negociado, 0) - h_negotiated_sum) > 0.01) AS negotiated_total,
    (coalesce(len(cancelamentos), 0) <> h_cancellations OR coalesce(len(negociacoes), 0) <> h_negotiations)
      AS array_size
  FROM paired WHERE h_events IS NOT NULL
)"""

PAIR_WITH_HISTORY_SQL = _PAIRED + """
SELECT id_recebivel, quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes, valor_original,
  valor_total_cancelado, valor_total_negociado, h_events, h_openings, h_cancellations, h_negotiations, h_original,
  h_cancelled_sum, h_negotiated_sum FROM paired"""

RECONCILE_CHECKS_SQL = _PAIRED + """
SELECT * FROM checks"""

_ERRORS = """list_filter([
      CASE WHEN c.event_count THEN 'event_count' END, CASE WHEN c.cancellation_count THEN 'cancellation_count' END,
      CASE WHEN c.negotiation_count THEN 'negotiation_count' END,
      CASE WHEN c.original_amount THEN 'original_amount' END,
      CASE WHEN c.cancelled_total THEN 'cancelled_total' END,
      CASE WHEN c.negotiated_total THEN 'negotiated_total' END, CASE WHEN c.array_size THEN 'array_size' END],
      lambda x: x IS NOT NULL)"""

RECONCILE_INDEX_SQL = _PAIRED + """,
results AS (
  SELECT coalesce(d.id_recebivel, p.id_recebivel) AS id_recebivel, d.id_recebivel IS NOT NULL AS document_exists,
    p.events AS history_events,
    CASE WHEN p.id_recebivel IS NULL THEN ['no_history'] WHEN d.id_recebivel IS NULL THEN ['no_document']
         ELSE """ + _ERRORS + """ END AS errors,
    d.quantidade_eventos AS doc_events, d.quantidade_cancelamentos AS doc_cancellations,
    d.quantidade_negociacoes AS doc_negotiations, p.cancellations AS history_cancellations,
    p.negotiations AS history_negotiations
  FROM docs d FULL OUTER JOIN profile p USING (id_recebivel) LEFT JOIN checks c USING (id_recebivel)
)
SELECT id_recebivel, document_exists, history_events, CASE WHEN len(errors) = 0 THEN 'OK' ELSE 'ERROR' END AS status,
  errors, doc_events, doc_cancellations, doc_negotiations, history_cancellations, history_negotiations
FROM results"""

DOCUMENTS_WITHOUT_HISTORY_SQL = _WITH_DOCS + """
SELECT id_recebivel, valor_disponivel, written_at FROM docs
WHERE id_recebivel NOT IN (SELECT id_recebivel FROM history_items)"""

IDS_WITHOUT_DOCUMENT_SQL = "WITH " + CURRENT_ITEMS_CTE.strip() + """
SELECT h.id_recebivel, (SELECT count(*) FROM current_items c WHERE c.id_recebivel = h.id_recebivel) AS history_items
FROM (SELECT DISTINCT id_recebivel FROM history_items) h
WHERE h.id_recebivel NOT IN (SELECT id_recebivel FROM index_docs)"""

PRODUCT_TOTALS_SQL = _WITH_DOCS + """
SELECT codigo_produto, modalidade, count(*) AS documents, coalesce(sum(valor_original), 0) AS sum_original,
  coalesce(sum(valor_disponivel), 0) AS sum_available, count(*) FILTER (WHERE valor_disponivel < 0) AS overdrawn,
  avg(quantidade_eventos) AS mean_events
FROM docs GROUP BY codigo_produto, modalidade"""

GET_DOCUMENT_SQL = _WITH_DOCS + """
SELECT id_recebivel, valor_original, valor_disponivel, quantidade_eventos, cancelamentos, negociacoes
FROM docs WHERE id_recebivel = (SELECT min(id_recebivel) FROM index_docs)"""

RECONCILE_SELECTED_IDS_SQL = RECONCILE_INDEX_SQL.replace(
    "\nSELECT id_recebivel, document_exists, history_events, CASE WHEN len(errors) = 0 THEN 'OK' ELSE 'ERROR' END AS status,",
    """,
picked AS (SELECT id_recebivel FROM docs ORDER BY id_recebivel LIMIT 50)
SELECT id_recebivel, document_exists, history_events, CASE WHEN len(errors) = 0 THEN 'OK' ELSE 'ERROR' END AS status,"""
) .replace("FROM results", "FROM results WHERE id_recebivel IN (SELECT id_recebivel FROM picked)")

RECONCILE_SUMMARY_SQL = RECONCILE_INDEX_SQL.replace(
    "\nSELECT id_recebivel, document_exists, history_events, CASE WHEN len(errors) = 0 THEN 'OK' ELSE 'ERROR' END AS status,",
    """,
final AS (
SELECT id_recebivel, document_exists, history_events, CASE WHEN len(errors) = 0 THEN 'OK' ELSE 'ERROR' END AS status,"""
).replace("FROM results", "FROM results),\nper AS (SELECT e, count(*) AS n FROM (SELECT unnest(errors) AS e FROM final) GROUP BY e)") + """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'OK') AS ok, count(*) FILTER (WHERE status = 'ERROR') AS errors,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE status = 'ERROR'))::DOUBLE / count(*) END AS error_rate,
  count(*) FILTER (WHERE status = 'ERROR') = 0 AS passed,
  (SELECT coalesce(map_from_entries(list((e, n))), MAP {}) FROM per) AS per_check
FROM final"""

_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_RFC3339_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3}|\.[0-9]{6})?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})")


def _date(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL AND {col} <> '' AND regexp_full_match({col}, '{_DATE_RE}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def _bad_date(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND ({_date(col)}) IS NULL)"


def _ts(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL AND {col} <> '' AND regexp_full_match({col}, '{_RFC3339_RE}') "
            f"THEN TRY_CAST({col} AS TIMESTAMPTZ) END")


def _ms(col: str) -> str:
    return f"CASE WHEN {col} < 100000000000 THEN {col} * 1000 ELSE {col} END"


_CONFORMED = _WITH_DOCS + f""",
typed AS (
  SELECT *,
    list_sort(list_filter([
      CASE WHEN len(list_filter(coalesce(cancelamentos, []), lambda x: {_bad_date('x.data_cancelamento')})) > 0
           THEN 'data_cancelamento' END,
      CASE WHEN len(list_filter(coalesce(negociacoes, []), lambda x: {_bad_date('x.data_negociacao')})) > 0
           THEN 'data_negociacao' END,
      CASE WHEN {_bad_date('data_vencimento')} THEN 'data_vencimento' END,
      CASE WHEN timestamp IS NOT NULL AND timestamp <> '' AND ({_ts('timestamp')}) IS NULL THEN 'timestamp' END
    ], lambda f: f IS NOT NULL)) AS fields
  FROM docs
)"""

CONFORM_DOCUMENTS_SQL = _CONFORMED + f"""
SELECT id_recebivel, {_date('data_vencimento')} AS data_vencimento, {_ts('timestamp')} AS timestamp,
  list_transform(cancelamentos, lambda x: {{'id_cancelamento': x.id_cancelamento,
    'data_cancelamento': {_date('x.data_cancelamento')}, 'valor_cancelado': x.valor_cancelado,
    'motivo': x.motivo}}) AS cancelamentos,
  list_transform(negociacoes, lambda x: {{'id_negociacao': x.id_negociacao,
    'data_negociacao': {_date('x.data_negociacao')}, 'valor_negociado': x.valor_negociado}}) AS negociacoes,
  make_timestamp(({_ms('window_start')}) * 1000) AS window_start,
  make_timestamp(({_ms('window_end')}) * 1000) AS window_end, valor_disponivel
FROM typed WHERE len(fields) = 0"""

CONFORM_REJECTS_SQL = _CONFORMED + """
SELECT id_recebivel, fields FROM typed WHERE len(fields) > 0"""

PAYMENT_RECONCILIATION_SQL = "WITH results AS (" + RECONCILE_INDEX_SQL + """), docs AS (
""" + CURRENT_DOCUMENTS_REPLACE_SQL + """), """ + CURRENT_ITEMS_CTE.strip() + """, history AS (
SELECT id_recebivel, last(attrs['id_pagamento'] ORDER BY written_at, batch_id, sort_key) AS id_pagamento
FROM current_items WHERE attrs['id_pagamento'] <> '' GROUP BY 1), paid AS (
SELECT coalesce(nullif(d.id_pagamento, ''), h.id_pagamento) AS id_pagamento, r.id_recebivel, r.errors, r.status
FROM results r LEFT JOIN docs d USING (id_recebivel) LEFT JOIN history h USING (id_recebivel)), counted AS (
SELECT *, CASE WHEN id_pagamento IS NOT NULL THEN count(*) OVER same END AS receivables,
  CASE WHEN id_pagamento IS NOT NULL THEN count(*) FILTER (WHERE status = 'ERROR') OVER same END AS failing
FROM paid WINDOW same AS (PARTITION BY id_pagamento))
SELECT id_pagamento, id_recebivel, errors, receivables, failing FROM counted WHERE status = 'ERROR'"""
