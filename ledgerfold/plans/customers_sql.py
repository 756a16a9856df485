"""Reference SQL of the customer jobs, over the same tables."""

from __future__ import annotations

from ledgerfold.plans.lifecycle_sql import FOLD_SELECT, upserted_items_cte

_DOCUMENTS = upserted_items_cte("full").replace(
    "FROM classified_reason WHERE reason IS NULL",
    ", j->>'codigo_cliente' AS codigo_cliente FROM classified_reason WHERE reason IS NULL") + ", docs AS (" + FOLD_SELECT + """), openings AS (
SELECT id_recebivel, attrs['codigo_cliente'] AS customer, 0 AS src, written_at AS ts, batch_id AS tie, sort_key AS tie2
FROM current_items WHERE tipo_evento = 'agendado'
UNION ALL
SELECT id_recebivel, codigo_cliente, 1, arrival_ts, msg_seq, NULL FROM events WHERE tipo_evento = 'agendado'), customers AS (
SELECT id_recebivel, last(customer ORDER BY src, ts, tie, tie2) AS codigo_cliente
FROM openings WHERE customer <> '' GROUP BY 1)"""

CUSTOMER_BALANCES_SQL = _DOCUMENTS + """
SELECT codigo_cliente, count(*) AS receivables, sum(coalesce(valor_original, 0)) AS original,
  sum(coalesce(valor_total_cancelado, 0)) AS cancelled, sum(coalesce(valor_total_negociado, 0)) AS negotiated,
  sum(coalesce(valor_disponivel, 0)) AS available
FROM docs LEFT JOIN customers USING (id_recebivel) GROUP BY 1"""

CUSTOMER_INDEX_SQL = _DOCUMENTS + """
SELECT codigo_cliente, id_recebivel, id_pagamento, data_vencimento, valor_original, valor_disponivel, quantidade_eventos
FROM docs JOIN customers USING (id_recebivel)"""
