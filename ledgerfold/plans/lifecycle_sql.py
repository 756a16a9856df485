"""Reference SQL (DuckDB dialect) for the lifecycle jobs, over views named after the stored tables.

The SQL restates each job's result independently of the Spark code: tests run both and compare. Fragments are
common table expressions that the full statements share.
"""

from __future__ import annotations

_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_INTEGER = r"\s*[+-]?[0-9]+\s*"


def _double(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def _int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_INTEGER}') THEN TRY_CAST(trim({text}) AS INTEGER) END"


_TEXT = ["id_pagamento", "timestamp", "data_vencimento", "id_cancelamento", "data_cancelamento", "motivo",
         "id_negociacao", "data_negociacao"]
_AMOUNTS = ["valor_original", "valor_cancelado", "valor_negociado"]
_CODES = ["codigo_produto", "codigo_produto_parceiro", "modalidade"]
_ITEM_FIELDS = ["id_pagamento", "timestamp", "codigo_produto", "codigo_produto_parceiro", "modalidade",
                "valor_original", "data_vencimento", "id_cancelamento", "data_cancelamento", "valor_cancelado",
                "motivo", "id_negociacao", "data_negociacao", "valor_negociado"]


def _typed(source: str) -> str:
    cols = []
    for f in _ITEM_FIELDS:
        text = source.format(f=f)
        if f in _AMOUNTS:
            cols.append(f"{_double(text)} AS {f}")
        elif f in _CODES:
            cols.append(f"{_int(text)} AS {f}")
        else:
            cols.append(f"{text} AS {f}")
    return ",\n    ".join(cols)


# Messages split into parsed events and rejects.
CLASSIFIED_MESSAGES_CTE = """
classified AS (
  SELECT msg_seq, topic, value, arrival_ts,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND trim(value) LIKE '{%}' THEN value::JSON END AS j
  FROM topic_messages
),
classified_reason AS (
  SELECT *, CASE WHEN j IS NULL THEN 'malformed'
                 WHEN json_type(j, '$.id_recebivel') IS DISTINCT FROM 'VARCHAR' OR (j->>'id_recebivel') = ''
                 THEN 'missing_id' END AS reason
  FROM classified
)"""

PARSED_EVENTS_CTE = CLASSIFIED_MESSAGES_CTE + """,
events AS (
  SELECT msg_seq, arrival_ts, topic, j->>'id_recebivel' AS id_recebivel,
    coalesce(j->>'tipo_evento', 'unknown') AS tipo_evento,
    """ + _typed("(j->>'{f}')") + """
  FROM classified_reason WHERE reason IS NULL
)"""

CURRENT_ITEMS_CTE = """
current_items AS (
  SELECT id_recebivel, sort_key, tipo_evento, attrs, batch_id, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id_recebivel, sort_key
                                 ORDER BY written_at DESC, batch_id DESC, tipo_evento DESC) AS rn
    FROM history_items) WHERE rn = 1
)"""


def upserted_items_cte(key: str = "full", with_messages: bool = True, with_history: bool = True,
                       before: str | None = None) -> str:
    """CTEs ending in ``items``: upserted history with the order columns src, ts, tie, tie2."""
    parts = []
    if with_history:
        parts.append("SELECT id_recebivel, tipo_evento, " + _typed("attrs['{f}']")
                     + ", NULL::BIGINT AS msg_seq, written_at AS ord_ts, 0 AS src, written_at AS ts, "
                       "batch_id AS tie, sort_key AS tie2 FROM current_items")
    if with_messages:
        cond = f" WHERE arrival_ts < TIMESTAMPTZ '{before}'" if before else ""
        parts.append("SELECT id_recebivel, tipo_evento, " + ", ".join(_ITEM_FIELDS)
                     + ", msg_seq, arrival_ts AS ord_ts, 1 AS src, arrival_ts AS ts, msg_seq AS tie, "
                       f"NULL::VARCHAR AS tie2 FROM events{cond}")
    partition = ("id_recebivel, tipo_evento, coalesce(id_cancelamento, id_negociacao)" if key == "full"
                 else "id_recebivel, tipo_evento")
    ctes = []
    if with_messages:
        ctes.append(PARSED_EVENTS_CTE.strip())
    if with_history:
        ctes.append(CURRENT_ITEMS_CTE.strip())
    ctes.append("inputs AS (\n  " + "\n  UNION ALL\n  ".join(parts) + "\n)")
    ctes.append(f"""items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, coalesce(id_cancelamento, id_negociacao) AS child_id,
      row_number() OVER (PARTITION BY {partition} ORDER BY src DESC, ts DESC, tie DESC, tie2 DESC) AS rn
    FROM inputs) WHERE rn = 1
)""")
    return "WITH " + ",\n".join(ctes)


_ORD = "src, ts, tie, tie2"


def _first_open(f: str) -> str:
    return (f"first({f} ORDER BY {_ORD}) FILTER (WHERE tipo_evento = 'agendado' AND {f} IS NOT NULL) AS {f}")


FOLD_SELECT = """
SELECT id_recebivel,
  """ + ",\n  ".join(_first_open(f) for f in ["id_pagamento", "codigo_produto", "codigo_produto_parceiro",
                                                "modalidade", "valor_original", "data_vencimento", "timestamp"]) + """,
  coalesce(list({'id_cancelamento': id_cancelamento, 'data_cancelamento': data_cancelamento,
                 'valor_cancelado': valor_cancelado, 'motivo': motivo}
                ORDER BY id_cancelamento NULLS LAST, data_cancelamento NULLS FIRST, valor_cancelado NULLS FIRST,
                         motivo NULLS FIRST) FILTER (WHERE tipo_evento = 'cancelado'), []) AS cancelamentos,
  coalesce(list({'id_negociacao': id_negociacao, 'data_negociacao': data_negociacao,
                 'valor_negociado': valor_negociado}
                ORDER BY id_negociacao NULLS LAST, data_negociacao NULLS FIRST, valor_negociado NULLS FIRST)
           FILTER (WHERE tipo_evento = 'negociado'), []) AS negociacoes,
  coalesce(first(valor_original ORDER BY src, ts, tie, tie2)
           FILTER (WHERE tipo_evento = 'agendado' AND valor_original IS NOT NULL), 0)
    - coalesce(sum(coalesce(valor_cancelado, 0)) FILTER (WHERE tipo_evento = 'cancelado'), 0)
    - coalesce(sum(coalesce(valor_negociado, 0)) FILTER (WHERE tipo_evento = 'negociado'), 0) AS valor_disponivel,
  coalesce(sum(coalesce(valor_cancelado, 0)) FILTER (WHERE tipo_evento = 'cancelado'), 0) AS valor_total_cancelado,
  coalesce(sum(coalesce(valor_negociado, 0)) FILTER (WHERE tipo_evento = 'negociado'), 0) AS valor_total_negociado,
  count(*)::INTEGER AS quantidade_eventos,
  (count(*) FILTER (WHERE tipo_evento = 'cancelado'))::INTEGER AS quantidade_cancelamentos,
  (count(*) FILTER (WHERE tipo_evento = 'negociado'))::INTEGER AS quantidade_negociacoes,
  (floor(epoch_ms(max(ord_ts) FILTER (WHERE msg_seq IS NOT NULL)) / 15000) * 15000)::BIGINT AS window_start,
  (floor(epoch_ms(max(ord_ts) FILTER (WHERE msg_seq IS NOT NULL)) / 15000) * 15000 + 15000)::BIGINT AS window_end
FROM items GROUP BY id_recebivel"""

PARSE_EVENTS_SQL = PARSED_EVENTS_CTE.replace("\nclassified AS", "WITH classified AS", 1) + """
SELECT msg_seq, arrival_ts, id_recebivel, id_pagamento, tipo_evento, timestamp, codigo_produto,
  codigo_produto_parceiro, modalidade, valor_original, data_vencimento, id_cancelamento, data_cancelamento,
  valor_cancelado, motivo, id_negociacao, data_negociacao, valor_negociado FROM events"""

PARSE_REJECTS_SQL = CLASSIFIED_MESSAGES_CTE.replace("\nclassified AS", "WITH classified AS", 1) + """
SELECT msg_seq, topic, value, arrival_ts, reason FROM classified_reason WHERE reason IS NOT NULL"""

SCAN_HISTORY_SQL = CURRENT_ITEMS_CTE.replace("\ncurrent_items AS", "WITH current_items AS", 1) + """
SELECT * FROM current_items"""

UPSERT_HISTORY_SQL = upserted_items_cte("full") + """
SELECT id_recebivel, tipo_evento, child_id, """ + ", ".join(_ITEM_FIELDS) + """, msg_seq, ord_ts FROM items"""

UPSERT_HISTORY_BY_TYPE_SQL = upserted_items_cte("type") + """
SELECT id_recebivel, tipo_evento, child_id, valor_original, valor_cancelado, valor_negociado, id_pagamento,
  msg_seq, ord_ts FROM items"""

LIFECYCLE_DOCUMENTS_SQL = upserted_items_cte("full", with_messages=False) + FOLD_SELECT

LIFECYCLE_BACKFILL_SQL = upserted_items_cte("full") + FOLD_SELECT

LIFECYCLE_BY_TYPE_KEY_SQL = upserted_items_cte("type") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, valor_original, valor_disponivel, valor_total_cancelado, valor_total_negociado,
  quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes, window_start, window_end FROM docs"""

HEADER_FIELDS_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, id_pagamento, codigo_produto, codigo_produto_parceiro, modalidade, valor_original,
  data_vencimento, timestamp FROM docs"""

MOVEMENT_TOTALS_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, valor_total_cancelado, quantidade_cancelamentos, valor_total_negociado,
  quantidade_negociacoes FROM docs"""

AVAILABLE_BALANCE_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, valor_original, valor_total_cancelado, valor_total_negociado, valor_disponivel FROM docs"""

CANCELLATION_LIST_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, cancelamentos FROM docs"""

NEGOTIATION_LIST_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, negociacoes FROM docs"""

FILL_DEFAULTS_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, coalesce(id_pagamento, '') AS id_pagamento, coalesce(codigo_produto, 0) AS codigo_produto,
  coalesce(codigo_produto_parceiro, 0) AS codigo_produto_parceiro, coalesce(modalidade, 0) AS modalidade,
  coalesce(valor_original, 0.0) AS valor_original, coalesce(data_vencimento, '') AS data_vencimento,
  coalesce(timestamp, '') AS timestamp, valor_disponivel FROM docs"""

LIFECYCLE_WINDOW_COUNT_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """),
arrivals AS (
  SELECT id_recebivel, (floor(epoch_ms(arrival_ts) / 15000) * 15000)::BIGINT AS w, count(*) AS n
  FROM events GROUP BY 1, 2
)
SELECT d.id_recebivel, a.n::INTEGER AS quantidade_eventos, d.valor_disponivel, d.window_start, d.window_end
FROM docs d LEFT JOIN arrivals a ON a.id_recebivel = d.id_recebivel AND a.w = d.window_start"""

RECEIVABLES_WITHOUT_OPENING_SQL = upserted_items_cte("full") + """
SELECT id_recebivel,
  count(*) FILTER (WHERE tipo_evento IN ('cancelado', 'negociado')) AS movements,
  count(*) FILTER (WHERE tipo_evento NOT IN ('cancelado', 'negociado', 'agendado')) AS other_items,
  0 - coalesce(sum(CASE WHEN tipo_evento = 'cancelado' THEN coalesce(valor_cancelado, 0)
                        WHEN tipo_evento = 'negociado' THEN coalesce(valor_negociado, 0) END), 0) AS valor_disponivel
FROM items GROUP BY id_recebivel
HAVING count(*) FILTER (WHERE tipo_evento = 'agendado') = 0"""

CANCELLATION_REASONS_SQL = upserted_items_cte("full") + r"""
SELECT nullif(lower(regexp_replace(motivo, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), '') AS reason,
  count(*) AS cancellations, count(DISTINCT id_recebivel) AS receivables,
  coalesce(sum(valor_cancelado), 0) AS amount
FROM items WHERE tipo_evento = 'cancelado' GROUP BY 1"""

MATURITY_SCHEDULE_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """), days AS (
SELECT CASE WHEN regexp_full_match(data_vencimento, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN TRY_CAST(data_vencimento AS DATE) END AS due_date,
  count(*) AS receivables, sum(valor_disponivel) AS available
FROM docs GROUP BY 1)
SELECT *, sum(available) OVER (ORDER BY due_date NULLS LAST) AS running_available FROM days"""
