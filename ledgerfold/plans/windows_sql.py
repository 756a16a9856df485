"""Reference SQL (DuckDB dialect) for the window and ingest jobs, over views named after the stored tables."""

from __future__ import annotations

from ledgerfold.plans.lifecycle_sql import (
    CURRENT_ITEMS_CTE, FOLD_SELECT, PARSED_EVENTS_CTE, _double, _int, upserted_items_cte,
)

_WITH_EVENTS = "WITH " + PARSED_EVENTS_CTE.strip()

# RFC 3339 in whole seconds or with 3 or 6 fraction digits, offset Z or +-hh:mm; anything else does not read.
_RFC3339 = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3}|\.[0-9]{6})?(Z|[+-][0-9]{2}:[0-9]{2})"


def _event_time(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_RFC3339}') THEN TRY_CAST({col} AS TIMESTAMPTZ) END"


def _bucket(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


WINDOW_GROUPS_SQL = _WITH_EVENTS + f""",
g AS (SELECT *, {_bucket('arrival_ts', 15)} AS window_start FROM events)
SELECT id_recebivel, window_start, window_start + INTERVAL 15 SECOND AS window_end, count(*) AS event_count,
  list({{'msg_seq': msg_seq, 'tipo_evento': tipo_evento, 'valor_original': valor_original,
        'valor_cancelado': valor_cancelado, 'valor_negociado': valor_negociado}} ORDER BY arrival_ts, msg_seq)
    AS events
FROM g GROUP BY id_recebivel, window_start"""

EXPLODE_WINDOW_EVENTS_SQL = _WITH_EVENTS + f"""
SELECT msg_seq, id_recebivel, {_bucket('arrival_ts', 15)} AS window_start, tipo_evento, valor_original,
  valor_cancelado, valor_negociado FROM events"""

EVENT_TIME_WINDOWS_SQL = _WITH_EVENTS + f""",
t AS (SELECT *, {_event_time('timestamp')} AS et FROM events)
SELECT id_recebivel, {_bucket('et', 300)} AS window_start, {_bucket('et', 300)} + INTERVAL 5 MINUTE AS window_end,
  count(*) AS event_count, count(DISTINCT tipo_evento) AS types
FROM t WHERE et IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_WINDOW_ROLLUP_SQL = "WITH " + PARSED_EVENTS_CTE.strip().replace(
    "FROM classified_reason WHERE reason IS NULL",
    ", j->>'codigo_cliente' AS codigo_cliente FROM classified_reason WHERE reason IS NULL") + f""",
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_recebivel ORDER BY arrival_ts, msg_seq) AS rn
                 FROM events WHERE tipo_evento = 'agendado') WHERE rn = 1
),
t AS (SELECT *, {_event_time('timestamp')} AS et FROM firsts)
SELECT codigo_cliente, {_bucket('et', 15)} AS janela_tempo, count(*) AS total_recebiveis,
  coalesce(sum(valor_original), 0) AS soma_valores, avg(valor_original) AS media_valor
FROM t WHERE codigo_cliente IS NOT NULL AND et IS NOT NULL GROUP BY 1, 2"""

ARRIVAL_LAG_SQL = _WITH_EVENTS + f""",
t AS (SELECT *, {_event_time('timestamp')} AS et FROM events)
SELECT topic, date_trunc('hour', arrival_ts) AS hour, count(*) AS messages,
  count(*) FILTER (WHERE (epoch_us(arrival_ts) - epoch_us(et)) / 1e6 > 60) AS late_1m,
  max((epoch_us(arrival_ts) - epoch_us(et)) / 1e6) AS max_lag, avg((epoch_us(arrival_ts) - epoch_us(et)) / 1e6) AS mean_lag
FROM t WHERE et IS NOT NULL GROUP BY 1, 2"""

DAILY_MOVEMENTS_SQL = upserted_items_cte("full") + f"""
SELECT CAST(timezone('UTC', {_event_time('timestamp')}) AS DATE) AS day, tipo_evento, count(*) AS movements,
  count(DISTINCT id_recebivel) AS receivables,
  coalesce(sum(coalesce(CASE WHEN tipo_evento = 'cancelado' THEN valor_cancelado ELSE valor_negociado END, 0)), 0)
    AS amount,
  count(*) FILTER (WHERE (CASE WHEN tipo_evento = 'cancelado' THEN valor_cancelado ELSE valor_negociado END) IS NULL)
    AS missing_amount
FROM items WHERE tipo_evento IN ('cancelado', 'negociado') GROUP BY 1, 2"""

REJECT_SUMMARY_SQL = "WITH " + PARSED_EVENTS_CTE.strip() + """
SELECT topic, reason, count(*) AS rejects, count(DISTINCT value) AS distinct_values, min(arrival_ts) AS first_arrival,
  max(arrival_ts) AS last_arrival
FROM classified_reason WHERE reason IS NOT NULL GROUP BY 1, 2"""

EVENTS_OF_TYPE_SQL = _WITH_EVENTS + """
SELECT msg_seq, id_recebivel, tipo_evento, timestamp, id_cancelamento, valor_cancelado, id_negociacao,
  valor_negociado, valor_original FROM events WHERE tipo_evento = 'cancelado'"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, msg_key, value, count(*) AS copies, count(DISTINCT (topic_partition, topic_offset)) AS positions,
  min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM topic_messages GROUP BY topic, msg_key, value HAVING count(*) > 1"""

LENIENT_NUMBERS_SQL = """
SELECT id_recebivel, sort_key, written_at, name, text,
  """ + _double("text") + """ AS as_double, """ + _int("text") + """ AS as_int
FROM (SELECT id_recebivel, sort_key, written_at, unnest(map_keys(attrs)) AS name, unnest(map_values(attrs)) AS text
      FROM history_items)
WHERE name IN ('valor_original', 'valor_cancelado', 'valor_negociado', 'codigo_produto', 'codigo_produto_parceiro',
               'modalidade')"""

GET_HISTORY_SQL = "WITH " + CURRENT_ITEMS_CTE.strip() + """
SELECT row_number() OVER (ORDER BY sort_key)::INTEGER AS position, id_recebivel, sort_key, tipo_evento, attrs,
  written_at
FROM current_items WHERE id_recebivel = (SELECT min(id_recebivel) FROM history_items)"""

HISTORY_BY_CUSTOMER_SQL = "WITH " + CURRENT_ITEMS_CTE.strip() + """
SELECT id_recebivel, sort_key, tipo_evento, attrs FROM current_items
WHERE attrs['codigo_cliente'] = (SELECT min(attrs['codigo_cliente']) FROM history_items)"""

ALLOCATE_CAPPED_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """),
requests AS (
  SELECT i.id_recebivel, i.tipo_evento, i.child_id, i.src, i.ts, i.tie, i.tie2,
    CASE WHEN i.tipo_evento = 'cancelado' THEN i.valor_cancelado::DECIMAL(28, 12) ELSE i.valor_negociado::DECIMAL(28, 12) END AS requested,
    d.valor_original::DECIMAL(28, 12) AS orig
  FROM items i JOIN docs d USING (id_recebivel)
  WHERE i.tipo_evento IN ('cancelado', 'negociado') AND d.valor_original > 0
),
valid AS (SELECT * FROM requests WHERE requested IS NOT NULL AND requested >= 0),
cum AS (
  SELECT *, sum(requested) OVER (PARTITION BY id_recebivel ORDER BY src, ts, tie, tie2 NULLS FIRST, tipo_evento,
                                 child_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM valid
)
SELECT id_recebivel, tipo_evento, child_id, requested, least(c, orig) - least(c - requested, orig) AS granted,
  greatest(orig - c, 0) AS remaining_after
FROM cum WHERE least(c, orig) - least(c - requested, orig) > 0"""

KEY_COLLISION_IMPACT_SQL = ("WITH full_docs AS (" + upserted_items_cte("full") + FOLD_SELECT + "), type_docs AS ("
                            + upserted_items_cte("type") + FOLD_SELECT + """)
SELECT f.id_recebivel, f.quantidade_eventos - t.quantidade_eventos AS lost_items,
  f.valor_total_cancelado - t.valor_total_cancelado AS lost_cancelled,
  f.valor_total_negociado - t.valor_total_negociado AS lost_negotiated,
  f.valor_disponivel AS available_full, t.valor_disponivel AS available_by_type
FROM full_docs f JOIN type_docs t USING (id_recebivel)
WHERE f.quantidade_eventos > t.quantidade_eventos""")

_REFOLD_BOUNDS = "(SELECT max(arrival_ts) + INTERVAL 1 MICROSECOND FROM topic_messages)"

REFOLD_TOUCHED_SQL = upserted_items_cte("full").replace(
    "FROM events\n)", f"FROM events WHERE arrival_ts < {_REFOLD_BOUNDS}\n)") + """,
touched AS (SELECT DISTINCT id_recebivel FROM events
            WHERE arrival_ts < """ + _REFOLD_BOUNDS + """ AND arrival_ts >= """ + _REFOLD_BOUNDS + """ - INTERVAL 1 DAY),
docs AS (""" + FOLD_SELECT + """)
SELECT id_recebivel, valor_original, valor_disponivel, valor_total_cancelado, valor_total_negociado,
  quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes, window_start, window_end
FROM docs WHERE id_recebivel IN (SELECT id_recebivel FROM touched)"""

_WINDOW_FOLD = """
  first(valor_original ORDER BY src, ts, tie, tie2)
    FILTER (WHERE tipo_evento = 'agendado' AND valor_original IS NOT NULL) AS valor_original,
  coalesce(sum(coalesce(valor_cancelado, 0)) FILTER (WHERE tipo_evento = 'cancelado'), 0) AS valor_total_cancelado,
  coalesce(sum(coalesce(valor_negociado, 0)) FILTER (WHERE tipo_evento = 'negociado'), 0) AS valor_total_negociado,
  count(*)::INTEGER AS quantidade_eventos,
  (count(*) FILTER (WHERE tipo_evento = 'cancelado'))::INTEGER AS quantidade_cancelamentos,
  (count(*) FILTER (WHERE tipo_evento = 'negociado'))::INTEGER AS quantidade_negociacoes"""

WINDOW_DOCUMENTS_SQL = upserted_items_cte("full") + """,
windows AS (SELECT DISTINCT id_recebivel, (floor(epoch_ms(arrival_ts) / 15000) * 15000)::BIGINT AS ws FROM events),
as_of AS (
  SELECT w.ws, i.* FROM windows w JOIN inputs i ON i.id_recebivel = w.id_recebivel
  AND (i.msg_seq IS NULL OR epoch_us(i.ord_ts) < (w.ws + 15000) * 1000)
),
asof_items AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_recebivel, ws, tipo_evento, coalesce(id_cancelamento, id_negociacao)
                                 ORDER BY src DESC, ts DESC, tie DESC, tie2 DESC) AS rn
    FROM as_of) WHERE rn = 1
),
folded AS (SELECT id_recebivel, ws, """ + _WINDOW_FOLD + """ FROM asof_items GROUP BY id_recebivel, ws)
SELECT id_recebivel || '_' || (ws + 15000)::VARCHAR AS doc_id, id_recebivel, ws AS window_start,
  ws + 15000 AS window_end, valor_original,
  coalesce(valor_original, 0) - valor_total_cancelado - valor_total_negociado AS valor_disponivel,
  valor_total_cancelado, valor_total_negociado, quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes
FROM folded"""

BALANCE_TIMELINE_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT i.id_recebivel, i.tipo_evento, i.child_id, i.ord_ts,
  coalesce(CASE WHEN i.tipo_evento = 'cancelado' THEN i.valor_cancelado::DECIMAL(28, 12) ELSE i.valor_negociado::DECIMAL(28, 12) END, 0) AS amount,
  coalesce(d.valor_original::DECIMAL(28, 12), 0) - sum(coalesce(CASE WHEN i.tipo_evento = 'cancelado' THEN i.valor_cancelado::DECIMAL(28, 12)
                                                     ELSE i.valor_negociado::DECIMAL(28, 12) END, 0))
    OVER (PARTITION BY i.id_recebivel ORDER BY i.src, i.ts, i.tie, i.tie2 NULLS FIRST, i.tipo_evento,
          i.child_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS available_after
FROM items i JOIN docs d USING (id_recebivel)
WHERE i.tipo_evento IN ('cancelado', 'negociado')"""

REJECT_TREND_SQL = "WITH " + PARSED_EVENTS_CTE.strip() + """
SELECT topic, reason, date_trunc('hour', arrival_ts) AS hour, count(*) AS rejects,
  count(DISTINCT value) AS distinct_values
FROM classified_reason WHERE reason IS NOT NULL GROUP BY 1, 2, 3"""

_EPISODE_ORDER = "i.src, i.ts, i.tie, i.tie2 NULLS FIRST, i.tipo_evento, i.child_id NULLS FIRST"

OVERDRAFT_EPISODES_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """),
timeline AS (
  SELECT i.id_recebivel, i.ord_ts, i.src, i.ts, i.tie, i.tie2, i.tipo_evento, i.child_id,
    coalesce(d.valor_original::DECIMAL(28, 12), 0) - sum(coalesce(CASE WHEN i.tipo_evento = 'cancelado' THEN i.valor_cancelado::DECIMAL(28, 12)
                                                       ELSE i.valor_negociado::DECIMAL(28, 12) END, 0))
      OVER (PARTITION BY i.id_recebivel ORDER BY """ + _EPISODE_ORDER + """
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS available_after
  FROM items i JOIN docs d USING (id_recebivel)
  WHERE i.tipo_evento IN ('cancelado', 'negociado')
),
flagged AS (
  SELECT i.*, i.available_after < 0 AS neg,
    lag(i.available_after < 0) OVER (PARTITION BY i.id_recebivel ORDER BY """ + _EPISODE_ORDER + """) AS prev_neg
  FROM timeline i
),
numbered AS (
  SELECT i.*, sum(CASE WHEN i.neg AND NOT coalesce(i.prev_neg, false) THEN 1 ELSE 0 END)
    OVER (PARTITION BY i.id_recebivel ORDER BY """ + _EPISODE_ORDER + """
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM flagged i
)
SELECT id_recebivel, episode::BIGINT AS episode,
  first(ord_ts ORDER BY src, ts, tie, tie2 NULLS FIRST, tipo_evento, child_id NULLS FIRST) FILTER (WHERE neg)
    AS started_at,
  first(ord_ts ORDER BY src, ts, tie, tie2 NULLS FIRST, tipo_evento, child_id NULLS FIRST) FILTER (WHERE NOT neg)
    AS recovered_at,
  min(available_after) FILTER (WHERE neg) AS lowest, count(*) FILTER (WHERE neg) AS movements
FROM numbered WHERE neg OR coalesce(prev_neg, false) GROUP BY id_recebivel, episode"""

ATTACH_HISTORY_SQL = upserted_items_cte("full") + """,
windows AS (
  SELECT id_recebivel, (floor(epoch_ms(arrival_ts) / 15000) * 15000)::BIGINT AS ws, count(*) AS event_count
  FROM events GROUP BY 1, 2
),
as_of AS (
  SELECT w.ws, i.* FROM windows w JOIN inputs i ON i.id_recebivel = w.id_recebivel
  AND (i.msg_seq IS NULL OR epoch_us(i.ord_ts) < (w.ws + 15000) * 1000)
),
as_of_items AS (
  SELECT * FROM (
    SELECT *, coalesce(id_cancelamento, id_negociacao) AS child_id,
      row_number() OVER (PARTITION BY id_recebivel, ws, tipo_evento, coalesce(id_cancelamento, id_negociacao)
                         ORDER BY src DESC, ts DESC, tie DESC, tie2 DESC) AS rn
    FROM as_of) WHERE rn = 1
),
lists AS (
  SELECT id_recebivel, ws, list({'tipo_evento': tipo_evento, 'child_id': child_id, 'id_pagamento': id_pagamento,
                                 'valor_original': valor_original, 'valor_cancelado': valor_cancelado,
                                 'valor_negociado': valor_negociado}
                                ORDER BY tipo_evento NULLS FIRST, child_id NULLS FIRST, id_pagamento NULLS FIRST,
                                         valor_original NULLS FIRST, valor_cancelado NULLS FIRST,
                                         valor_negociado NULLS FIRST) AS history
  FROM as_of_items GROUP BY 1, 2
)
SELECT w.id_recebivel, to_timestamp(w.ws / 1000) AS window_start, to_timestamp((w.ws + 15000) / 1000) AS window_end,
  w.event_count, len(l.history)::INTEGER AS history_size, l.history
FROM windows w JOIN lists l USING (id_recebivel, ws)"""

GENERIC_PATH_AGGREGATION_SQL = """
WITH keyed AS (
  SELECT msg_seq, arrival_ts, value, value::JSON ->> 'id_recebivel' AS key, value::JSON ->> 'tipo_evento' AS sort_key
  FROM topic_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND trim(value) LIKE '{%}'
),
rows AS (SELECT *, (floor(epoch_ms(arrival_ts) / 15000) * 15000)::BIGINT AS ws FROM keyed WHERE key IS NOT NULL),
groups AS (
  SELECT key, ws, count(*) AS event_count, list(value ORDER BY arrival_ts, msg_seq) AS current_events
  FROM rows GROUP BY 1, 2
),
stored AS (
  SELECT g.key, g.ws, count(DISTINCT coalesce(r.sort_key, chr(0) || 'null')) AS stored_items
  FROM groups g JOIN rows r ON r.key = g.key AND epoch_us(r.arrival_ts) < (g.ws + 15000) * 1000
  GROUP BY 1, 2
)
SELECT g.key || '_' || (g.ws + 15000)::VARCHAR AS doc_id, g.key, to_timestamp(g.ws / 1000) AS window_start,
  to_timestamp((g.ws + 15000) / 1000) AS window_end, g.event_count, g.current_events, s.stored_items,
  g.event_count + s.stored_items AS total_event_count
FROM groups g JOIN stored s USING (key, ws)"""

# Streams: their final results restated as batch folds over every message.
_WITH_MESSAGES_ONLY = " WHERE id_recebivel IN (SELECT id_recebivel FROM events)"

LIFECYCLE_STREAM_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, id_pagamento, valor_original, cancelamentos, negociacoes, valor_disponivel,
  valor_total_cancelado, valor_total_negociado, quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes,
  window_start, window_end FROM docs""" + _WITH_MESSAGES_ONLY

LIFECYCLE_RESTART_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + """)
SELECT id_recebivel, valor_disponivel, valor_total_cancelado, valor_total_negociado, quantidade_eventos,
  quantidade_cancelamentos, quantidade_negociacoes, window_start, window_end FROM docs""" + _WITH_MESSAGES_ONLY

_BY_TYPE_WITH_WINDOW_COUNT = upserted_items_cte("type") + ", docs AS (" + FOLD_SELECT + """),
arrivals AS (
  SELECT id_recebivel, (floor(epoch_ms(arrival_ts) / 15000) * 15000)::BIGINT AS w, count(*) AS n
  FROM events GROUP BY 1, 2
),
counted AS (
  SELECT d.* REPLACE (a.n::INTEGER AS quantidade_eventos)
  FROM docs d JOIN arrivals a ON a.id_recebivel = d.id_recebivel AND a.w = d.window_start
)"""

LIFECYCLE_STREAM_BY_TYPE_SQL = _BY_TYPE_WITH_WINDOW_COUNT + """
SELECT id_recebivel, id_pagamento, valor_original, valor_disponivel, valor_total_cancelado, valor_total_negociado,
  quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes, window_start, window_end FROM counted"""

LIFECYCLE_STREAM_MERGE_DEFAULTS_SQL = _BY_TYPE_WITH_WINDOW_COUNT + """
SELECT id_recebivel, coalesce(id_pagamento, '') AS id_pagamento, coalesce(valor_original, 0.0) AS valor_original,
  coalesce(data_vencimento, '') AS data_vencimento, valor_disponivel, quantidade_eventos, quantidade_cancelamentos,
  quantidade_negociacoes, (window_start // 1000)::BIGINT AS window_start, (window_end // 1000)::BIGINT AS window_end
FROM counted"""

WINDOW_COUNTS_SQL = _WITH_EVENTS + f""",
g AS (SELECT *, {_bucket('arrival_ts', 15)} AS window_start FROM events)
SELECT id_recebivel, window_start, window_start + INTERVAL 15 SECOND AS window_end, count(*) AS event_count
FROM g GROUP BY id_recebivel, window_start"""

READ_TOPIC_MESSAGES_SQL = """
SELECT msg_seq, topic, msg_key, value, arrival_ts, row_number() OVER (ORDER BY arrival_ts, msg_seq) AS seq
FROM topic_messages"""

INDEX_DRIFT_SQL = upserted_items_cte("full") + ", fresh AS (" + FOLD_SELECT + """),
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_recebivel ORDER BY written_at DESC, write_id DESC) AS rn
    FROM index_docs) WHERE rn = 1
),
both_sides AS (
  SELECT coalesce(d.id_recebivel, f.id_recebivel) AS id_recebivel, d.id_recebivel IS NOT NULL AS has_doc,
    f.id_recebivel IS NOT NULL AS has_fold,
    d.valor_disponivel AS index_available, f.valor_disponivel AS fresh_available,
    d.quantidade_eventos AS index_events, f.quantidade_eventos AS fresh_events,
    abs(coalesce(d.valor_original, 0) - coalesce(f.valor_original, 0)) > 0.01
      OR abs(coalesce(d.valor_disponivel, 0) - coalesce(f.valor_disponivel, 0)) > 0.01
      OR abs(coalesce(d.valor_total_cancelado, 0) - coalesce(f.valor_total_cancelado, 0)) > 0.01
      OR abs(coalesce(d.valor_total_negociado, 0) - coalesce(f.valor_total_negociado, 0)) > 0.01
      OR d.quantidade_eventos IS DISTINCT FROM f.quantidade_eventos
      OR d.quantidade_cancelamentos IS DISTINCT FROM f.quantidade_cancelamentos
      OR d.quantidade_negociacoes IS DISTINCT FROM f.quantidade_negociacoes AS differs
  FROM docs d FULL OUTER JOIN fresh f ON d.id_recebivel = f.id_recebivel
)
SELECT id_recebivel,
  CASE WHEN NOT has_doc THEN 'missing_document' WHEN NOT has_fold THEN 'missing_fold' ELSE 'differs' END AS kind,
  index_available, fresh_available, index_events, fresh_events
FROM both_sides WHERE NOT has_doc OR NOT has_fold OR differs"""

PORTFOLIO_ROLLFORWARD_SQL = upserted_items_cte("full") + ", docs AS (" + FOLD_SELECT + f"""), amounts AS (
SELECT timestamp, valor_original AS s, 0 AS c, 0 AS n FROM docs WHERE valor_original IS NOT NULL
UNION ALL SELECT timestamp, 0, coalesce(valor_cancelado, 0), 0 FROM items WHERE tipo_evento = 'cancelado'
UNION ALL SELECT timestamp, 0, 0, coalesce(valor_negociado, 0) FROM items WHERE tipo_evento = 'negociado'), days AS (
SELECT CAST(timezone('UTC', {_event_time('timestamp')}) AS DATE) AS day, sum(s) AS scheduled, sum(c) AS cancelled,
  sum(n) AS negotiated FROM amounts GROUP BY 1), running AS (
SELECT *, sum(scheduled - cancelled - negotiated) OVER (ORDER BY day NULLS FIRST) AS closing FROM days)
SELECT day, coalesce(lag(closing) OVER (ORDER BY day NULLS FIRST), 0) AS opening, scheduled, cancelled, negotiated,
  closing FROM running"""
