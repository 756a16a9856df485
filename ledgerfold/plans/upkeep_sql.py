"""Reference SQL (DuckDB dialect) for the jobs that keep history and index in order."""

from __future__ import annotations

from ledgerfold.plans.index_sql import CURRENT_DOCUMENTS_CTE
from ledgerfold.plans.lifecycle_sql import FOLD_SELECT, upserted_items_cte

PARTITION_AUDIT_SQL = """
WITH positions AS (
  SELECT topic, topic_partition, topic_offset AS o, count(*) AS n, count(DISTINCT value) AS texts
  FROM topic_messages GROUP BY ALL
), breaks AS (
  SELECT *, o > lag(o) OVER (PARTITION BY topic, topic_partition ORDER BY o) + 1 AS gap FROM positions
), found AS (
  SELECT topic, topic_partition, sum(n) AS messages, count(*) AS positions, min(o) AS first_offset,
    max(o) AS last_offset, count_if(gap) AS gaps, count_if(texts > 1) AS conflicting
  FROM breaks GROUP BY ALL
), expected AS (
  SELECT DISTINCT topic, unnest(range(topic_partitions))::INTEGER AS topic_partition FROM topic_routes
)
SELECT topic, topic_partition, coalesce(messages, 0)::BIGINT AS messages, coalesce(positions, 0) AS positions,
  first_offset, last_offset, coalesce(last_offset - first_offset + 1 - positions, 0) AS lost,
  coalesce(gaps, 0)::BIGINT AS gaps, coalesce(messages - positions, 0)::BIGINT AS redelivered,
  coalesce(conflicting, 0)::BIGINT AS conflicting
FROM found FULL JOIN expected USING (topic, topic_partition)"""

_MONEY = ["valor_original", "valor_disponivel", "valor_total_cancelado", "valor_total_negociado"]
_COUNTS = ["quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes"]
_WRONG = " OR ".join([
    *(f"abs(coalesce(d.{c}, 0) - coalesce(f.{c}, 0)) > 0.01" for c in _MONEY),
    *(f"d.{c} IS DISTINCT FROM f.{c}" for c in _COUNTS),
    *(f"coalesce(d.{c}, '') <> coalesce(f.{c}, '')" for c in ("id_pagamento", "data_vencimento", "timestamp")),
    *(f"coalesce(d.{c}, 0) <> coalesce(f.{c}, 0)" for c in ("codigo_produto", "codigo_produto_parceiro", "modalidade")),
    *(f"coalesce(len(d.{c}), 0) <> coalesce(len(f.{c}), 0)" for c in ("cancelamentos", "negociacoes"))])
_AFTER = ", ".join(f"CASE WHEN f.id_recebivel IS NULL THEN d.{c} ELSE f.{c} END AS {c}"
                   for c in ["id_pagamento", "valor_original", "valor_disponivel", *_COUNTS])

REPAIR_INDEX_SQL = upserted_items_cte("full") + ", fresh AS (" + FOLD_SELECT + ")," + CURRENT_DOCUMENTS_CTE + f"""
SELECT coalesce(d.id_recebivel, f.id_recebivel) AS id_recebivel,
  CASE WHEN d.id_recebivel IS NULL THEN 'create' WHEN f.id_recebivel IS NULL THEN 'orphan' ELSE 'replace' END AS action,
  d.valor_disponivel AS old_available, {_AFTER}
FROM docs d FULL JOIN fresh f ON d.id_recebivel = f.id_recebivel
WHERE d.id_recebivel IS NULL OR f.id_recebivel IS NULL OR {_WRONG}"""
