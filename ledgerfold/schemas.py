"""Field lists and types of the receivable events and documents.

Field names are Portuguese, as on the wire: recebivel = receivable, pagamento = payment, agendado = scheduled
(the opening event), cancelado = cancelled, negociado = negotiated, valor = amount, disponivel = available,
quantidade = count, motivo = reason, vencimento = due date.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types of the receivable lifecycle, matched exactly and case-sensitively.
OPENING = "agendado"
CANCELLATION = "cancelado"
NEGOTIATION = "negociado"
UNKNOWN_TYPE = "unknown"

# The three topics the events arrive on.
TOPICS = ["recebiveis-agendados", "recebiveis-cancelados", "recebiveis-negociados"]

# The 16 fields of a flat event, in wire order.
EVENT_FIELDS = [
    "id_recebivel", "id_pagamento", "tipo_evento", "timestamp",
    "codigo_produto", "codigo_produto_parceiro", "modalidade",
    "valor_original", "data_vencimento",
    "id_cancelamento", "data_cancelamento", "valor_cancelado", "motivo",
    "id_negociacao", "data_negociacao", "valor_negociado",
]
AMOUNT_FIELDS = ["valor_original", "valor_cancelado", "valor_negociado"]
CODE_FIELDS = ["codigo_produto", "codigo_produto_parceiro", "modalidade"]
TEXT_FIELDS = [f for f in EVENT_FIELDS if f not in AMOUNT_FIELDS and f not in CODE_FIELDS]

# Header fields of a document, taken from opening events.
HEADER_FIELDS = ["id_pagamento", "codigo_produto", "codigo_produto_parceiro", "modalidade",
                 "valor_original", "data_vencimento", "timestamp"]
HEADER_TEXT = ["id_pagamento", "data_vencimento", "timestamp"]

FIELD_TYPES: dict[str, T.DataType] = {
    f: (T.DoubleType() if f in AMOUNT_FIELDS else T.IntegerType() if f in CODE_FIELDS else T.StringType())
    for f in EVENT_FIELDS
}

EVENT_SCHEMA = T.StructType([T.StructField(f, FIELD_TYPES[f]) for f in EVENT_FIELDS])

CANCELLATION_STRUCT = T.StructType([
    T.StructField("id_cancelamento", T.StringType()),
    T.StructField("data_cancelamento", T.StringType()),
    T.StructField("valor_cancelado", T.DoubleType()),
    T.StructField("motivo", T.StringType()),
])
NEGOTIATION_STRUCT = T.StructType([
    T.StructField("id_negociacao", T.StringType()),
    T.StructField("data_negociacao", T.StringType()),
    T.StructField("valor_negociado", T.DoubleType()),
])

# The lifecycle document, in index order.
DOCUMENT_FIELDS = [
    "id_recebivel", "id_pagamento", "codigo_produto", "codigo_produto_parceiro", "modalidade",
    "valor_original", "data_vencimento", "timestamp", "cancelamentos", "negociacoes",
    "valor_disponivel", "valor_total_cancelado", "valor_total_negociado",
    "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes",
    "window_start", "window_end",
]
DOCUMENT_FIELDS_STAMPED = DOCUMENT_FIELDS + ["ultima_atualizacao"]

# The fields an item of the history store carries besides its key.
ITEM_FIELDS = [f for f in EVENT_FIELDS if f not in ("id_recebivel", "tipo_evento")]

# Raw message columns as consumed from the topics.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])
