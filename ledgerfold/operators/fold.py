"""Fold history items into lifecycle documents.

The whole document comes from one ``groupBy(id_recebivel).agg(...)``: header values with ``min_by`` over the item
order, movement lists with ``collect_list``, totals and counts with conditional sums. All of these aggregate
partially on the map side, so a receivable with a very long history is combined before the shuffle.

available = original (or 0) - sum of cancellations - sum of negotiations, never clamped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.times import DEFAULT_WINDOW_MS, window_start_ms
from ledgerfold.schemas import CANCELLATION, HEADER_FIELDS, NEGOTIATION, OPENING


@dataclass(frozen=True)
class Movement:
    """One movement type of the lifecycle: its items become a sorted list and add to a total and a count."""
    tipo: str
    list_name: str
    fields: tuple[str, ...]
    amount: str
    total_name: str
    count_name: str


@dataclass(frozen=True)
class LifecycleSpec:
    """What to fold: the key, the type column, the opening type and its header fields, and the movements."""
    key: str = "id_recebivel"
    type_col: str = "tipo_evento"
    opening: str = OPENING
    header: tuple[str, ...] = tuple(HEADER_FIELDS)
    original: str = "valor_original"
    movements: tuple[Movement, ...] = field(default_factory=lambda: (
        Movement(CANCELLATION, "cancelamentos",
                 ("id_cancelamento", "data_cancelamento", "valor_cancelado", "motivo"),
                 "valor_cancelado", "valor_total_cancelado", "quantidade_cancelamentos"),
        Movement(NEGOTIATION, "negociacoes",
                 ("id_negociacao", "data_negociacao", "valor_negociado"),
                 "valor_negociado", "valor_total_negociado", "quantidade_negociacoes"),
    ))
    balance: str = "valor_disponivel"
    event_count: str = "quantidade_eventos"


RECEIVABLES = LifecycleSpec()


def header_aggs(spec: LifecycleSpec = RECEIVABLES, order: str = "ord",
                fields: tuple[str, ...] | None = None) -> list[Column]:
    """Each header field from the first opening item, in ``order``, whose value is not null."""
    is_open = F.col(spec.type_col) == F.lit(spec.opening)
    return [F.min_by(F.col(f), F.when(is_open & F.col(f).isNotNull(), F.col(order))).alias(f)
            for f in (fields or spec.header)]


def movement_aggs(spec: LifecycleSpec = RECEIVABLES) -> list[Column]:
    """Per movement type: the unsorted list, the total (nulls as 0) and the count."""
    aggs = []
    for m in spec.movements:
        is_m = F.col(spec.type_col) == F.lit(m.tipo)
        sort_id = m.fields[0]
        entry = F.struct(F.col(sort_id).isNull().alias("_nulls_last"), *[F.col(f) for f in m.fields])
        aggs += [
            F.collect_list(F.when(is_m, entry)).alias(f"_{m.list_name}"),
            F.sum(F.when(is_m, F.coalesce(F.col(m.amount), F.lit(0.0)))).alias(f"_{m.total_name}"),
            F.count_if(is_m).alias(f"_{m.count_name}"),
        ]
    return aggs


def _drop_sort_flag(fields: tuple[str, ...]):
    def rebuild(x: Column) -> Column:
        return F.struct(*[x[f].alias(f) for f in fields])
    return rebuild


def movement_columns(spec: LifecycleSpec = RECEIVABLES) -> list[Column]:
    """Sorted lists (by movement id in byte order, nulls last), totals and counts, never null."""
    cols = []
    for m in spec.movements:
        ordered = F.array_sort(F.col(f"_{m.list_name}"))
        cols += [
            F.transform(ordered, _drop_sort_flag(m.fields)).alias(m.list_name),
            F.coalesce(F.col(f"_{m.total_name}"), F.lit(0.0)).alias(m.total_name),
            F.col(f"_{m.count_name}").cast("int").alias(m.count_name),
        ]
    return cols


def balance_column(spec: LifecycleSpec = RECEIVABLES) -> Column:
    """The available balance: original (or 0) minus every movement total."""
    out = F.coalesce(F.col(spec.original), F.lit(0.0))
    for m in spec.movements:
        out = out - F.coalesce(F.col(f"_{m.total_name}"), F.lit(0.0))
    return out.alias(spec.balance)


def window_bounds_from(last_arrival: Column, size_ms: int = DEFAULT_WINDOW_MS) -> tuple[Column, Column]:
    """Epoch-millisecond bounds of the window holding ``last_arrival``; null when it is null."""
    start = window_start_ms(last_arrival, size_ms)
    return start.alias("window_start"), (start + F.lit(size_ms)).alias("window_end")


def fold_lifecycle(items: DataFrame, spec: LifecycleSpec = RECEIVABLES, window_ms: int = DEFAULT_WINDOW_MS,
                   extra_aggs: list[Column] | None = None) -> DataFrame:
    """One lifecycle document per receivable from its history items.

    ``items`` needs the event fields, ``ord`` (the item order) and, for window bounds, ``msg_seq`` and ``ord_ts``:
    the bounds are the epoch-millisecond window holding the latest arrival among the receivable's messages, and
    null when no message touched it.
    """
    has_arrivals = "msg_seq" in items.columns and "ord_ts" in items.columns
    last_arrival = (F.max(F.when(F.col("msg_seq").isNotNull(), F.col("ord_ts"))) if has_arrivals
                    else F.lit(None).cast("timestamp"))
    grouped = items.groupBy(spec.key).agg(
        *header_aggs(spec), *movement_aggs(spec),
        F.count(F.lit(1)).cast("int").alias(spec.event_count),
        last_arrival.alias("_last_arrival"),
        *(extra_aggs or []),
    )
    ws, we = window_bounds_from(F.col("_last_arrival"), window_ms)
    movement_cols = movement_columns(spec)
    n = len(spec.movements)
    lists = [movement_cols[3 * i] for i in range(n)]
    totals = [movement_cols[3 * i + 1] for i in range(n)]
    counts = [movement_cols[3 * i + 2] for i in range(n)]
    extra = [c for c in grouped.columns if c not in {spec.key, *spec.header, spec.event_count, "_last_arrival"}
             and not c.startswith("_")]
    return grouped.select(
        spec.key, *spec.header, *lists, balance_column(spec), *totals,
        spec.event_count, *counts, ws, we, *extra,
    )


def header_fields(items: DataFrame, spec: LifecycleSpec = RECEIVABLES) -> DataFrame:
    """Per receivable, the first non-null value of each header field from its opening items."""
    return items.groupBy(spec.key).agg(*header_aggs(spec))


def movement_lists(items: DataFrame, movement: Movement, spec: LifecycleSpec = RECEIVABLES) -> DataFrame:
    """Per receivable, the sorted list of one movement type; [] when there is none."""
    one = LifecycleSpec(key=spec.key, type_col=spec.type_col, movements=(movement,))
    grouped = items.groupBy(spec.key).agg(*movement_aggs(one))
    return grouped.select(spec.key, movement_columns(one)[0])


def movement_totals(items: DataFrame, spec: LifecycleSpec = RECEIVABLES) -> DataFrame:
    """Per receivable, the total and count of each movement type, 0 when there are none."""
    grouped = items.groupBy(spec.key).agg(*movement_aggs(spec))
    cols = movement_columns(spec)
    out = []
    for i in range(len(spec.movements)):
        out += [cols[3 * i + 1], cols[3 * i + 2]]
    return grouped.select(spec.key, *out)


def available_balance(items: DataFrame, spec: LifecycleSpec = RECEIVABLES) -> DataFrame:
    """Per receivable: original amount, movement totals and the available balance (may be negative)."""
    grouped = items.groupBy(spec.key).agg(*header_aggs(spec, fields=(spec.original,)), *movement_aggs(spec))
    cols = movement_columns(spec)
    totals = [cols[3 * i + 1] for i in range(len(spec.movements))]
    return grouped.select(spec.key, spec.original, *totals, balance_column(spec))


def fill_defaults(docs: DataFrame) -> DataFrame:
    """Missing header values filled as some writers store them: '' for text, 0 for codes, 0.0 for the original."""
    fills = {"id_pagamento": F.lit(""), "data_vencimento": F.lit(""), "timestamp": F.lit(""),
             "codigo_produto": F.lit(0), "codigo_produto_parceiro": F.lit(0), "modalidade": F.lit(0),
             "valor_original": F.lit(0.0)}
    return docs.select(*[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c)
                         for c in docs.columns])


def arrival_window_counts(events: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Per receivable, the number of arrivals (duplicates included) in its latest arrival window."""
    per_window = (events.select("id_recebivel", window_start_ms(F.col("arrival_ts"), window_ms).alias("_w"))
                  .groupBy("id_recebivel", "_w").agg(F.count(F.lit(1)).alias("_n")))
    return per_window.groupBy("id_recebivel").agg(
        F.max_by("_n", "_w").cast("int").alias("window_events"),
        F.max("_w").alias("window_start_ms"))
