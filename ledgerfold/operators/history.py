"""The keyed history store: current items, upserts of new events, and compaction.

The store keeps one item per (receivable, sort key). A write replaces the whole item. Without a MERGE-capable
table format, the current state is read as the latest write per key, which is one shuffle on the key with a
map-side partial aggregate, so a receivable holding many items never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import lenient_double, lenient_int
from ledgerfold.schemas import AMOUNT_FIELDS, CODE_FIELDS, ITEM_FIELDS

# Sort-key layout of the store: the event type, then '#' and the movement id when there is one.
SORT_KEY_SEPARATOR = "#"

# Item keys. "full" keeps every movement; "type" is one item per receivable and type, so a later movement of the
# same type replaces an earlier one.
FULL_KEY = ["id_recebivel", "tipo_evento", "child_id"]
TYPE_KEY = ["id_recebivel", "tipo_evento"]

ITEM_COLUMNS = ["id_recebivel", "tipo_evento", "child_id", *ITEM_FIELDS, "msg_seq", "ord_ts"]


def latest(df: DataFrame, key: list[str], order: list[str], value_cols: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, all columns taken from it."""
    value_cols = value_cols or [c for c in df.columns if c not in key]
    order_struct = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in value_cols])
    return (df.groupBy(*key)
            .agg(F.max_by(row, order_struct).alias("_row"))
            .select(*key, *[F.col("_row")[c].alias(c) for c in value_cols]))


def scan_history(items: DataFrame) -> DataFrame:
    """Every current item: the latest write of each (id_recebivel, sort_key) by (written_at, batch_id)."""
    cols = ["tipo_evento", "attrs", "batch_id", "written_at"]
    current = latest(items.select("id_recebivel", "sort_key", *cols), ["id_recebivel", "sort_key"],
                     ["written_at", "batch_id", "tipo_evento"], cols)
    return current.select("id_recebivel", "sort_key", *cols)


def child_id(cancel_id: Column, negotiation_id: Column) -> Column:
    """The movement id of an item: its cancellation id, else its negotiation id."""
    return F.coalesce(cancel_id, negotiation_id)


def stored_events(current_items: DataFrame) -> DataFrame:
    """Current store items read back as events, in item order (written_at, batch_id, sort_key)."""
    attrs = F.col("attrs")
    fields = []
    for f in ITEM_FIELDS:
        text = attrs[f]
        if f in AMOUNT_FIELDS:
            fields.append(lenient_double(text).alias(f))
        elif f in CODE_FIELDS:
            fields.append(lenient_int(text).alias(f))
        else:
            fields.append(text.alias(f))
    return current_items.select(
        "id_recebivel", "tipo_evento", *fields,
        F.lit(None).cast("long").alias("msg_seq"),
        F.col("written_at").alias("ord_ts"),
        F.struct(F.lit(0).alias("src"), F.col("written_at").alias("ts"),
                 F.col("batch_id").alias("tie"), F.col("sort_key").alias("tie2")).alias("ord"),
    )


def message_events(events: DataFrame) -> DataFrame:
    """Parsed message events, ordered after every stored item, by (arrival_ts, msg_seq)."""
    return events.select(
        "id_recebivel", "tipo_evento", *ITEM_FIELDS, "msg_seq",
        F.col("arrival_ts").alias("ord_ts"),
        F.struct(F.lit(1).alias("src"), F.col("arrival_ts").alias("ts"),
                 F.col("msg_seq").alias("tie"), F.lit(None).cast("string").alias("tie2")).alias("ord"),
    )


def upsert_items(inputs: DataFrame, key: str = "full") -> DataFrame:
    """Collapse ordered inputs to one item per item key, each taken whole from its last input.

    ``inputs`` carries the event fields, ``msg_seq``, ``ord_ts`` and the ``ord`` struct. The result keeps ``ord``
    so that later folds can take "first" values in the same order.
    """
    keyed = inputs.withColumn("child_id", child_id(F.col("id_cancelamento"), F.col("id_negociacao")))
    key_cols = FULL_KEY if key == "full" else TYPE_KEY
    if key not in ("full", "type"):
        raise ValueError(f"unknown history key {key!r}")
    values = [c for c in ITEM_COLUMNS if c not in key_cols] + ["ord"]
    row = F.struct(*[F.col(c) for c in values])
    collapsed = keyed.groupBy(*key_cols).agg(F.max_by(row, F.col("ord")).alias("_row"))
    return collapsed.select(*key_cols, *[F.col("_row")[c].alias(c) for c in values]).select(*ITEM_COLUMNS, "ord")


def upsert_history(current_items: DataFrame | None, events: DataFrame | None, key: str = "full") -> DataFrame:
    """History items after storing ``events`` on top of the current store items."""
    parts = []
    if current_items is not None:
        parts.append(stored_events(current_items))
    if events is not None:
        parts.append(message_events(events))
    if not parts:
        raise ValueError("nothing to upsert")
    inputs = parts[0]
    for p in parts[1:]:
        inputs = inputs.unionByName(p)
    return upsert_items(inputs, key)


def item_sort_key(tipo: Column, child: Column) -> Column:
    """The store sort key of an item: type, then '#' and the movement id when there is one."""
    return F.when(child.isNull(), tipo).otherwise(F.concat(tipo, F.lit(SORT_KEY_SEPARATOR), child))


def sparse_attributes(fields: list[str] | None = None) -> Column:
    """A map of the given event fields that are neither null nor empty, all as text (zero is kept).

    Integers are plain decimal text and doubles the shortest text that reads back to the same double.
    """
    fields = fields or ITEM_FIELDS
    entries = []
    for f in fields:
        entries += [F.lit(f), F.col(f).cast("string")]
    return F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull() & (v != F.lit("")))


def compact_history(current_items: DataFrame, items: DataFrame, batch_id: int, written_at: Column) -> DataFrame:
    """Store layout of the upserted items: one current item per (receivable, sort key).

    An item still owned by a stored write is copied unchanged, its original sort key included; an item from a
    message gets the full sort key and its non-empty fields as text.
    """
    from_store = items.filter(F.col("msg_seq").isNull()).select(
        "id_recebivel", F.col("ord")["tie2"].alias("sort_key"))
    kept = current_items.join(from_store, ["id_recebivel", "sort_key"], "left_semi")
    fresh = items.filter(F.col("msg_seq").isNotNull()).select(
        "id_recebivel",
        item_sort_key(F.col("tipo_evento"), F.col("child_id")).alias("sort_key"),
        "tipo_evento",
        sparse_attributes(["tipo_evento", *ITEM_FIELDS]).alias("attrs"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        written_at.alias("written_at"),
    )
    return kept.select("id_recebivel", "sort_key", "tipo_evento", "attrs", "batch_id", "written_at") \
        .unionByName(fresh)
