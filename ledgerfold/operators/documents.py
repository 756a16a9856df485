"""The document index: current documents from its write log, typing, serialization and bound units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.times import parse_rfc3339
from ledgerfold.operators.history import latest
from ledgerfold.schemas import DOCUMENT_FIELDS_STAMPED

# Index write log columns besides the key.
WRITE_ORDER = ["written_at", "write_id"]

# A bound below this is epoch seconds (one writer); anything else is epoch milliseconds (the other writer).
SECONDS_LIMIT = 100_000_000_000

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def document_columns(writes: DataFrame) -> list[str]:
    return [c for c in writes.columns if c not in ("id_recebivel", "write_id", "written_at")]


def current_replace(writes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each write replaces the whole document: the newest write per id (by written_at, then write_id) wins.

    With ``columns``, only these document columns are kept: the row is taken as one value, so a column that a
    caller drops later would still be read and shuffled.
    """
    if columns is not None:
        writes = writes.select("id_recebivel", "write_id", *columns, "written_at")
    cols = [c for c in writes.columns if c != "id_recebivel"]
    out = latest(writes, ["id_recebivel"], WRITE_ORDER, cols)
    return out.select("id_recebivel", "write_id", *[c for c in cols if c not in ("write_id", "written_at")],
                      "written_at")


def current_merge(writes: DataFrame) -> DataFrame:
    """Each write is merged in: a column keeps the value of the latest write where it is not null.

    An empty array is a value; a null array is not. ``write_id`` and ``written_at`` are the latest write's.
    One aggregate per id with a ``max_by`` per column, so no self-join and a map-side partial aggregate.
    """
    order = F.struct(*[F.col(c) for c in WRITE_ORDER])
    doc_cols = document_columns(writes)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in doc_cols]
    latest_write = F.max_by(F.struct(*[F.col(c) for c in WRITE_ORDER]), order).alias("_w")
    grouped = writes.groupBy("id_recebivel").agg(latest_write, *aggs)
    return grouped.select("id_recebivel", F.col("_w")["write_id"].alias("write_id"), *doc_cols,
                          F.col("_w")["written_at"].alias("written_at"))


def merge_documents(current: DataFrame, updates: DataFrame, key: str = "id_recebivel") -> DataFrame:
    """Upsert ``updates`` into ``current`` by id; columns missing (null) in an update keep the old value."""
    cols = [c for c in current.columns if c != key]
    joined = current.alias("o").join(updates.alias("n"), key, "full_outer")
    return joined.select(key, *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) if c in updates.columns
                                else F.col(f"o.{c}").alias(c) for c in cols])


def replace_documents(current: DataFrame, updates: DataFrame, version: str, key: str = "id_recebivel") -> DataFrame:
    """Keep one document per id; the one with the greatest ``version`` replaces the others entirely."""
    both = current.unionByName(updates, allowMissingColumns=True)
    return latest(both, [key], [version])


def document_json(docs: DataFrame, fields: list[str] | None = None) -> Column:
    """The document as one JSON object, null fields kept as JSON null."""
    fields = fields or DOCUMENT_FIELDS_STAMPED
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def to_millis(bound: Column) -> Column:
    """A window bound in epoch milliseconds, whichever unit its writer used."""
    return F.when(bound < F.lit(SECONDS_LIMIT), bound * F.lit(1000)).otherwise(bound)


def bound_unit(bound: Column) -> Column:
    return F.when(bound.isNull(), F.lit(None).cast("string")) \
        .when(bound < F.lit(SECONDS_LIMIT), F.lit("s")).otherwise(F.lit("ms"))


def normalize_window_units(docs: DataFrame) -> DataFrame:
    return docs.select("id_recebivel", bound_unit(F.col("window_end")).alias("unit"),
                       to_millis(F.col("window_start")).alias("window_start_ms"),
                       to_millis(F.col("window_end")).alias("window_end_ms"))


def _blank(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null for null, empty or unreadable text."""
    return F.when(~_blank(text) & text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _bad(text: Column, parsed: Column) -> Column:
    return ~_blank(text) & parsed.isNull()


def conform(docs: DataFrame) -> DataFrame:
    """Documents with index types applied and ``_fields``, the sorted names of the fields that do not fit."""
    ts = F.col("timestamp")
    due = F.col("data_vencimento")
    bad_due = _bad(due, strict_date(due))
    bad_ts = _bad(ts, parse_rfc3339(F.when(~_blank(ts), ts)))
    bad_cancel = F.coalesce(F.exists(F.col("cancelamentos"), lambda x: _bad(x["data_cancelamento"],
                                                                             strict_date(x["data_cancelamento"]))),
                            F.lit(False))
    bad_neg = F.coalesce(F.exists(F.col("negociacoes"), lambda x: _bad(x["data_negociacao"],
                                                                        strict_date(x["data_negociacao"]))),
                         F.lit(False))
    fields = F.array_compact(F.array(
        F.when(bad_cancel, F.lit("data_cancelamento")), F.when(bad_neg, F.lit("data_negociacao")),
        F.when(bad_due, F.lit("data_vencimento")), F.when(bad_ts, F.lit("timestamp"))))
    typed = docs.select(
        "*",
        strict_date(due).alias("_due"),
        parse_rfc3339(F.when(~_blank(ts), ts)).alias("_ts"),
        F.transform("cancelamentos", lambda x: x.withField("data_cancelamento",
                                                            strict_date(x["data_cancelamento"]))).alias("_c"),
        F.transform("negociacoes", lambda x: x.withField("data_negociacao",
                                                          strict_date(x["data_negociacao"]))).alias("_n"),
        F.timestamp_millis(to_millis(F.col("window_start"))).alias("_ws"),
        F.timestamp_millis(to_millis(F.col("window_end"))).alias("_we"),
        fields.alias("_fields"),
    )
    return typed


def conform_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted documents carry index types; rejects list the fields at fault."""
    typed = conform(docs)
    accepted = typed.filter(F.size("_fields") == 0).select(
        "id_recebivel", F.col("_due").alias("data_vencimento"), F.col("_ts").alias("timestamp"),
        F.col("_c").alias("cancelamentos"), F.col("_n").alias("negociacoes"),
        F.col("_ws").alias("window_start"), F.col("_we").alias("window_end"), "valor_disponivel")
    rejected = typed.filter(F.size("_fields") > 0).select("id_recebivel", F.col("_fields").alias("fields"))
    return accepted, rejected
