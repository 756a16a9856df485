"""Parse raw topic messages into flat typed events, splitting off the rows that cannot become events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.functions.numbers import lenient_double, lenient_int
from ledgerfold.schemas import AMOUNT_FIELDS, CODE_FIELDS, EVENT_FIELDS, UNKNOWN_TYPE

KEY = "id_recebivel"

# Strict JSON: no single quotes, no NaN or Infinity, no comments.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


_OBJECT_START, _OBJECT_END = r"^[ \t\r\n]*\{", r"\}[ \t\r\n]*$"


class RejectedMessages(Exception):
    """Raised when a run is asked to fail on the first message that cannot become an event."""


def parse_text_fields(value: Column, extra: tuple[str, ...] = ()) -> Column:
    """The message as a struct of the 16 event fields (and any ``extra`` fields); null unless it is one JSON object.

    Every field is read as text first, so that amounts and codes sent as JSON text are not lost; the lenient readers
    then type them. Non-string JSON values keep their JSON text. Only the receivable id keeps its type, since it must
    be a string. The text is parsed once, in an array before an empty object: so nothing else can follow it.
    """
    fields = [T.StructField(f, T.VariantType() if f == KEY else T.StringType()) for f in [*EVENT_FIELDS, *extra]]
    found = F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), T.ArrayType(T.StructType(fields)), _JSON_OPTIONS)
    return F.when(value.rlike(_OBJECT_START) & value.rlike(_OBJECT_END) & (F.size(found) == 2), found[0])


def key_text(parsed: Column) -> Column:
    """The receivable id of a parsed message, null unless it was sent as a string."""
    key = parsed[KEY]
    return F.when(F.schema_of_variant(key) == "STRING", F.try_variant_get(key, "$", "string"))


def is_object_text(value: Column) -> Column:
    """True when ``value`` is exactly one JSON object, white space around it allowed.

    In an array of two elements, nothing can stand between the object and the empty one after it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit(",{}]"))) == 2
    return value.rlike(_OBJECT_START) & value.rlike(_OBJECT_END) & F.coalesce(alone, F.lit(False))


def typed_event_columns(parsed: Column) -> list[Column]:
    """The 16 typed event fields from the text struct: amounts and codes read leniently."""
    cols = []
    for f in EVENT_FIELDS:
        text = parsed[f]
        if f in AMOUNT_FIELDS:
            cols.append(lenient_double(text).alias(f))
        elif f in CODE_FIELDS:
            cols.append(lenient_int(text).alias(f))
        elif f == "tipo_evento":
            cols.append(F.coalesce(text, F.lit(UNKNOWN_TYPE)).alias(f))
        elif f == KEY:
            cols.append(key_text(parsed).alias(f))
        else:
            cols.append(text.alias(f))
    return cols


def classify(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages with their parsed text struct and a reject reason (null for a good event)."""
    parsed = parse_text_fields(F.col("value"), extra)
    staged = messages.withColumn("_p", parsed)
    p = F.col("_p")
    reason = (F.when(p.isNull(), F.lit("malformed"))
              .when(F.coalesce(key_text(p), F.lit("")) == "", F.lit("missing_id")))
    return staged.withColumn("_reason", reason)


def parse_events(messages: DataFrame, keep: list[str] | None = None,
                 extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split messages into (events, rejects).

    Events carry ``msg_seq``, ``arrival_ts`` (plus any ``keep`` columns) and the 16 typed event fields; a missing
    or null ``tipo_evento`` becomes ``unknown`` and type text is kept exactly as sent. Rejects carry the message
    and ``reason``: ``malformed`` for text that is not one JSON object, ``missing_id`` for an object whose
    ``id_recebivel`` is absent, null, not a string or empty. Every message lands on exactly one side.
    ``extra`` names fields outside the 16 (such as ``codigo_cliente``) to keep as text.
    """
    keep = keep or []
    staged = classify(messages, extra)
    events = staged.filter(F.col("_reason").isNull()).select(
        "msg_seq", "arrival_ts", *keep, *typed_event_columns(F.col("_p")), *[F.col("_p")[f].alias(f) for f in extra])
    rejects = staged.filter(F.col("_reason").isNotNull()).select(
        "msg_seq", "topic", "value", "arrival_ts", F.col("_reason").alias("reason"))
    return events, rejects


def fail_on_reject(rejects: DataFrame) -> None:
    """Raise on the first reject, for runs configured to stop on bad input."""
    first = rejects.select("msg_seq", "reason").limit(1).collect()
    if first:
        raise RejectedMessages(f"message {first[0]['msg_seq']} rejected: {first[0]['reason']}")


def events_of_type(events: DataFrame, tipo: str) -> DataFrame:
    """Events whose type equals ``tipo`` exactly and case-sensitively."""
    return events.filter(F.col("tipo_evento") == F.lit(tipo))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason, for operations review."""
    return rejects.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
