"""Schema-agnostic views of messages and store items: keys by path, tagged attributes and attribute maps."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import lenient_double, lenient_int
from ledgerfold.operators.parse import is_object_text

# Only plain top-level field paths are supported; filters, wildcards and recursive descent are refused.
PLAIN_PATH = re.compile(r"^\$\.[A-Za-z_][A-Za-z0-9_]*$")

# Store attribute tags: string, number, boolean.
TAG_STRING, TAG_NUMBER, TAG_BOOL = "S", "N", "BOOL"

LENIENT_ATTRIBUTES = ["valor_original", "valor_cancelado", "valor_negociado",
                      "codigo_produto", "codigo_produto_parceiro", "modalidade"]


class UnsupportedPath(ValueError):
    """A key path other than a plain top-level field."""


def path_field(path: str) -> str:
    """The field name of a plain ``$.field`` path; anything else is refused before any row is read."""
    if not PLAIN_PATH.match(path):
        raise UnsupportedPath(f"only plain field paths like $.name are supported, got {path!r}")
    return path[2:]


def text_map(value: Column) -> Column:
    """Every top-level field as text: strings unquoted, other values as compact JSON, JSON null as null."""
    return last_values(F.from_json(value, "map<string,string>", {"allowSingleQuotes": "false",
                                                                 "allowNonNumericNumbers": "false"}))


def last_values(fields: Column) -> Column:
    """The map without earlier values of a repeated field name, which JSON allows and a map must not have."""
    keys = F.map_keys(fields)
    last = F.filter(F.map_entries(fields),
                    lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(fields)


def extract_keys(messages: DataFrame, id_path: str = "$.id_recebivel", sort_path: str = "$.tipo_evento") -> DataFrame:
    """Key and sort key of any JSON object message by two plain paths, with raw text and attribute map."""
    id_field, sort_field = path_field(id_path), path_field(sort_path)
    attrs = text_map(F.col("value"))
    staged = messages.select("msg_seq", "arrival_ts", F.col("value").alias("raw"),
                             F.when(is_object_text(F.col("value")), attrs).alias("attrs"))
    return staged.filter(F.col("attrs").isNotNull() & F.col("attrs")[id_field].isNotNull()).select(
        "msg_seq", F.col("attrs")[id_field].alias("key"), F.col("attrs")[sort_field].alias("sort_key"),
        "raw", "attrs", "arrival_ts")


def without_key(messages: DataFrame, id_path: str = "$.id_recebivel") -> DataFrame:
    """The messages that ``extract_keys`` leaves out: no JSON object, or no value at ``id_path``."""
    key = F.when(is_object_text(F.col("value")), text_map(F.col("value"))[path_field(id_path)])
    return messages.filter(key.isNull())


def _tag(kind: Column) -> Column:
    return (F.when(kind == "BOOLEAN", F.lit(TAG_BOOL))
            .when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit(TAG_NUMBER))
            .otherwise(F.lit(TAG_STRING)))


def encode_attributes(keyed: DataFrame, id_field: str = "id_recebivel", sort_field: str = "tipo_evento") -> DataFrame:
    """One row per top-level attribute besides the key fields, tagged S, N or BOOL with its text.

    Nulls, objects and arrays are tagged S; JSON null is the text 'null'. A missing sort value is 'unknown'.
    """
    kinds = F.transform_values(last_values(F.from_json(F.col("raw"), "map<string,variant>")),
                               lambda k, v: F.schema_of_variant(v))
    # Read once per message: next to the explode it would be read again for every attribute.
    typed = keyed.withColumn("_kinds", kinds)
    staged = typed.select("msg_seq", "key", F.coalesce("sort_key", F.lit("unknown")).alias("sort_key"),
                          F.explode("attrs").alias("name", "_text"), "_kinds")
    kept = staged.filter(~F.col("name").isin(id_field, sort_field))
    kind = F.element_at(F.col("_kinds"), F.col("name"))
    return kept.select("msg_seq", "key", "sort_key", "name", _tag(kind).alias("tag"),
                       F.coalesce(F.col("_text"), F.lit("null")).alias("text"))


def decode_attributes(current_items: DataFrame) -> DataFrame:
    """Each stored item as one plain map: its attributes plus the receivable id; attrs win on a clash."""
    attrs = F.col("attrs")
    item = F.when(F.map_contains_key(attrs, "id_recebivel"), attrs).otherwise(
        F.map_concat(attrs, F.create_map(F.lit("id_recebivel"), F.col("id_recebivel"))))
    return current_items.select("id_recebivel", "sort_key", item.alias("item"))


def lenient_numbers(items: DataFrame) -> DataFrame:
    """One row per item and numeric attribute present: the text, read as a double and as a 32-bit integer."""
    pairs = F.map_filter(F.col("attrs"), lambda k, v: k.isin(*LENIENT_ATTRIBUTES))
    exploded = items.select("id_recebivel", "sort_key", "written_at", F.explode(pairs).alias("name", "text"))
    return exploded.select("id_recebivel", "sort_key", "written_at", "name", "text",
                           lenient_double(F.col("text")).alias("as_double"),
                           lenient_int(F.col("text")).alias("as_int"))
