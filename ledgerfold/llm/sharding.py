"""Range sharding by size: sampled splitters, with overfull ranges subdivided.

Records are ordered by a hash of their text. A size-weighted sample of those keys gives splitters that cut the
order into many small ranges of about equal bytes. Ranges that turn out overfull, because one text has very many
copies, are subdivided by record. Ranges are then laid end to end, and a record's place on that line decides its
shard, so shards hold equal bytes to within one small range. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.session import run_dir


def splitters(records: DataFrame, total: int, ranges: int, draws: int) -> list[int]:
    """At most ``ranges - 1`` keys that cut ``records`` (``key``, ``tie``, ``size``) into ranges of similar size.

    About ``draws`` keys are drawn, each record as often as its size deserves.
    """
    share = F.col("size") * draws / F.lit(total)
    luck = F.pmod(F.xxhash64("tie", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    times = (F.floor(share) + (luck < share - F.floor(share)).cast("int")).cast("int")
    drawn = records.withColumn("times", times).filter("times > 0").select(
        F.explode(F.array_repeat("key", F.col("times"))).alias("key"))
    keys = F.array_sort(F.collect_list("key")).alias("keys")
    row = drawn.agg(keys).select(F.expr(
        f"if(size(keys) = 0, array(), transform(sequence(1, {ranges - 1}), "
        f"i -> keys[cast(i * size(keys) div {ranges} as int)]))").alias("cuts")).first()
    return sorted(set(row["cuts"]))


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    sorted_cuts = F.lit(cuts)
    return F.reduce(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step <= len(cuts)) & (F.get(sorted_cuts, at + step - 1) <= key), at + step).otherwise(at))


def size_balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = 8, ranges: int = 512,
                         draws: int = 16_384, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``size``, ``text_crc32``, ``shard``, ``slot``) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none); ``slot`` counts from 0 without gaps in each
    shard. Copies of a text share a shard unless they fill more than about two ranges. Repeated rows are placed
    one by one, null ids like any other, and an empty table gives an empty result. Other columns are not read.
    """
    folder = run_dir(spark, "shards")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored("records", docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.xxhash64(F.col(id_col), text).alias("tie")))
    total = records.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    placed = records.withColumn("range", _range_of(F.col("key"), splitters(records, total, ranges, draws)))

    fair = max(1, total // ranges)
    parts = placed.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(fair)).cast("int").alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
    placed = placed.join(F.broadcast(parts), "range")  # one row per range
    placed = placed.withColumn("part", F.pmod(F.xxhash64("tie"), F.col("parts")).cast("int"))
    placed = placed.withColumn("order", F.when(F.col("parts") > 1, F.col("tie")).otherwise(F.lit(0)))

    cells = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    line = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row per cell
    cells = cells.select("range", "part", F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("rows_before"))
    cell = Window.partitionBy("range", "part")
    end = F.col("bytes_before") + F.sum("size").over(cell.orderBy("key", "order"))  # copies end together
    place = F.col("rows_before") + F.row_number().over(cell.orderBy("key", "order", "tie")) - 1
    placed = stored("placed", placed.join(F.broadcast(cells), ["range", "part"]).select(
        "id", "size", "text_crc32", end.alias("end"), place.alias("place"))
        .withColumn("shard", F.expr(f"cast((end - 1) * {shards} div {total} as int)")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
