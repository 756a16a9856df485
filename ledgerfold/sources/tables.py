"""Readers for the stored tables: raw topic messages, the history store, the index write log and topic routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "topic_messages"
HISTORY = "history_items"
INDEX = "index_docs"
ROUTES = "topic_routes"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes its columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan over every core when its files give fewer splits than that.

    JSON parsing is the heaviest per-row work; a large table already arrives in many splits and is left alone,
    while a table stored as one or two big row groups is dealt out round-robin first.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw topic messages, spread over the cores for parsing."""
    return spread(spark, read_table(spark, base_dir, MESSAGES))


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HISTORY)


def index_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INDEX)


def routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ROUTES)
