"""External sinks: the key-value history store and the search index, fed in batches from executors.

Rows reach Python only here, inside ``foreachPartition``: each partition opens one client, sends fixed-size
batches, flushes the remainder, retries a failed write and then fails the task (so Spark retries it, and a
repeated failure fails the run). Both stores are keyed, so a re-delivered batch leaves the same state.

A client factory is any picklable callable returning an object with ``write(batch) -> list`` (the entries it
could not store, to be retried) and ``close()``. ``FileStore`` is a store that keeps each delivered batch as a
JSON-lines file, for local runs and tests.
"""

from __future__ import annotations

import json
import os
import sys
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators import history as H
from ledgerfold.operators.documents import document_json
from ledgerfold.schemas import DOCUMENT_FIELDS_STAMPED, ITEM_FIELDS

# The delivery code below uses only the standard library; shipping it by value lets executors run it even where
# this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_VALUE_BATCH = 25
BULK_ACTIONS = 1000
BULK_FLUSH_SECONDS = 5.0
RETRIES = 3


class DeliveryFailed(RuntimeError):
    """A batch could not be delivered after its retries."""


class FileStore:
    """A store that appends each delivered batch to its own JSON-lines file under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def write(self, batch: list[dict]) -> list[dict]:
        name = os.path.join(self.folder, f"batch-{uuid.uuid4().hex}.jsonl")
        tmp = name + ".tmp"
        with open(tmp, "w", encoding="utf-8") as fh:
            for entry in batch:
                fh.write(json.dumps(entry, ensure_ascii=False) + "\n")
        os.replace(tmp, name)
        return []

    def close(self) -> None:
        pass


class ClientFileStore(FileStore):
    """A store that keeps all batches of one client in one file, which appears when the client closes.

    So the number of files grows with partitions, not with batches.
    """

    def __init__(self, folder: str):
        super().__init__(folder)
        self.name = os.path.join(folder, f"client-{uuid.uuid4().hex}.jsonl")
        self.out = None

    def write(self, batch: list[dict]) -> list[dict]:
        if self.out is None:
            self.out = open(self.name + ".tmp", "w", encoding="utf-8")
        self.out.writelines(json.dumps(entry, ensure_ascii=False) + "\n" for entry in batch)
        return []

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            os.replace(self.name + ".tmp", self.name)


class FileStoreFactory:
    """Picklable factory of ``FileStore`` clients writing to one folder."""

    def __init__(self, folder: str, store: type[FileStore] = FileStore):
        self.folder, self.store = folder, store

    def __call__(self) -> FileStore:
        return self.store(self.folder)


def _send(client, batch: list[dict], retries: int) -> None:
    pending = batch
    for attempt in range(retries + 1):
        pending = client.write(pending)
        if not pending:
            return
        time.sleep(min(0.1 * 2 ** attempt, 2.0))
    raise DeliveryFailed(f"{len(pending)} entries not stored after {retries} retries")


def deliver_partition(rows: Iterable, factory: Callable, to_entry: Callable, batch_size: int,
                      flush_seconds: float | None, retries: int) -> None:
    """Send one partition's rows in batches of at most ``batch_size``, flushing at least every
    ``flush_seconds`` and at the end."""
    client = factory()
    try:
        batch: list[dict] = []
        started = time.monotonic()
        for row in rows:
            batch.append(to_entry(row))
            due = flush_seconds is not None and time.monotonic() - started >= flush_seconds
            if len(batch) >= batch_size or due:
                _send(client, batch, retries)
                batch, started = [], time.monotonic()
        if batch:
            _send(client, batch, retries)
    finally:
        client.close()


def _item_entry(row) -> dict:
    return {"key": row["key"], "sort_key": row["sort_key"], "item": dict(row["item"])}


def _action_entry(row) -> dict:
    return {"doc_id": row["doc_id"], "action": row["action"], "body": row["body"]}


def key_value_items(items: DataFrame) -> DataFrame:
    """Store entries of upserted history items: key, sort key (type, '#', movement id) and sparse item map."""
    return items.select(
        F.col("id_recebivel").alias("key"),
        H.item_sort_key(F.col("tipo_evento"), F.col("child_id")).alias("sort_key"),
        H.sparse_attributes(["tipo_evento", *ITEM_FIELDS]).alias("item"))


def write_key_value(entries: DataFrame, factory: Callable, batch_size: int = KEY_VALUE_BATCH,
                    retries: int = RETRIES) -> None:
    """Deliver store entries from executors, one client per partition, in batches of at most ``batch_size``."""
    entries.foreachPartition(lambda rows: deliver_partition(rows, factory, _item_entry, batch_size, None, retries))


def bulk_actions(docs: DataFrame, mode: str = "replace") -> DataFrame:
    """Bulk actions for the search index: ``index`` with the whole document, or ``update`` without nulls."""
    if mode not in ("replace", "merge"):
        raise ValueError(f"unknown mode {mode!r}")
    fields = [f for f in DOCUMENT_FIELDS_STAMPED if f in docs.columns]
    if mode == "replace":
        body = document_json(docs, fields)
    else:
        body = F.to_json(F.struct(*[F.col(f) for f in fields]))
    return docs.select(F.col("id_recebivel").alias("doc_id"),
                       F.lit("index" if mode == "replace" else "update").alias("action"), body.alias("body"))


def write_search_index(actions: DataFrame, factory: Callable, batch_size: int = BULK_ACTIONS,
                       flush_seconds: float = BULK_FLUSH_SECONDS, retries: int = RETRIES) -> None:
    """Deliver bulk actions from executors in requests of at most ``batch_size``, flushed every few seconds."""
    actions.foreachPartition(
        lambda rows: deliver_partition(rows, factory, _action_entry, batch_size, flush_seconds, retries))


def read_delivered(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything a ``FileStore`` received, as a DataFrame."""
    return spark.read.schema(schema).json(folder.rstrip("/") + "/*.jsonl")


def _local_folder(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def export_history_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver the de-duplicated history items to the key-value store and return what it holds."""
    from ledgerfold.plans import common
    from ledgerfold.session import run_dir
    out = run_dir(spark, "export_history_items")
    common.write_table(key_value_items(common.items(spark, base_dir)), f"{out}/entries")
    folder = _local_folder(f"{out}/store")
    write_key_value(spark.read.parquet(f"{out}/entries"), FileStoreFactory(folder, ClientFileStore))
    delivered = read_delivered(spark, folder, "key string, sort_key string, item map<string,string>")
    return delivered.dropDuplicates(["key", "sort_key"])


def export_index_bulk(spark: SparkSession, base_dir: str, mode: str = "replace") -> DataFrame:
    """Deliver backfilled lifecycle documents to the search index in bulk and return the delivered actions."""
    from ledgerfold.plans.lifecycle import lifecycle_backfill
    from ledgerfold.session import run_dir
    out = run_dir(spark, "export_index_bulk")
    folder = _local_folder(f"{out}/index")
    write_search_index(bulk_actions(lifecycle_backfill(spark, base_dir), mode), FileStoreFactory(folder))
    delivered = read_delivered(spark, folder, "doc_id string, action string, body string")
    return delivered.dropDuplicates(["doc_id"])
