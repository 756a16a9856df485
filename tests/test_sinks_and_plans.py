"""External sinks deliver every row in bounded batches; plans stay on the JVM and prune their scans."""

from __future__ import annotations

import glob
import json
import os
import re
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerfold.operators import fold as L
from ledgerfold.plans import common, index, lifecycle
from ledgerfold.sources import sinks


# The test stores run on executors, where this module is not importable; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyStore(sinks.FileStore):
    """Refuses the first write of every batch, to exercise retries."""

    def __init__(self, folder):
        super().__init__(folder)
        self.refused = set()

    def write(self, batch):
        key = json.dumps(batch[0], sort_keys=True)
        if key not in self.refused:
            self.refused.add(key)
            return batch
        return super().write(batch)


class FlakyFactory(sinks.FileStoreFactory):
    def __call__(self):
        return FlakyStore(self.folder)


class RefusingStore(sinks.FileStore):
    def write(self, batch):
        return batch


class RefusingFactory(sinks.FileStoreFactory):
    def __call__(self):
        return RefusingStore(self.folder)


def delivered_batches(folder):
    out = []
    for path in glob.glob(f"{folder}/*.jsonl"):
        with open(path, encoding="utf-8") as fh:
            out.append([json.loads(line) for line in fh])
    return out


def test_key_value_delivery_in_batches_of_at_most_25(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    entries = sinks.key_value_items(common.items(spark, base)).repartition(3)
    sinks.write_key_value(entries, FlakyFactory(f"{scratch}/store"))
    batches = delivered_batches(f"{scratch}/store")
    assert all(0 < len(b) <= 25 for b in batches)
    keys = {(e["key"], e["sort_key"]) for b in batches for e in b}
    assert len(keys) == entries.count()
    assert all(v not in (None, "") for b in batches for e in b for v in e["item"].values())


def test_exported_items_fill_one_file_per_client(spark, scratch):
    entries = spark.createDataFrame([(f"r{i}", "agendado", {"a": "b"}) for i in range(300)],
                                    "key string, sort_key string, item map<string,string>").repartition(3)
    sinks.write_key_value(entries, sinks.FileStoreFactory(f"{scratch}/store", sinks.ClientFileStore))
    batches = delivered_batches(f"{scratch}/store")
    assert len(batches) == 3 and {e["key"] for b in batches for e in b} == {f"r{i}" for i in range(300)}


def test_lost_write_fails_the_run(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    entries = sinks.key_value_items(common.items(spark, base)).limit(5)
    with pytest.raises(Exception):
        sinks.write_key_value(entries, RefusingFactory(f"{scratch}/store"), retries=1)


def test_bulk_index_delivery(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    docs = lifecycle.lifecycle_backfill(spark, base)
    sinks.write_search_index(sinks.bulk_actions(docs, "merge"), sinks.FileStoreFactory(f"{scratch}/index"),
                             batch_size=100)
    batches = delivered_batches(f"{scratch}/index")
    assert all(len(b) <= 100 for b in batches)
    actions = [a for b in batches for a in b]
    assert {a["doc_id"] for a in actions} == {r["id_recebivel"] for r in docs.select("id_recebivel").collect()}
    assert all(a["action"] == "update" and "null" not in a["body"] for a in actions)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fold_runs_without_python(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(L.fold_lifecycle(common.items(spark, base)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan


def scanned_columns(df) -> int:
    """How many columns the only scan of a plan reads."""
    scans = [line for line in df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
        if "Scan parquet" in line and "Output" in line]
    assert len(scans) == 1
    return int(re.search(r"Output \[(\d+)\]", scans[0])[1])


@pytest.mark.parametrize("job,columns", [
    (index.portfolio_totals, 7), (index.portfolio_means, 5), (index.distinct_ids, 4), (index.distinct_ids_approx, 4),
    (index.overdrawn_documents, 7), (index.latest_documents, 5), (index.first_documents, 4),
    (index.payment_totals, 6), (index.normalize_window_units, 5), (index.product_totals, 8)])
def test_reports_scan_only_the_columns_they_need(spark, data_root, job, columns):
    # The key, what orders the writes (time and id), and what the report shows.
    assert scanned_columns(job(spark, os.path.join(data_root, "sf0.001"))) == columns


def test_history_lookup_filter_reaches_the_scan(spark, data_root):
    from ledgerfold.plans import ingest
    base = os.path.join(data_root, "sf0.001")
    first = spark.read.parquet(f"{base}/history_items.parquet").agg(F.min("id_recebivel")).collect()[0][0]
    plan = plan_text(ingest.get_history(spark, base, first))
    assert "EqualTo(id_recebivel," in plan
