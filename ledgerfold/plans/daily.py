"""The daily run: take in one day's messages, bring history and documents up to date, and check before publishing.

A store is a folder that grows by one set of tables per run: the day's events, rejects and history items, the
documents of the receivables it touched, and their validation. Nothing is rewritten. A ledger, one row per run, says
which runs are published; history and documents are read from the published run of each day. So a day that fails its
checks leaves the version before it current, and repeating a day adds a run that gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.times import stamp_text, utc_date
from ledgerfold.operators import documents as D
from ledgerfold.operators import fold as L
from ledgerfold.operators import history as H
from ledgerfold.operators import reconcile as R
from ledgerfold.plans import common
from ledgerfold.schemas import DOCUMENT_FIELDS, DOCUMENT_FIELDS_STAMPED
from ledgerfold.session import run_dir
from ledgerfold.sources import tables

# The largest share of a day's touched documents that may fail their checks.
MOST_FAILED = 0.01

REPORT = ("day date, messages bigint, rejects bigint, touched bigint, created bigint, documents bigint, available double, "
          "failed bigint, passed boolean")
_LEDGER = f"{REPORT}, run string, published boolean, finished_at timestamp"


class DayFailed(Exception):
    """Raised when a day does not pass its checks; the version before it stays current."""


class DailyStore:
    """History and documents under ``folder``, advanced one day at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, folder: str, history: DataFrame, index_writes: DataFrame) -> DailyStore:
        """A new store that starts from the given history items and document writes."""
        store = cls(spark, folder)
        H.upsert_history(H.scan_history(history), None).write.parquet(f"{store.folder}/runs/start/history")
        current = D.current_replace(index_writes, DOCUMENT_FIELDS_STAMPED[1:]).select(DOCUMENT_FIELDS_STAMPED)
        current.write.parquet(f"{store.folder}/runs/start/documents")
        store._record([None] * 9 + ["start", True])
        return store

    def exists(self) -> bool:
        return common.path_exists(self.spark, f"{self.folder}/ledger")

    def _record(self, row: list) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(*row, now)], _LEDGER).write.mode("append").parquet(f"{self.folder}/ledger")

    def ledger(self) -> DataFrame:
        """All runs, published or not."""
        return self.spark.read.schema(_LEDGER).parquet(f"{self.folder}/ledger")

    def report(self) -> DataFrame:
        """The last run of each day."""
        last = H.latest(self.ledger().filter("day is not null"), ["day"], ["finished_at"])
        return last.select(*[c.split()[0] for c in REPORT.split(", ")])

    def _published(self, upto: dt.date | None) -> list[str]:
        """The runs that make up the version of a day, oldest day first."""
        newest = {r["day"]: r["run"] for r in self.ledger().filter("published").orderBy("finished_at").collect()}
        days = sorted(d for d in newest if d is not None and (upto is None or d <= upto))
        return [newest[None], *(newest[d] for d in days)]

    def _items(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/runs/{run}/history" for run in runs])

    def _documents(self, runs: list[str], columns: list[str]) -> DataFrame:
        """The newest document of each receivable over ``runs``, oldest first."""
        versions = None
        for version, run in enumerate(runs):
            part = self.spark.read.parquet(f"{self.folder}/runs/{run}/documents").select(
                "id_recebivel", *columns, F.lit(version).alias("version"))
            versions = part if versions is None else versions.union(part)
        return H.latest(versions, ["id_recebivel"], ["version"]).drop("version")

    def history(self, upto: dt.date | None = None) -> DataFrame:
        """The current history items, by default of the newest published day."""
        return H.upsert_items(self._items(self._published(upto)))

    def documents(self, upto: dt.date | None = None) -> DataFrame:
        """The current documents, by default of the newest published day."""
        return self._documents(self._published(upto), DOCUMENT_FIELDS_STAMPED[1:])

    def run(self, day: dt.date, messages: DataFrame, publish_failed: bool = False) -> None:
        """Take in the messages that arrived on ``day`` (UTC) and publish the new version if it passes its checks.

        Writes rejected messages to their own table and history before folding. Exactly the documents of the
        receivables that the day's events touch are folded again, from all history up to the day, and checked
        against it. Raises ``DayFailed`` if more than one percent fail, unless ``publish_failed``. If a past day is
        run again with other messages, the days after it must be run again, too.
        """
        spark, run = self.spark, f"{day}-{uuid.uuid4().hex[:12]}"
        out = f"{self.folder}/runs/{run}"
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        arrived = messages.filter((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < start + dt.timedelta(days=1)))
        events_path, rejects_path = common.write_parsed(spark, arrived, f"{out}/messages")
        events, rejects = common.read_events(spark, events_path), common.read_rejects(spark, rejects_path).count()
        H.upsert_items(H.message_events(events)).write.parquet(f"{out}/history")

        earlier = self._published(day - dt.timedelta(days=1))
        touched = self._items([run]).select("id_recebivel").distinct()
        H.upsert_items(self._items([*earlier, run]).join(touched, "id_recebivel", "left_semi")).write.parquet(
            f"{out}/touched_items")
        items = spark.read.parquet(f"{out}/touched_items")
        stamp = stamp_text(F.current_timestamp(), spark).alias("ultima_atualizacao")
        L.fold_lifecycle(items).select(*DOCUMENT_FIELDS, stamp).write.parquet(f"{out}/documents")
        R.reconcile(spark.read.parquet(f"{out}/documents"), R.item_profile(items)).write.parquet(f"{out}/validation")

        known = self._documents(earlier, []).withColumn("known", F.lit(True))
        checked = spark.read.parquet(f"{out}/validation").join(known, "id_recebivel", "left").agg(
            F.count("*"), F.count_if(F.col("known").isNull()), F.count_if(F.col("status") == "ERROR")).first()
        total = self._documents([*earlier, run], ["valor_disponivel"]).agg(
            F.count("*"), F.coalesce(F.sum("valor_disponivel"), F.lit(0.0))).first()
        passed = checked[2] <= MOST_FAILED * checked[0]
        self._record([day, events.count() + rejects, rejects, *checked[:2], *total, checked[2], passed, run,
                      passed or publish_failed])
        if not passed and not publish_failed:
            raise DayFailed(f"{day}: {checked[2]} of {checked[0]} documents disagree with history; see {out}/validation")


def daily_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every day of the stored messages in turn from the stored history and index, and report on each.

    Days that fail are published as well, marked as not passed, since later days build on their events.
    """
    messages = tables.messages(spark, base_dir)
    store = DailyStore.create(spark, run_dir(spark, "daily_update"), tables.history(spark, base_dir),
                              tables.index_writes(spark, base_dir))
    days = tables.read_table(spark, base_dir, tables.MESSAGES).select(utc_date(F.col("arrival_ts")).alias("day")).distinct()
    for row in days.orderBy("day").collect():
        store.run(row["day"], messages, publish_failed=True)
    return store.report()
