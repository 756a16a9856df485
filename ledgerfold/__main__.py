"""Command line: run the batch jobs over a folder of stored tables.

    python -m ledgerfold backfill  --tables DIR            fold history and messages into documents
    python -m ledgerfold reconcile --tables DIR            check the index against history; exit 1 on any ERROR
    python -m ledgerfold compact   --tables DIR            rewrite history with one current item per key
    python -m ledgerfold report    --tables DIR            one-row portfolio report
    python -m ledgerfold repair    --tables DIR            documents that bring the index in line with its events
    python -m ledgerfold daily     --tables DIR --store DIR --day 2026-03-02
                                                           take in one day; exit 1 if it does not pass its checks
    python -m ledgerfold stream    --tables DIR --store DIR --brokers HOST:PORT
                                                           keep history and documents up to date from the topics

Outputs go under ``--store`` if the job has one, else under the folder named by ``spark.checkpoint.dir``; the paths
written are printed as JSON. The first daily run starts its store from the stored history and index.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerfold.session import build_session


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    from ledgerfold.plans.daily import DailyStore, DayFailed
    from ledgerfold.sources import tables
    store = DailyStore(spark, args.store)
    if not store.exists():
        store = DailyStore.create(spark, args.store, tables.history(spark, args.tables),
                                  tables.index_writes(spark, args.tables))
    try:
        store.run(args.day, tables.messages(spark, args.tables))
    except DayFailed as err:
        print(str(err), file=sys.stderr)
        return 1
    finally:
        print(json.dumps([r.asDict() for r in store.report().filter(F.col("day") == args.day).collect()], default=str))
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerfold")
    parser.add_argument("job", choices=["backfill", "reconcile", "compact", "report", "repair", "daily", "stream"])
    parser.add_argument("--tables", required=True, help="folder holding topic_messages.parquet and the others")
    parser.add_argument("--store", help="folder that keeps the job's history and documents between runs")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="UTC date of arrival")
    parser.add_argument("--brokers", help="Kafka brokers of the event topics")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    for name in {"daily": ["store", "day"], "stream": ["store", "brokers"]}.get(args.job, []):
        if getattr(args, name) is None:
            parser.error(f"{args.job} needs --{name}")
    spark = build_session(args.master)
    if args.job == "backfill":
        from ledgerfold.plans.lifecycle import backfill
        print(json.dumps(backfill(spark, args.tables)))
        return 0
    if args.job == "reconcile":
        from ledgerfold.plans.index import ReconciliationFailed, run_reconciliation
        try:
            print(json.dumps(run_reconciliation(spark, args.tables, fail_on_error=True)))
        except ReconciliationFailed as err:
            print(str(err), file=sys.stderr)
            return 1
        return 0
    if args.job == "compact":
        from ledgerfold.plans.ingest import compact_history
        print(json.dumps({"rows": compact_history(spark, args.tables).count()}))
        return 0
    if args.job == "repair":
        from ledgerfold.plans.repair import repair
        print(json.dumps(repair(spark, args.tables)))
        return 0
    if args.job == "daily":
        return _daily(spark, args)
    if args.job == "stream":
        from ledgerfold.sources import tables, topics
        from ledgerfold.streaming.lifecycle import LifecycleStream, StreamRules
        job = LifecycleStream(spark, args.store, tables.history(spark, args.tables), StreamRules())
        job.start(topics.kafka_messages(spark, args.brokers), f"{args.store}/_checkpoint").awaitTermination()
        return 0
    from ledgerfold.plans.index import portfolio_report
    print(json.dumps(portfolio_report(spark, args.tables).collect()[0].asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
