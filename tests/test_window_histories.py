"""Histories as of window ends, for a receivable with many windows and items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerfold.plans import windows

START = dt.datetime(2024, 1, 1)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_each_window_holds_the_items_current_at_its_end(spark):
    groups = spark.createDataFrame([(r, at(15 * k), at(15 * k + 15)) for r, n in (("hot", 200), ("new", 1)) for k in range(n)],
                                   "id_recebivel string, window_start timestamp, window_end timestamp")
    # Item k arrives in window k and is replaced two windows later; "old" was stored before, "gone" replaced in the store.
    rows = [("hot", f"{k:03}", at(15 * k), at(15 * k + 30), True) for k in range(200)]
    rows += [("hot", "old", None, None, False), ("hot", "gone", None, None, True)]
    versions = spark.createDataFrame(rows, "id_recebivel string, child_id string, valid_from timestamp, "
                                           "valid_to timestamp, superseded boolean")
    found = windows.with_history(groups, versions, F.struct("child_id"), lambda item: item["child_id"]).collect()
    expected = {("hot", at(15 * k)): [f"{i:03}" for i in range(max(k - 1, 0), k + 1)] + ["old"] for k in range(200)}
    assert {(r.id_recebivel, r.window_start): r.history for r in found} == expected | {("new", at(0)): []}
    assert len(found) == 201
