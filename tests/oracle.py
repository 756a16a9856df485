"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from typing import Any

import duckdb

TABLES = ["topic_messages", "history_items", "index_docs", "topic_routes"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v: Any) -> Any:
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same(a: Any, b: Any, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(d: dict) -> str:
    return repr(sorted((k, repr(v)) for k, v in d.items()))


def compare(spark_df, sql: str, base_dir: str, key: list[str], ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the Spark result and the SQL result, matched on ``key``; empty when they agree.

    Rows sharing a key (when the input itself repeats rows) are compared as multisets.
    """
    cols, rows = duckdb_rows(sql, base_dir)
    expected: dict = {}
    for r in rows:
        d = dict(zip(cols, (_norm(x) for x in r)))
        expected.setdefault(tuple(d[k] for k in key), []).append(d)
    got: dict = {}
    for r in spark_df.collect():
        d = {k: _norm(v) for k, v in r.asDict(recursive=False).items()}
        got.setdefault(tuple(d[k] for k in key), []).append(d)
    problems = []
    missing = expected.keys() - got.keys()
    extra = got.keys() - expected.keys()
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} extra keys, e.g. {sorted(extra, key=str)[:3]}")
    for k in expected.keys() & got.keys():
        es, gs = expected[k], got[k]
        if len(es) != len(gs):
            problems.append(f"{k}: {len(es)} expected rows, {len(gs)} got")
            continue
        for e, g in zip(sorted(es, key=_sort_key), sorted(gs, key=_sort_key)):
            for c in e:
                if c in ignore or c not in g:
                    continue
                if not same(e[c], g[c]):
                    problems.append(f"{k} {c}: expected {e[c]!r}, got {g[c]!r}")
                    if len(problems) > 20:
                        return problems
    return problems
