"""Multiset comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb

TABLES = ["station_records", "bronze_lines", "page_probes", "registry_pages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> collections.Counter:
    return collections.Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, drop: tuple[str, ...] = ()):
    cols = [c for c in spark_df.columns if c not in drop]
    got = rows_of(spark_df.select(*cols).collect(), digits)
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns if c not in drop]
    assert want_cols == cols, (want_cols, cols)
    want = rows_of(rel.select(*[f'"{c}"' for c in cols]).fetchall() if drop else rel.fetchall(), digits)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, f"missing={missing}\nextra={extra}"


def shuffled_rows(df):
    """Rows written to the shuffles of the plan that has run."""
    waiting, rows = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        inner = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
        children = node.children()
        waiting += [getattr(node, inner)()] if inner else [children.apply(i) for i in range(children.size())]
        if node.metrics().contains("shuffleRecordsWritten"):
            rows += node.metrics().apply("shuffleRecordsWritten").value()
    return rows
