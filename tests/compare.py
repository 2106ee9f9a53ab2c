"""Comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

SOURCE_TABLES = ("upload_files", "funnel_cells", "pipeline_rows", "client_history", "sapi_backlog", "llc_backlog")


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "float", round(v, 6)) for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, abs_: float = 1e-6):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (x, y)
            else:
                assert u == v, (x, y)


def counting_rows(df):
    """The same rows, and a counter of how many of them were computed so far: rows that
    several steps compute anew count each time."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(counted), df.schema), computed


def shuffled_rows(df):
    """How many rows the shuffles of a query move, from the metrics of its last plan."""
    df.collect()

    def below(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(below(children.apply(k)) for k in range(children.size()))

    return below(df._jdf.queryExecution().executedPlan())
