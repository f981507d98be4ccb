"""Compare a Spark result with a DuckDB statement over the same raw files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from supportlake.sources.schemas import SCHEMAS


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, dt.date)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.10g}")
    if isinstance(v, (dt.date, pd.Timestamp)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, root: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result, as readable lines."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns: spark {list(got.columns)} vs sql {list(want.columns)}")
        common = [c for c in got.columns if c in set(want.columns)]
    else:
        common = list(got.columns)
    a, b = rows(got, common), rows(want, common)
    if len(a) != len(b):
        problems.append(f"row count: spark {len(a)} vs sql {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    for r in only_a:
        problems.append(f"only spark: {dict(zip(common, r))}")
    for r in only_b:
        problems.append(f"only sql:   {dict(zip(common, r))}")
    return problems
