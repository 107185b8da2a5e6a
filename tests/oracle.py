"""Compare a query's rows with the rows its reference SQL gives on DuckDB."""

import glob
import json
import math
import os

import duckdb
import pandas as pd

from feedline.plans.sql import reference_sql

__all__ = ["assert_same", "duck", "reference_sql", "rows_of"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, json_col=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if json_col:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            v = pd.Timestamp(v)
            v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
            return v.isoformat()
        except Exception:
            return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns, json_cols=()):
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict)) and pd.isna(x)) else x, c in json_cols)
                         for x, c in zip(rec, columns)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, folder: str, json_cols=()):
    got = spark_df.toPandas()
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for c in got.columns:
        # toPandas renders timestamps as wall-clock time of the session zone; compare instants in UTC.
        if pd.api.types.is_datetime64_any_dtype(got[c]) and got[c].dt.tz is None and zone not in ("UTC", "Z"):
            got[c] = got[c].dt.tz_localize(zone).dt.tz_convert("UTC").dt.tz_localize(None)
    want = duck(sql, folder)
    columns = list(got.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in want.columns], (columns, list(want.columns))
    want.columns = columns
    g, w = rows_of(got, columns, json_cols), rows_of(want, columns, json_cols)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:5]
