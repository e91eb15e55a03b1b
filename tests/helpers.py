"""Shared test helpers: comparing a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["health_interviews", "risk_factor_responses", "study_participants", "sensor_readings"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) == 0:
        v = v.item()
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt
        return pd.Timestamp(v.astimezone(_dt.timezone.utc).replace(tzinfo=None))
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v)
    if hasattr(v, "year") and hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=sdf.columns)


def _exact(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) == 0:
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(sdf, sql: str, folder: str) -> None:
    """The Spark result and the DuckDB statement give the same multiset of rows.

    Rows are paired after sorting on values rounded to six places; numbers are
    then compared to a relative tolerance of 1e-9, so two correct summation
    orders of the same values agree even when a mean sits on a rounding edge.
    """
    got = spark_rows(sdf)
    want = duckdb_rows(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)

    def paired(df):
        exact = [tuple(_exact(v) for v in rec) for rec in df[cols].itertuples(index=False)]
        keyed = [(tuple(_norm(v) for v in row), row) for row in exact]
        keyed.sort(key=lambda kr: tuple((x is None, str(type(x)), x if x is not None else 0) for x in kr[0]))
        return keyed

    g, w = paired(got), paired(want)
    assert len(g) == len(w), (len(g), len(w))
    for (gk, gr), (wk, wr) in zip(g, w):
        same = all(
            _close(a, b) if isinstance(a, (int, float)) or isinstance(b, (int, float)) else ka == kb
            for a, b, ka, kb in zip(gr, wr, gk, wk)
        )
        assert same, (gk, wk)
