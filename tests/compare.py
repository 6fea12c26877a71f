"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["charge_sessions", "zone_readings", "grid_zones", "charger_sites", "zone_links", "time_steps", "tariff_policies"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (2, str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    out.sort(key=lambda r: tuple(_key(v) for v in r))
    return out


def same_value(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    left = spark_df.toPandas()
    right = duckdb_frame(folder, sql)
    columns = list(left.columns)
    missing = [c for c in columns if c not in right.columns]
    assert not missing, f"oracle lacks columns {missing}"
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    lr, rr = rows(left, columns), rows(right, columns)
    for i, (a, b) in enumerate(zip(lr, rr)):
        for c, x, y in zip(columns, a, b):
            assert same_value(x, y, rel, abs_tol), f"row {i} column {c}: spark {x!r} vs oracle {y!r}\n{a}\n{b}"
