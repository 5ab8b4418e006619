"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(value))
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        return ("num", float(f"{float(value):.9g}")) if isinstance(value, decimal.Decimal) else ("num", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_canon(v) for v in value))
    if hasattr(value, "tolist"):
        return _canon(value.tolist())
    return ("str", str(value))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_canon(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(_canon(v) for v in row) for row in cursor.fetchall()]


def _sort_key(row):
    return tuple(("num", float(f"{v[1]:.6g}")) if v[0] == "num" and isinstance(v[1], float) else v for v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == "num" and y[0] == "num" and math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
            continue
        return False
    return True


def assert_same_rows(df: DataFrame, con, sql: str, label: str = "") -> None:
    """The two results hold the same multiset of rows, floats to 1e-9."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"{label}: columns differ\n spark={s_cols}\n duck ={d_cols}"
    s_sorted = sorted(s_rows, key=lambda r: repr(_sort_key(r)))
    d_sorted = sorted(d_rows, key=lambda r: repr(_sort_key(r)))
    if len(s_sorted) != len(d_sorted) or not all(_close(a, b) for a, b in zip(s_sorted, d_sorted)):
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(
            f"{label}: {len(s_rows)} spark rows vs {len(d_rows)} duck rows\n"
            f" only spark: {only_s}\n only duck: {only_d}"
        )
