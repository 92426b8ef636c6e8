"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str([_norm_value(x) for x in list(v)])
    if isinstance(v, dict):
        return str(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def normalize_rows(rows):
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*columns)
    return normalize_rows(rel.fetchall())


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _raw_rows(rows):
    """Rows with floats kept exact, sorted by their rounded form."""
    keyed = [(tuple(_norm_value(v) for v in r), tuple(_exact(v) for v in r)) for r in rows]
    keyed.sort(key=lambda kv: tuple((x is None, str(x)) for x in kv[0]))
    return [kv[1] for kv in keyed]


def _exact(v):
    if isinstance(v, float) and not math.isnan(v):
        return v
    return _norm_value(v)


def assert_same(df, con, sql):
    got = _raw_rows([tuple(r) for r in df.collect()])
    rel = con.sql(sql).select(*df.columns)
    want = _raw_rows(rel.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
