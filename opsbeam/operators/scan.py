"""Ordered per-key scans for true recurrences.

Some operators carry state from one event to the next (a moving baseline, a
template list, open incidents, the last firing of a rule). Catalyst cannot
express them, so they run as a Python step function over each key's rows in
order. The rows are hash-partitioned by key and sorted within partitions, so
the sort can spill and a task holds one Arrow batch plus the state of the key
being scanned, never a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from opsbeam.session import ship_package

# step(key, state, rows) -> (state, list of output frames or dicts); state is None
# at the first rows of a key. finish(key, state) -> output frame/dicts or None.
StepFn = Callable[[tuple, Any, pd.DataFrame], tuple[Any, Any]]
FinishFn = Callable[[tuple, Any], Any]


def _key_runs(pdf: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, int, int]]:
    n = len(pdf)
    if n == 0:
        return
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for c in keys:
        col = pdf[c].to_numpy(dtype=object)
        a, b = col[1:], col[:-1]
        na_a = pd.isna(a)
        na_b = pd.isna(b)
        same = np.where(na_a | na_b, na_a & na_b, a == b)
        change[1:] |= ~same.astype(bool)
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    key_frame = pdf[keys]
    for s, e in zip(starts, ends):
        yield tuple(key_frame.iloc[s].tolist()), int(s), int(e)


def _same_key(a: tuple | None, b: tuple) -> bool:
    if a is None or len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if pd.isna(x) and pd.isna(y):
            continue
        if pd.isna(x) or pd.isna(y) or x != y:
            return False
    return True


def _as_frame(out: Any, columns: list[str]) -> pd.DataFrame | None:
    if out is None:
        return None
    if isinstance(out, pd.DataFrame):
        return out if len(out) else None
    if isinstance(out, list):
        if not out:
            return None
        return pd.DataFrame(out, columns=columns)
    raise TypeError(f"unsupported step output {type(out)}")


def ordered_scan(df: DataFrame, keys: list[str], order: list, schema: T.StructType | str,
                 step: StepFn, finish: FinishFn | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Run ``step`` over each key's rows in ``order``.

    ``df`` should already hold only the columns the step needs: Catalyst cannot
    prune through the Python boundary.
    """
    if isinstance(schema, str):
        from pyspark.sql.types import _parse_datatype_string
        schema = _parse_datatype_string(schema)
    columns = [f.name for f in schema.fields]
    ship_package(df.sparkSession)
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: tuple | None = None
        state: Any = None
        for pdf in batches:
            outs = []
            for key, s, e in _key_runs(pdf, keys):
                if not _same_key(current, key):
                    if current is not None and finish is not None:
                        f = _as_frame(finish(current, state), columns)
                        if f is not None:
                            outs.append(f)
                    current, state = key, None
                state, out = step(key, state, pdf.iloc[s:e].reset_index(drop=True))
                f = _as_frame(out, columns)
                if f is not None:
                    outs.append(f)
            if outs:
                yield pd.concat(outs, ignore_index=True)[columns]
        if current is not None and finish is not None:
            f = _as_frame(finish(current, state), columns)
            if f is not None:
                yield f[columns]

    return ordered.mapInPandas(run, schema)


def to_micros(series: pd.Series) -> np.ndarray:
    """Timestamps of an Arrow batch as int64 microseconds since the epoch."""
    s = series
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s.to_numpy(dtype="datetime64[us]").astype(np.int64)


def _timestamps_as_micros(df: DataFrame) -> tuple[DataFrame, list[str]]:
    from pyspark.sql import functions as F
    ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    for c in ts_cols:
        df = df.withColumn(c, F.unix_micros(F.col(c)))
    return df, ts_cols


def _micros_as_timestamps(df: DataFrame, ts_cols: list[str]) -> DataFrame:
    from pyspark.sql import functions as F
    for c in ts_cols:
        df = df.withColumn(c, F.timestamp_micros(F.col(c)))
    return df


def cooldown_step(time_col: str, cooldown_col: str):
    """Step keeping rows at least their cooldown (microseconds) after the key's last kept row."""
    def step(key, state, rows: pd.DataFrame):
        last = state
        t = rows[time_col].to_numpy(dtype=np.int64)
        cds = rows[cooldown_col].to_numpy(dtype=np.int64)
        keep = np.zeros(len(rows), dtype=bool)
        for i in range(len(rows)):
            if last is None or t[i] - last >= cds[i]:
                keep[i] = True
                last = int(t[i])
        return last, rows[keep]
    return step


def cooldown_filter(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                    cooldown_s, num_partitions: int | None = None) -> DataFrame:
    """Keep the rows that fire under a per-key cooldown.

    Rows of a key are taken in ``order``. A row fires when its key has not
    fired yet or when its time is at least the cooldown after the key's last
    firing; only firings restart the clock. ``cooldown_s`` is a number of
    seconds or the name of a column holding it. All columns pass through.
    """
    from pyspark.sql import functions as F
    cd_col = "__cooldown_us"
    cd = F.col(cooldown_s) if isinstance(cooldown_s, str) else F.lit(cooldown_s)
    work = df.withColumn(cd_col, (cd.cast("double") * 1_000_000).cast("long"))
    work, ts_cols = _timestamps_as_micros(work)
    schema = work.schema

    fired = ordered_scan(work, keys, order, schema, cooldown_step(time_col, cd_col), num_partitions=num_partitions)
    return _micros_as_timestamps(fired, ts_cols).drop(cd_col)
