"""Per-entity feature vectors from long-form metric points, and feature attribution.

Metrics arrive one per row. A vector carries each feature's latest value
forward in (ts, seq) order, so every point of the entity (of any metric)
yields a vector once all features have been seen. Attribution ranks the
features of a vector by their distance from the entity's recent window mean.
Alignment is a running window aggregate, split into time chunks so a busy
entity is not one task. Attribution takes the windows of a block of vectors at
once with NumPy, as a SQL window would add up every window from scratch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.operators import chunked
from opsbeam.session import ship_package

# The multivariate detector's features, in vector order.
DEFAULT_FEATURES = ("cpu_pct", "mem_pct", "latency_ms")
MIN_SD = 1e-9


def align_features(points: DataFrame, features=DEFAULT_FEATURES) -> DataFrame:
    """(seq, entity, ts, features) for every point at or after the entity has seen all features."""
    features = list(features)
    if not features:
        raise ValueError("at least one feature is needed")
    values = {f"f{i}": F.when(F.col("metric") == f, F.col("value")) for i, f in enumerate(features)}
    staged = chunked.with_chunk(points.select("seq", "entity", "ts", "metric", "value"), F.unix_micros("ts"))
    latest = chunked.running_last(staged, ["entity"], ["ts", "seq"], values)
    complete = None
    for i in range(len(features)):
        c = F.col(f"f{i}").isNotNull()
        complete = c if complete is None else complete & c
    return latest.filter(complete).select(
        "seq", "entity", "ts", F.array(*[F.col(f"f{i}") for i in range(len(features))]).alias("features"))


def window_stats(x: np.ndarray, start: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, population σ and whether all values are equal, of the last ``window`` rows up to each from ``start`` on."""
    parts = []
    for i in range(start, min(window - 1, len(x))):
        w = x[: i + 1]
        parts.append((w.mean(axis=0)[None], w.std(axis=0)[None], (w.min(axis=0) == w.max(axis=0))[None]))
    # a thousand windows at a time, to bound memory
    for i in range(max(start, window - 1), len(x), 1000):
        w = np.lib.stride_tricks.sliding_window_view(x[i - window + 1: i + 1000], window, axis=0)
        parts.append((w.mean(axis=-1), w.std(axis=-1), w.min(axis=-1) == w.max(axis=-1)))
    return tuple(np.concatenate(p) for p in zip(*parts))


def feature_attribution(vectors: DataFrame, features=DEFAULT_FEATURES, window: int = 200, k: int = 3,
                        block: int = 10_000) -> DataFrame:
    """Top ``k`` features by |x - window mean| / window population σ (0 replaced by 1e-9).

    The window is the entity's last ``window`` vectors ending with this one;
    ties keep feature order. An entity's vectors are split into blocks of
    ``block``, each with the ``window - 1`` vectors before it, so a busy
    entity is many tasks.
    """
    features = list(features)
    block = max(block, window)
    staged = chunked.with_chunk(vectors.select("seq", "entity", "ts", "features"), F.unix_micros("ts"))
    numbered = chunked.row_numbers(staged, ["entity"], ["ts", "seq"], "n").withColumn("n", F.col("n") - 1)
    own = F.floor(F.col("n") / block)
    tail = F.col("n") % block > block - window
    placed = numbered.withColumn("own", own).withColumn(
        "block", F.explode(F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))))
    dims = range(len(features))
    rows = placed.select("seq", "entity", F.unix_micros("ts").alias("ts_us"), "n", "own", "block",
                         *[F.col("features")[i].alias(f"x{i}") for i in dims])
    names = [f"{kind}{i}" for kind in "xmsc" for i in dims]

    def measure(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n")
        start = int((pdf["own"] < pdf["block"]).sum())
        own = pdf.iloc[start:]
        if own.empty:
            return pd.DataFrame(columns=["seq", "entity", "ts_us", "n", *names])
        x = pdf[[f"x{i}" for i in dims]].to_numpy(dtype=np.float64)
        values = [v[:, i] for v in (x[start:], *window_stats(x, start, window)) for i in dims]
        return own[["seq", "entity", "ts_us", "n"]].assign(**dict(zip(names, values)))

    ship_package(vectors.sparkSession)
    types = ", ".join(f"{c} {'boolean' if c[0] == 'c' else 'double'}" for c in names)
    stats = rows.groupBy("entity", "block").applyInPandas(measure, f"seq long, entity string, ts_us long, n long, {types}")
    devs = []
    for i, name in enumerate(features):
        sd = F.when(F.col(f"s{i}") == 0, F.lit(MIN_SD)).otherwise(F.col(f"s{i}"))
        # a mean of equal values can differ from them in the last bit, which a tiny σ would magnify
        dev = F.when(F.col(f"c{i}"), F.lit(0.0)).otherwise(F.abs(F.col(f"x{i}") - F.col(f"m{i}")) / sd)
        devs.append(F.struct((-dev).alias("neg"), F.lit(i).alias("idx"), F.lit(name).alias("feature"),
                             dev.alias("deviation")))
    ranked = F.slice(F.array_sort(F.array(*devs)), 1, k)
    top = F.transform(ranked, lambda s: F.struct(s["feature"].alias("feature"), s["deviation"].alias("deviation")))
    return stats.select("seq", "entity", F.timestamp_micros("ts_us").alias("ts"),
                        F.least(F.col("n") + 1, F.lit(window)).cast("long").alias("window_size"), top.alias("top_features"))


# DuckDB statement for feature alignment over the raw metric_points view.
ALIGN_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, entity, metric, value, coalesce(ts, received_at) AS ts
           FROM metric_points WHERE entity IS NOT NULL AND regexp_matches(entity, '[^\\s]') AND metric IS NOT NULL
           AND regexp_matches(metric, '[^\\s]') AND value IS NOT NULL AND isfinite(value)),
l AS (SELECT seq, entity, ts,
        last(CASE WHEN metric = 'cpu_pct' THEN value END IGNORE NULLS) OVER w AS a,
        last(CASE WHEN metric = 'mem_pct' THEN value END IGNORE NULLS) OVER w AS b,
        last(CASE WHEN metric = 'latency_ms' THEN value END IGNORE NULLS) OVER w AS c
      FROM p WINDOW w AS (PARTITION BY entity ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, entity, ts, [a, b, c] AS features FROM l WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
"""
