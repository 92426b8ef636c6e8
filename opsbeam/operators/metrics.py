"""Metric anomaly detection with a slowly adapting moving baseline.

Each series (entity, metric) is scored point by point in (ts, seq) order. The
first ``warmup`` points set the mean and sample variance; every later point is
scored against the baseline before it updates it, with a smaller weight when
it was flagged. The weight depends on the previous verdict, so this is a true
recurrence: it runs as an ordered scan with four numbers of state per series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.functions.text import fixed_decimals
from opsbeam.operators.scan import ordered_scan

ANOMALY_SCHEMA = ("seq long, entity string, metric string, ts_us long, value double, baseline_mean double, "
                  "baseline_std double, z_score double, severity string")
RESET = "reset"  # control value that restarts a series' warm-up
BASELINE_SCHEMA = "entity string, metric string, points long, baseline_mean double, baseline_std double"


class SeriesState:
    """Baseline of one series: points seen, warm-up values, mean and variance."""

    __slots__ = ("n", "warm", "mean", "var")

    def __init__(self):
        self.n = 0
        self.warm: list[float] = []
        self.mean = 0.0
        self.var = 0.0


def _check(alpha, warn, crit):
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    if not 0 < warn < crit:
        raise ValueError("thresholds must satisfy 0 < warn < crit")


def _ewma_step(alpha, warmup, warn, crit, min_std, damping, emit_points: bool):
    def step(key, state, rows: pd.DataFrame):
        st = state if state is not None else SeriesState()
        values = rows["value"].tolist()
        resets = rows["control"].tolist() if "control" in rows.columns else None
        out = []
        for i, x in enumerate(values):
            if resets is not None and resets[i] == RESET:
                st = SeriesState()
                continue
            if st.n < warmup:
                st.warm.append(x)
                st.n += 1
                if st.n == warmup:
                    arr = np.asarray(st.warm, dtype=np.float64)
                    st.mean = float(arr.mean())
                    st.var = float(arr.var(ddof=1)) if warmup > 1 else 0.0
                continue
            d = x - st.mean
            std = max(math.sqrt(st.var), min_std)
            z = d / std
            az = abs(z)
            severity = "critical" if az >= crit else ("warning" if az >= warn else None)
            if severity is not None and emit_points:
                out.append(i)
                out.append((st.mean, std, z, severity))
            a = alpha * damping if severity is not None else alpha
            st.mean = st.mean + a * d
            st.var = (1 - a) * (st.var + a * d * d)
            st.n += 1
        if not emit_points or not out:
            return st, None
        idx = out[0::2]
        stats = out[1::2]
        sel = rows.iloc[idx]
        frame = pd.DataFrame({
            "seq": sel["seq"].to_numpy(), "entity": key[0], "metric": key[1], "ts_us": sel["ts_us"].to_numpy(),
            "value": sel["value"].to_numpy(), "baseline_mean": [s[0] for s in stats],
            "baseline_std": [s[1] for s in stats], "z_score": [s[2] for s in stats],
            "severity": [s[3] for s in stats]})
        return st, frame
    return step


def _baseline_finish(warmup, min_std):
    def finish(key, st: SeriesState):
        if st is None or st.n < 2:
            return None
        if st.n <= warmup:
            arr = np.asarray(st.warm, dtype=np.float64)
            mean, std = float(arr.mean()), max(float(arr.std(ddof=1)), min_std)
        else:
            mean, std = st.mean, max(math.sqrt(st.var), min_std)
        return [(key[0], key[1], st.n, mean, std)]
    return finish


def anomaly_step(alpha: float = 0.1, warmup: int = 20, warn: float = 3.0, crit: float = 5.0, min_std: float = 1e-6,
                 damping: float = 0.1):
    """The step of ``ewma_anomalies`` for scans of their own."""
    _check(alpha, warn, crit)
    return _ewma_step(alpha, warmup, warn, crit, min_std, damping, True)


def series_input(points: DataFrame) -> DataFrame:
    return points.select("seq", "entity", "metric", "value", F.unix_micros(F.col("ts")).alias("ts_us"))


def ewma_anomalies(points: DataFrame, alpha: float = 0.1, warmup: int = 20, warn: float = 3.0,
                   crit: float = 5.0, min_std: float = 1e-6, damping: float = 0.1) -> DataFrame:
    """Warning and critical points of every series, with the baseline used to score them."""
    _check(alpha, warn, crit)
    scored = ordered_scan(series_input(points), ["entity", "metric"], ["ts_us", "seq"], ANOMALY_SCHEMA,
                          _ewma_step(alpha, warmup, warn, crit, min_std, damping, True))
    return scored.select("seq", "entity", "metric", F.timestamp_micros("ts_us").alias("ts"), "value",
                         "baseline_mean", "baseline_std", "z_score", "severity")


def series_baselines(points: DataFrame, alpha: float = 0.1, warmup: int = 20, warn: float = 3.0,
                     crit: float = 5.0, min_std: float = 1e-6, damping: float = 0.1) -> DataFrame:
    """Each series' baseline mean and floored standard deviation after all its points."""
    _check(alpha, warn, crit)
    return ordered_scan(series_input(points), ["entity", "metric"], ["ts_us", "seq"], BASELINE_SCHEMA,
                        _ewma_step(alpha, warmup, warn, crit, min_std, damping, False),
                        finish=_baseline_finish(warmup, min_std))


def metric_signals(anomalies: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Anomalies in the common signal schema; the text is what remediation rules search.

    ``carry`` names further columns to pass through.
    """
    description = F.concat(
        F.col("metric"), F.lit(" = "), fixed_decimals(F.col("value"), 2),
        F.lit(" (z="), fixed_decimals(F.col("z_score"), 2),
        F.lit(", baseline "), fixed_decimals(F.col("baseline_mean"), 2),
        F.lit("±"), fixed_decimals(F.col("baseline_std"), 2), F.lit(")"))
    return anomalies.select(
        F.lit("metric").alias("kind"), "seq", "entity", description.alias("description"), "severity",
        F.abs(F.col("z_score")).alias("score"), "ts",
        F.concat(F.col("entity"), F.lit(":"), F.col("metric")).alias("source_id"), *carry)


# DuckDB statement for the detector: a recursive walk down each series from its
# warm-up seed, one point per step, over the valid points of the raw table.
_VALID_POINTS = """(SELECT DISTINCT ON (seq) seq, entity, metric, value, coalesce(ts, received_at) AS ts
  FROM metric_points WHERE entity IS NOT NULL AND regexp_matches(entity, '[^\\s]') AND metric IS NOT NULL
  AND regexp_matches(metric, '[^\\s]') AND value IS NOT NULL AND isfinite(value))"""

_EWMA_WALK = f"""
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER (PARTITION BY entity, metric ORDER BY ts, seq) AS rn FROM {_VALID_POINTS}),
seed AS (SELECT entity, metric, avg(value) AS mean, var_samp(value) AS var, count(*) AS n
         FROM p WHERE rn <= 20 GROUP BY entity, metric),
walk AS (
  SELECT entity, metric, 20::BIGINT AS rn, mean, var, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS ts,
         NULL::DOUBLE AS value, NULL::DOUBLE AS bm, NULL::DOUBLE AS bs, NULL::DOUBLE AS z
  FROM seed WHERE n = 20
  UNION ALL
  SELECT entity, metric, rn, mean + a * d, (1 - a) * (var + a * d * d), seq, ts, value, mean, sd, z
  FROM (SELECT w.entity, w.metric, p.rn, w.mean, w.var, p.seq, p.ts, p.value, p.value - w.mean AS d,
               greatest(sqrt(w.var), 1e-6) AS sd, (p.value - w.mean) / greatest(sqrt(w.var), 1e-6) AS z,
               CASE WHEN abs((p.value - w.mean) / greatest(sqrt(w.var), 1e-6)) >= 3 THEN 0.01 ELSE 0.1 END AS a
        FROM walk w JOIN p ON p.entity = w.entity AND p.metric = w.metric AND p.rn = w.rn + 1))
"""

EWMA_ANOMALIES_SQL = _EWMA_WALK + """
SELECT seq, entity, metric, ts, value, bm AS baseline_mean, bs AS baseline_std, z AS z_score,
       CASE WHEN abs(z) >= 5 THEN 'critical' ELSE 'warning' END AS severity
FROM walk WHERE seq IS NOT NULL AND abs(z) >= 3
"""

SERIES_BASELINES_SQL = _EWMA_WALK + """,
last AS (SELECT entity, metric, arg_max(mean, rn) AS mean, arg_max(var, rn) AS var FROM walk GROUP BY ALL),
cnt AS (SELECT entity, metric, count(*) AS points, avg(value) AS m, stddev_samp(value) AS s FROM p GROUP BY ALL)
SELECT cnt.entity, cnt.metric, cnt.points,
       CASE WHEN cnt.points <= 20 THEN cnt.m ELSE last.mean END AS baseline_mean,
       greatest(CASE WHEN cnt.points <= 20 THEN cnt.s ELSE sqrt(last.var) END, 1e-6) AS baseline_std
FROM cnt LEFT JOIN last USING (entity, metric) WHERE cnt.points >= 2
"""

METRIC_SIGNALS_SQL = f"""
SELECT 'metric' AS kind, seq, entity,
       metric || ' = ' || printf('%.2f', value) || ' (z=' || printf('%.2f', z_score) || ', baseline '
         || printf('%.2f', baseline_mean) || '±' || printf('%.2f', baseline_std) || ')' AS description,
       severity, abs(z_score) AS score, ts, entity || ':' || metric AS source_id
FROM ({EWMA_ANOMALIES_SQL})
"""
