"""Metric detector jobs over a folder of telemetry tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.operators import metrics
from opsbeam.operators.silence import silences
from opsbeam.sources.ingest import log_reject_reason, metric_reject_reason, valid_metric_points
from opsbeam.sources.tables import read_table


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_metric_points(read_table(spark, data_dir, "metric_points"))


def ewma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ewma_anomalies(valid_points(spark, data_dir))


def series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_baselines(valid_points(spark, data_dir))


def metric_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_signals(metrics.ewma_anomalies(valid_points(spark, data_dir)))


DAY_END = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def silent_services(spark: SparkSession, data_dir: str, as_of: dt.datetime = DAY_END) -> DataFrame:
    """Services and nodes whose points or log lines stop for much longer than usual."""
    parts = []
    for source, tables, reason in (("metric", ("metric_points", "agent_points"), metric_reject_reason),
                                   ("log", ("log_lines", "agent_lines"), log_reject_reason)):
        for table in tables:
            rows = read_table(spark, data_dir, table)
            parts.append(rows.filter(reason(rows).isNull()).select(F.lit(source).alias("source"), "entity", "ts", "received_at"))
    arrivals = parts[0]
    for part in parts[1:]:
        arrivals = arrivals.unionByName(part)
    return silences(arrivals, as_of)
