"""Validation of raw metric and log payloads.

Raw rows arrive at least once and may be dirty. Validation splits them into a
typed table (one row per ``seq``, missing event time defaulted to the ingest
time) and a reject table that names the first failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.functions.text import has_visible_char

METRIC_COLUMNS = ["seq", "entity", "metric", "value", "ts", "ts_defaulted"]
LOG_COLUMNS = ["seq", "entity", "job", "message", "ts", "ts_defaulted"]


def once(rows: DataFrame) -> DataFrame:
    """One row per ``seq``. Repeated deliveries are identical, so filter and project before."""
    return rows.dropDuplicates(["seq"])


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def metric_reject_reason(df: DataFrame) -> Column:
    return (F.when(~has_visible_char(F.col("entity")), F.lit("entity"))
            .when(~has_visible_char(F.col("metric")), F.lit("metric"))
            .when(~F.coalesce(_finite(F.col("value")), F.lit(False)), F.lit("value")))


def log_reject_reason(df: DataFrame) -> Column:
    return (F.when(~has_visible_char(F.col("entity")), F.lit("entity"))
            .when(F.col("message").isNull(), F.lit("message")))


def delivered(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows among those with a ``reason`` column, repeated deliveries included."""
    return (tagged.filter(F.col("reason").isNull())
            .withColumn("ts_defaulted", F.col("ts").isNull())
            .withColumn("ts", F.coalesce(F.col("ts"), F.col("received_at")))
            .select(*columns))


def _split(raw: DataFrame, reason: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    tagged = raw.withColumn("reason", reason)
    valid = once(delivered(tagged, columns))
    rejects = tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"])
    return valid, rejects


def validate_metric_points(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid points, rejected rows with a reason)."""
    return _split(raw, metric_reject_reason(raw), METRIC_COLUMNS)


def validate_log_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, rejected rows with a reason). Empty messages are valid."""
    return _split(raw, log_reject_reason(raw), LOG_COLUMNS)


def delivered_log_lines(raw: DataFrame) -> DataFrame:
    """Valid log lines with repeated deliveries, for jobs that narrow them down first (see ``once``)."""
    return delivered(raw.withColumn("reason", log_reject_reason(raw)), LOG_COLUMNS)


def valid_metric_points(raw: DataFrame) -> DataFrame:
    return validate_metric_points(raw)[0]


def valid_log_lines(raw: DataFrame) -> DataFrame:
    return validate_log_lines(raw)[0]


INGEST_METRIC_POINTS_SQL = """
SELECT DISTINCT ON (seq) seq, entity, metric, value, coalesce(ts, received_at) AS ts, ts IS NULL AS ts_defaulted
FROM metric_points
WHERE entity IS NOT NULL AND regexp_matches(entity, '[^\\s]') AND metric IS NOT NULL
  AND regexp_matches(metric, '[^\\s]') AND value IS NOT NULL AND isfinite(value)
"""

INGEST_LOG_LINES_SQL = """
SELECT DISTINCT ON (seq) seq, entity, job, message, coalesce(ts, received_at) AS ts, ts IS NULL AS ts_defaulted
FROM log_lines
WHERE entity IS NOT NULL AND regexp_matches(entity, '[^\\s]') AND message IS NOT NULL
"""
