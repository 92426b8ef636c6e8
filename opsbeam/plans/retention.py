"""Retention, archive and topology jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsbeam.operators import retention
from opsbeam.session import work_dir
from opsbeam.sources.store import write_version
from opsbeam.sources.tables import read_table

# Tables under the date-based cleanup and the column that dates their rows.
RETENTION_TARGETS = (("metric_points", "ts"), ("log_lines", "ts"), ("db_processes", "snapshot_ts"),
                     ("work_items", "created_at"))
DEFAULT_CUTOFF = "2026-03-02"
LOG_MAX_AGE = dt.timedelta(hours=48)
LOG_AS_OF = dt.datetime(2026, 3, 4, 3, 0, tzinfo=dt.timezone.utc)


def _targets(spark: SparkSession, data_dir: str):
    return [(name, read_table(spark, data_dir, name), col) for name, col in RETENTION_TARGETS]


def retention_preview(spark: SparkSession, data_dir: str, cutoff_text: str = DEFAULT_CUTOFF) -> DataFrame:
    cutoff = retention.validate_cutoff(cutoff_text)
    return retention.retention_preview(_targets(spark, data_dir), cutoff)


def apply_retention(spark: SparkSession, data_dir: str, cutoff_text: str = DEFAULT_CUTOFF,
                    out_dir: str | None = None) -> DataFrame:
    """Removes metric points dated before the cutoff; writes and returns the new table version."""
    cutoff = retention.validate_cutoff(cutoff_text)
    out_dir = out_dir or work_dir(spark, "retention")
    kept = retention.apply_retention(read_table(spark, data_dir, "metric_points"), "ts", cutoff)
    return write_version(kept, out_dir, "metric_points")


def retention_summary(spark: SparkSession, data_dir: str, cutoff_text: str = DEFAULT_CUTOFF) -> DataFrame:
    cutoff = retention.validate_cutoff(cutoff_text)
    return retention.retention_summary(
        [(name, df, retention.apply_retention(df, col, cutoff)) for name, df, col in _targets(spark, data_dir)])


def retention_cleanup(spark: SparkSession, data_dir: str, cutoff_text: str = DEFAULT_CUTOFF,
                      out_dir: str | None = None) -> DataFrame:
    """The cleanup job: validate, preview, write each kept table as a new version, report.

    The report compares each table with its written version, so the counts
    describe the rows actually removed. Returns the written report.
    """
    cutoff = retention.validate_cutoff(cutoff_text)
    out_dir = out_dir or work_dir(spark, "retention_cleanup")
    targets = _targets(spark, data_dir)
    write_version(retention.retention_preview(targets, cutoff), out_dir, "preview")
    pairs = [(name, df, write_version(retention.apply_retention(df, col, cutoff), out_dir, name))
             for name, df, col in targets]
    return write_version(retention.retention_summary(pairs), out_dir, "summary")


def log_retention_by_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOG_AS_OF,
                         max_age: dt.timedelta = LOG_MAX_AGE, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "retention")
    limit = retention.max_age_limit(as_of, max_age)
    return write_version(retention.apply_retention(read_table(spark, data_dir, "log_lines"), "ts", limit),
                         out_dir, "log_lines")


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.pending_archives(read_table(spark, data_dir, "archive_files"))


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.reconcile_archive(read_table(spark, data_dir, "archive_files"))


def merge_topology(spark: SparkSession, data_dir: str, stored: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Grows the stored edge set by the posted edges and writes it as a new version."""
    out_dir = out_dir or work_dir(spark, "topology")
    merged = retention.merge_topology(stored, read_table(spark, data_dir, "service_edges"))
    return write_version(merged, out_dir, "service_edges")
