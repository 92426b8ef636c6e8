"""Ingest jobs: validate raw payloads into typed tables and reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsbeam.session import work_dir
from opsbeam.sources.ingest import validate_log_lines, validate_metric_points
from opsbeam.sources.store import append_new_keys
from opsbeam.sources.tables import read_table


def ingest_metric_points_frame(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate raw points, append new seqs to the typed and reject tables, return the typed table.

    Appending by key makes a re-run on the same input write nothing new.
    """
    valid, rejects = validate_metric_points(raw)
    append_new_keys(rejects, f"{out_dir}/metric_rejects", ["seq"], by="seq")
    return append_new_keys(valid, f"{out_dir}/metrics", ["seq"], by="seq")


def ingest_log_lines_frame(raw: DataFrame, out_dir: str) -> DataFrame:
    valid, rejects = validate_log_lines(raw)
    append_new_keys(rejects, f"{out_dir}/log_rejects", ["seq"], by="seq")
    return append_new_keys(valid, f"{out_dir}/logs", ["seq"], by="seq")


def ingest_metric_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "ingest")
    return ingest_metric_points_frame(read_table(spark, data_dir, "metric_points"), out_dir)


def ingest_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "ingest")
    return ingest_log_lines_frame(read_table(spark, data_dir, "log_lines"), out_dir)
