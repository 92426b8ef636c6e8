"""Request analytics and monitor jobs over stored spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.operators import monitors, traces
from opsbeam.session import checkpoint_dir, work_dir
from opsbeam.sources.store import write_version
from opsbeam.sources.tables import read_table


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spans")


def _monitored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of the monitored environment, filtered before repeated deliveries are removed."""
    return _spans(spark, data_dir).filter(F.col("env") == monitors.PROD)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.latency_percentiles(_spans(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.approx_latency_percentiles(_spans(spark, data_dir))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.request_counts(_spans(spark, data_dir))


def service_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.service_map(_spans(spark, data_dir))


def latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.latency_monitor(monitors.latency_percentiles(_monitored(spark, data_dir)))


def error_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.error_rate_monitor(monitors.request_counts(_monitored(spark, data_dir)))


def throughput_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.throughput_monitor(monitors.request_counts(_monitored(spark, data_dir)))


def monitor_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.monitor_notifications(latency_monitor(spark, data_dir))


def apm_monitors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The request-monitor job: writes monitor states and latency notifications, returns the states."""
    out_dir = out_dir or work_dir(spark, "apm_monitors")
    checkpoint_dir(spark)
    spans = _monitored(spark, data_dir)
    # a few rows per service and minute, read by several monitors
    counts = monitors.request_counts(spans).checkpoint()
    latency = monitors.latency_monitor(monitors.latency_percentiles(spans)).checkpoint()
    states = write_version(monitors.monitor_states(latency, monitors.error_rate_monitor(counts),
                                                   monitors.throughput_monitor(counts)), out_dir, "monitor_states")
    write_version(monitors.monitor_notifications(latency), out_dir, "monitor_notifications")
    return states


def check_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.check_topology(read_table(spark, data_dir, "service_edges"), _spans(spark, data_dir))


def request_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.request_bottlenecks(_spans(spark, data_dir))
