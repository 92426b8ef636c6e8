"""Database fleet and queue jobs over a folder of telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsbeam.operators import failover, fleet
from opsbeam.session import work_dir
from opsbeam.sources.store import write_version
from opsbeam.sources.tables import read_table


def active_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.active_query_counts(read_table(spark, data_dir, "db_processes"))


def slow_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.slow_queries(read_table(spark, data_dir, "db_processes"))


def locked_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.locked_queries(read_table(spark, data_dir, "db_processes"))


def statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.statement_load(read_table(spark, data_dir, "db_processes"))


def lock_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.lock_chains(read_table(spark, data_dir, "db_lock_waits"),
                             read_table(spark, data_dir, "db_transactions"))


def db_health_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The database monitor over a fleet history.

    Writes the slow, locked and lock-chain lists and the per-snapshot summary
    as tables, and returns the stored summary.
    """
    out_dir = out_dir or work_dir(spark, "db_health_report")
    processes = read_table(spark, data_dir, "db_processes")
    slow = write_version(fleet.slow_queries(processes), out_dir, "slow_queries")
    locked = write_version(fleet.locked_queries(processes), out_dir, "locked_queries")
    chains = write_version(fleet.lock_chains(read_table(spark, data_dir, "db_lock_waits"),
                                             read_table(spark, data_dir, "db_transactions")),
                           out_dir, "lock_chains")
    return write_version(fleet.health_report(processes, slow, locked, chains), out_dir, "db_health")


def uptime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.uptime_transitions(read_table(spark, data_dir, "db_checks"))


def replication_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.replication_health(read_table(spark, data_dir, "db_checks"))


def backlog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.backlog_counts(read_table(spark, data_dir, "work_items"))


def required_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.required_capacity(read_table(spark, data_dir, "scaling_ticks"))


def scaling_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.scaling_decisions(fleet.required_capacity(read_table(spark, data_dir, "scaling_ticks")))


def scaling_rollouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the pods followed each applied scaling change. Failed rollouts are written as alerts."""
    out_dir = out_dir or work_dir(spark, "scaling_rollouts")
    rollouts = write_version(failover.scaling_rollouts(scaling_decisions(spark, data_dir),
                                                       read_table(spark, data_dir, "pod_runs")), out_dir, "rollouts")
    write_version(rollouts.filter("status = 'failed'"), out_dir, "alerts")
    return rollouts


def head_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    return failover.head_blockers(read_table(spark, data_dir, "db_lock_waits"),
                                  read_table(spark, data_dir, "db_transactions"))


def failover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failover.failover_report(read_table(spark, data_dir, "db_checks"))


def restorable_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return failover.restorable_ranges(read_table(spark, data_dir, "archive_files"))


def merge_split_brain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the merged payments and a table of conflicting copies, and returns the merged ones."""
    out_dir = out_dir or work_dir(spark, "merge_split_brain")
    merged, conflicts = failover.merge_split_brain(read_table(spark, data_dir, "server_payments"))
    write_version(conflicts, out_dir, "conflicts")
    return write_version(merged, out_dir, "payments")
