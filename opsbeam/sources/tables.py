"""Fixed schemas of the telemetry tables and a reader for a folder of them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.BooleanType(), T.TimestampType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "metric_points": _schema(("seq", _L), ("entity", _S), ("metric", _S), ("value", _D), ("ts", _TS),
                             ("received_at", _TS)),
    "log_lines": _schema(("seq", _L), ("entity", _S), ("job", _S), ("message", _S), ("ts", _TS),
                         ("received_at", _TS)),
    "service_edges": _schema(("upstream", _S), ("downstream", _S), ("added_at", _TS)),
    "remediation_rules": _schema(("priority", _I), ("name", _S), ("action", _S), ("entity_prefix", _S),
                                 ("severities", T.ArrayType(_S)), ("description_contains", _S),
                                 ("params", T.MapType(_S, _S)), ("cooldown_s", _I)),
    "spans": _schema(("span_id", _L), ("trace_id", _L), ("parent_span_id", _L), ("service", _S), ("env", _S),
                     ("resource", _S), ("ts", _TS), ("duration_s", _D), ("is_error", _B), ("http_status", _I)),
    "db_processes": _schema(("server", _S), ("snapshot_ts", _TS), ("id", _L), ("db_user", _S), ("host", _S),
                            ("command", _S), ("time_s", _L), ("state", _S), ("info", _S)),
    "db_transactions": _schema(("server", _S), ("snapshot_ts", _TS), ("trx_id", _L), ("thread_id", _L),
                               ("trx_state", _S), ("trx_started", _TS), ("wait_started", _TS)),
    "db_lock_waits": _schema(("server", _S), ("snapshot_ts", _TS), ("requesting_trx_id", _L),
                             ("blocking_trx_id", _L)),
    "db_checks": _schema(("server", _S), ("ts", _TS), ("seq", _L), ("reachable", _B), ("in_recovery", _B),
                         ("last_replay_ts", _TS), ("link_state", _S)),
    "scaling_ticks": _schema(("queue", _S), ("ts", _TS), ("seq", _L), ("pending", _L), ("current_replicas", _I)),
    "work_items": _schema(("item_id", _L), ("queue", _S), ("status", _S), ("created_at", _TS),
                          ("updated_at", _TS)),
    "archive_files": _schema(("server", _S), ("location", _S), ("file_name", _S), ("size_bytes", _L),
                             ("modified_at", _TS)),
    "pod_runs": _schema(("pod_id", _L), ("queue", _S), ("requested_at", _TS), ("ready_at", _TS), ("ended_at", _TS)),
    "server_payments": _schema(("payment_id", _L), ("server", _S), ("account", _S), ("amount_cents", _L),
                               ("status", _S), ("updated_at", _TS)),
}

SCHEMAS |= {"agent_points": SCHEMAS["metric_points"], "agent_lines": SCHEMAS["log_lines"]}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


CORRUPT = "_corrupt_record"


def read_records(spark: SparkSession, path: str, name: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Read payload records (JSON lines or CSV with a header) of one table with its fixed schema.

    Returns (records, malformed). Records have the table's columns; a field
    that fails to parse is NULL, and a line that is no record at all is a row
    of NULLs, so validation rejects both. Malformed holds the raw text of
    every line that did not parse whole, with its file, for inspection.
    """
    from pyspark.sql import functions as F

    def reader(schema):
        r = spark.read.schema(schema).option("mode", "PERMISSIVE")
        if fmt == "json":
            return r.option("columnNameOfCorruptRecord", CORRUPT).json(path)
        if fmt == "csv":
            return r.option("columnNameOfCorruptRecord", CORRUPT).option("header", True).csv(path)
        raise ValueError(f"unsupported record format: {fmt}")

    records = reader(SCHEMAS[name])
    with_raw = reader(T.StructType(list(SCHEMAS[name].fields) + [T.StructField(CORRUPT, _S, True)]))
    # Spark refuses a query that reads only the corrupt-record column, so the
    # first data column rides along.
    first = SCHEMAS[name].fields[0].name
    malformed = with_raw.filter(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("raw"), F.col("_metadata.file_path").alias("file_path"),
        F.col(first).alias(f"parsed_{first}"))
    return records, malformed
