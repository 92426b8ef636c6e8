"""Date-based retention, archive reconciliation and the stored edge set.

Retention counts and removes rows dated before a cutoff; because Parquet
tables have no row-level delete, the kept rows are written as a new table
version and the counts describe exactly what was removed. Archive listings
are compared with anti-joins.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_DATE_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}")


def validate_cutoff(text: str) -> dt.datetime:
    """The cutoff's midnight UTC; fails unless ``text`` is a real calendar date written YYYY-MM-DD."""
    if not isinstance(text, str) or not _DATE_TEXT.fullmatch(text):
        raise ValueError(f"cutoff must be written YYYY-MM-DD: {text!r}")
    try:
        day = dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"cutoff is not a calendar date: {text!r}") from exc
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def _before(date_col: str, cutoff: dt.datetime):
    return F.coalesce(F.col(date_col) < F.lit(cutoff), F.lit(False))


def retention_preview(targets: list[tuple[str, DataFrame, str]], cutoff: dt.datetime) -> DataFrame:
    """Per target (name, table, date column): total rows and rows strictly before the cutoff."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(_before(col, cutoff)).alias("rows_before"))
             .select(F.lit(name).alias("table_name"), F.lit(col).alias("date_column"), "total_rows", "rows_before")
             for name, df, col in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_retention(df: DataFrame, date_col: str, cutoff: dt.datetime) -> DataFrame:
    """Rows dated at or after the cutoff, plus rows without a date; columns unchanged."""
    return df.filter(F.col(date_col).isNull() | (F.col(date_col) >= F.lit(cutoff)))


def max_age_limit(as_of: dt.datetime, max_age: dt.timedelta) -> dt.datetime:
    return as_of - max_age


def retention_summary(counts: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Deleted and remaining rows per (name, before, after) table pair, with a status and a total row."""
    parts = []
    for name, before, after in counts:
        tagged = (before.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
                  .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
        totals = tagged.agg(F.count_if(F.col("b") == 1).alias("before_rows"),
                            F.count_if(F.col("a") == 1).alias("remaining"))
        parts.append(totals.select(F.lit(name).alias("table_name"),
                                   (F.col("before_rows") - F.col("remaining")).alias("deleted"), "remaining"))
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    rolled = per_table.rollup("table_name").agg(F.sum("deleted").cast("long").alias("deleted"),
                                                F.sum("remaining").cast("long").alias("remaining"),
                                                F.grouping("table_name").alias("is_total"))
    status = F.when(F.col("is_total") == 1, F.lit(None).cast("string")) \
        .when(F.col("deleted") > 0, F.lit("Cleaned")).otherwise(F.lit("Nothing to delete"))
    return rolled.select("table_name", "deleted", "remaining", status.alias("status"))


def pending_archives(files: DataFrame) -> DataFrame:
    """Local files of each server that the remote archive does not hold by name, whatever the size."""
    local = files.filter(F.col("location") == "local").dropDuplicates(["server", "file_name"])
    remote = files.filter(F.col("location") == "remote").select("server", "file_name")
    return local.join(remote, ["server", "file_name"], "left_anti").select(
        "server", "file_name", "size_bytes", "modified_at")


def reconcile_archive(files: DataFrame) -> DataFrame:
    """(server, file_name, size_bytes) triples present on only one side, with that side."""
    def side(loc):
        return files.filter(F.col("location") == loc).select("server", "file_name", "size_bytes").distinct()
    local, remote = side("local"), side("remote")
    keys = ["server", "file_name", "size_bytes"]
    return (local.join(remote, keys, "left_anti").withColumn("side", F.lit("local_only"))
            .unionByName(remote.join(local, keys, "left_anti").withColumn("side", F.lit("remote_only"))))


def reconcile_tables(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Rows held a different number of times by a primary table and its replica.

    Both tables must have the same columns. Each side's copies of every
    distinct row (NULLs equal, as in ``exceptAll``) are counted in one
    aggregate keyed by all columns; it combines map-side, so a row repeated
    millions of times is one partial count per task, not a hot group. Rows
    held equally often on both sides are left out. ``side`` names the
    difference: ``primary_only``, ``replica_only``, or ``fewer_on_replica`` /
    ``more_on_replica`` when both hold the row.
    """
    cols = primary.columns
    if sorted(cols) != sorted(replica.columns):
        raise ValueError("primary and replica must have the same columns")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tagged = primary.select(*cols, one.alias("_primary"), zero.alias("_replica")).unionByName(
        replica.select(*cols, zero.alias("_primary"), one.alias("_replica")))
    counts = tagged.groupBy(*cols).agg(F.sum("_primary").alias("primary_copies"),
                                       F.sum("_replica").alias("replica_copies"))
    p, r = F.col("primary_copies"), F.col("replica_copies")
    side = (F.when(r == 0, F.lit("primary_only")).when(p == 0, F.lit("replica_only"))
            .when(p > r, F.lit("fewer_on_replica")).otherwise(F.lit("more_on_replica")))
    return counts.filter(p != r).withColumn("side", side)


def merge_topology(stored: DataFrame | None, posted: DataFrame) -> DataFrame:
    """The stored edge set grown by the posted edges, with the first time each pair was added."""
    new = posted.select("upstream", "downstream", F.col("added_at").alias("first_added_at"))
    both = new if stored is None else stored.select("upstream", "downstream", "first_added_at").unionByName(new)
    return both.groupBy("upstream", "downstream").agg(F.min("first_added_at").alias("first_added_at"))


# DuckDB statements for the retention and archive queries over the raw views.
RETENTION_PREVIEW_SQL = """
SELECT 'metric_points' AS table_name, 'ts' AS date_column, count(*)::BIGINT AS total_rows,
       count_if(ts < TIMESTAMPTZ '2026-03-02 00:00:00+00')::BIGINT AS rows_before FROM metric_points
UNION ALL SELECT 'log_lines', 'ts', count(*), count_if(ts < TIMESTAMPTZ '2026-03-02 00:00:00+00') FROM log_lines
UNION ALL SELECT 'db_processes', 'snapshot_ts', count(*),
                 count_if(snapshot_ts < TIMESTAMPTZ '2026-03-02 00:00:00+00') FROM db_processes
UNION ALL SELECT 'work_items', 'created_at', count(*),
                 count_if(created_at < TIMESTAMPTZ '2026-03-02 00:00:00+00') FROM work_items
"""

RETENTION_SUMMARY_SQL = f"""
WITH p AS ({RETENTION_PREVIEW_SQL})
SELECT table_name, rows_before::BIGINT AS deleted, (total_rows - rows_before)::BIGINT AS remaining,
       CASE WHEN rows_before > 0 THEN 'Cleaned' ELSE 'Nothing to delete' END AS status FROM p
UNION ALL SELECT NULL, sum(rows_before)::BIGINT, sum(total_rows - rows_before)::BIGINT, NULL FROM p
"""

APPLY_RETENTION_SQL = """
SELECT * FROM metric_points WHERE ts IS NULL OR ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

LOG_RETENTION_BY_AGE_SQL = """
SELECT * FROM log_lines WHERE ts IS NULL OR ts >= TIMESTAMPTZ '2026-03-02 03:00:00+00'
"""

PENDING_ARCHIVES_SQL = """
SELECT DISTINCT ON (server, file_name) server, file_name, size_bytes, modified_at
FROM archive_files l WHERE location = 'local'
  AND NOT EXISTS (SELECT 1 FROM archive_files r WHERE r.location = 'remote' AND r.server = l.server
                  AND r.file_name = l.file_name)
"""

RECONCILE_ARCHIVE_SQL = """
WITH l AS (SELECT DISTINCT server, file_name, size_bytes FROM archive_files WHERE location = 'local'),
     r AS (SELECT DISTINCT server, file_name, size_bytes FROM archive_files WHERE location = 'remote')
SELECT *, 'local_only' AS side FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL SELECT *, 'remote_only' FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""

MERGE_TOPOLOGY_SQL = """
SELECT upstream, downstream, min(added_at) AS first_added_at FROM service_edges GROUP BY upstream, downstream
"""
