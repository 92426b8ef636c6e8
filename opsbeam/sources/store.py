"""Stored tables as Parquet folders.

Parquet has no row-level update, so every write either adds a new version
folder (``write_version``) or appends only keys not yet stored
(``append_new_keys``), which makes retried batches harmless. Versions are
numbered, and the current one is the last that was written to its end. A job
writes all of its tables under one number and the table that readers start
from last, so a stopped run leaves the versions before it current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(root: str, name: str, version: int) -> str:
    return f"{root}/{name}/v-{version:08d}"


def _versions(spark: SparkSession, root: str, name: str, complete: bool) -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [x.getPath() for x in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(p.getName()[2:]) for p in found
                  if p.getName().startswith("v-") and (not complete or path_exists(spark, f"{p}/_SUCCESS")))


def complete_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of all versions that were written to their end, oldest first."""
    return _versions(spark, root, name, True)


def next_version(spark: SparkSession, root: str, *names: str) -> int:
    """A number that no version of these tables has, not even one left by a stopped run."""
    return 1 + max((v for name in names for v in _versions(spark, root, name, False)), default=0)


def current_version(spark: SparkSession, root: str, name: str) -> int:
    """The number of the last complete version."""
    found = _versions(spark, root, name, True)
    if not found:
        raise ValueError(f"no version of {name} is stored in {root}")
    return found[-1]


def write_version(df: DataFrame, root: str, name: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows."""
    spark = df.sparkSession
    path = version_path(root, name, version or next_version(spark, root, name))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The current version of table ``name``, or the one asked for."""
    return spark.read.parquet(version_path(root, name, version or current_version(spark, root, name)))


def write_once(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write ``df`` to a folder that appears only when it is whole; nothing is written if it is there already.

    ``by`` names a column by whose values the folder is cut.
    """
    if path_exists(df.sparkSession, path):
        return
    parent = path.rpartition("/")[0]
    unfinished = f"{parent}/_{uuid.uuid4().hex}"  # readers skip names that start so
    df.write.partitionBy(*[by] * bool(by)).parquet(unfinished)
    hadoop = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(parent).getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(hadoop(unfinished), hadoop(path)):
        raise OSError(f"{path} could not be made from {unfinished}")


KEY_RANGE = 1_000_000  # consecutive keys that are stored together


def append_new_keys(batch: DataFrame, path: str, keys: list[str], by: str | None = None, run: int | None = None) -> DataFrame:
    """Append the rows of ``batch`` whose key is not stored at ``path`` yet.

    The batch is first reduced to one row per key, so appending the same batch
    twice, or an overlapping one, never stores a key twice. Returns the stored
    table after the append.

    ``by`` names a whole-number key by whose ranges the table is cut into
    folders: an append then reads only the ranges that its own keys fall in.
    ``run`` is stored in a column of that name, to tell later what came when.
    """
    spark = batch.sparkSession
    fresh, folders = batch.dropDuplicates(keys), []
    if by:
        fresh, folders = fresh.withColumn("key_range", F.floor(F.col(by) / KEY_RANGE)), ["key_range"]
    if run is not None:
        fresh, folders = fresh.withColumn("run", F.lit(run)), [*folders, "run"]
    if path_exists(spark, path):
        # The stored files are listed when this read is planned and new files
        # appear only when the append commits, so the anti-join never sees
        # rows of the same write, also when failed tasks are retried.
        stored = spark.read.schema(fresh.schema).parquet(path)
        if by:
            ranges = batch.select(F.floor(F.col(by) / KEY_RANGE).alias("r")).distinct()
            stored = stored.filter(F.col("key_range").isin([r.r for r in ranges.collect() if r.r is not None]))
        fresh = fresh.join(stored.select(*keys), keys, "left_anti").select(*fresh.columns)
    fresh.write.mode("append").partitionBy(*folders).parquet(path)
    return spark.read.schema(fresh.schema).parquet(path).drop("key_range")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
