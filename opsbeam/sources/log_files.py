"""Directories of finished plain-text log files, read as they arrive.

Layout: ``ROOT/<entity>/<name>.log``. Each file is read whole, so every
physical line keeps its 1-based position in its file, and is split into lines
inside the JVM. As a stream, the file source records which files it has
read in its checkpoint, so a restart never reads a file twice; lines are
appended to the sink exactly once per micro-batch.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("entity", T.StringType()), T.StructField("line", T.StringType())])


def _reader(spark: SparkSession, stream: bool):
    r = spark.readStream if stream else spark.read
    return (r.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.log"))


def split_lines(files: DataFrame, root: str) -> DataFrame:
    """One row per physical line holding a non-whitespace character, with its file and position."""
    root_path = urlparse(root).path if "://" in root or root.startswith("file:") else root
    # File paths come back as URIs: escape '+' so decoding keeps it, then decode.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    rel = F.regexp_extract(path, r"\Q" + root_path.rstrip("/") + r"/\E(.*)$", 1)
    with_rel = files.select(rel.alias("file_path"), F.col("value"))
    lines = with_rel.select("file_path", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    parts = F.split(F.col("file_path"), "/")
    return (lines.filter(F.col("line").rlike(r"(?U)[^\s\x1c-\x1f]"))
            .select("file_path", (F.col("pos") + 1).cast("long").alias("line_number"),
                    F.element_at(parts, -2).alias("entity"), "line"))


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of every finished file under ``root`` (batch)."""
    return split_lines(_reader(spark, False).load(root), root)


def ingest_log_files(spark: SparkSession, root: str, out_path: str, checkpoint: str) -> DataFrame:
    """Stream new files under ``root`` into the Parquet table at ``out_path``; return the table.

    Runs until every file present has been read (``availableNow``); run it
    again to pick up files added since. The checkpoint keeps the set of files
    already read.
    """
    lines = split_lines(_reader(spark, True).load(root), root)
    query = (lines.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(LINE_SCHEMA).parquet(out_path)
