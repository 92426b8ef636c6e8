"""Service graph queries over the stored edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsbeam.operators import graph
from opsbeam.sources.tables import read_table


def upstream_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.upstream_pairs(read_table(spark, data_dir, "service_edges"), 3)


def related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.related_pairs(read_table(spark, data_dir, "service_edges"), 2)
