"""Running aggregates over a key's rows without putting the whole key in one task.

A window partitioned by the key alone sends every row of a hot key (a shared
gateway, a busy database server) to one task. Here each key's rows are also
split into time chunks: the running aggregate is computed within
(key, chunk), in parallel, and each chunk takes a carry-in value from a small
per-chunk summary table (one row per key and chunk) that is scanned in chunk
order. The result equals the unsplit window exactly, because the chunk is a
function of the leading order column (event time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
CHUNK = "_chunk"


def with_chunk(df: DataFrame, ts_us: Column, chunk_us: int = HOUR_US) -> DataFrame:
    return df.withColumn(CHUNK, F.floor(ts_us / F.lit(chunk_us)).cast("long"))


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str = "n") -> DataFrame:
    """1-based position of each row among its key's rows in ``order``; needs the chunk column."""
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    counted = df.withColumn("_local_n", F.row_number().over(local))
    sizes = df.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, CHUNK, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (counted.join(offsets, [*keys, CHUNK])
            .withColumn(name, (F.col("_local_n") + F.col("_offset")).cast("long"))
            .drop("_local_n", "_offset"))


def running_last(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """For each named expression, its latest non-NULL value among the key's rows up to this one."""
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for name, expr in values.items():
        out = out.withColumn(f"_in_{name}", expr).withColumn(
            f"_run_{name}", F.last(F.col(f"_in_{name}"), ignorenulls=True).over(local))
    pos = _order_struct(order)
    summary = df.groupBy(*keys, CHUNK).agg(*[
        F.max_by(expr, F.when(expr.isNotNull(), pos)).alias(f"_last_{name}") for name, expr in values.items()])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, CHUNK, *[
        F.last(F.col(f"_last_{name}"), ignorenulls=True).over(before).alias(f"_carry_{name}") for name in values])
    out = out.join(carry, [*keys, CHUNK])
    for name in values:
        out = out.withColumn(name, F.coalesce(F.col(f"_run_{name}"), F.col(f"_carry_{name}"))) \
            .drop(f"_in_{name}", f"_run_{name}", f"_carry_{name}")
    return out


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """The value of the previous row of the key in ``order`` (NULL for the first row)."""
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    pos = _order_struct(order)
    summary = df.groupBy(*keys, CHUNK).agg(F.max_by(F.col(value), pos).alias("_chunk_last"))
    before = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = summary.select(*keys, CHUNK, F.lag("_chunk_last").over(before).alias("_carry"))
    first = F.row_number().over(local) == 1
    out = df.withColumn("_lag", F.lag(value).over(local)).withColumn("_first", first)
    out = out.join(carry, [*keys, CHUNK])
    return (out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_lag", "_first", "_carry"))
