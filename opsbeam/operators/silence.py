"""Services that stop sending data, which a dead agent does while all else looks healthy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.operators.chunked import previous_value, with_chunk

US = 1_000_000


def silences(arrivals: DataFrame, as_of: dt.datetime, times: float = 5, late_s: int = 6 * 3600, ahead_s: int = 300) -> DataFrame:
    """Gaps in the event times of each source and entity that are over ``times`` its usual gap.

    ``arrivals`` has ``source``, ``entity``, ``ts`` and ``received_at``. The usual gap is the
    smallest that 95 % of an entity's gaps don't exceed. The time from its last row to ``as_of``
    counts as a gap without an end. Names differing in case or outer spaces are one entity.
    Rows over ``late_s`` late, over ``ahead_s`` ahead or after ``as_of`` are left out.
    """
    ts = F.coalesce("ts", "received_at")
    lag = F.unix_micros("received_at") - F.unix_micros(ts)
    seen = (arrivals.filter((lag <= late_s * US) & (lag >= -ahead_s * US) & (ts <= F.lit(as_of)))
            .select("source", F.trim(F.lower("entity")).alias("entity"), F.unix_micros(ts).alias("ts_us")).distinct())
    keys = ["source", "entity"]
    gaps = (previous_value(with_chunk(seen, F.col("ts_us")), keys, ["ts_us"], "ts_us", "from_us")
            .filter("from_us is not null").select(*keys, "from_us", F.col("ts_us").alias("to_us")))
    length = F.col("to_us") - F.col("from_us")
    usual = gaps.groupBy(*keys).agg(F.expr("percentile_disc(0.95) within group (order by to_us - from_us)").cast("long").alias("usual_us"),
                                    F.max("to_us").alias("last_us"))
    end = F.unix_micros(F.lit(as_of))
    still = usual.select(*keys, F.col("last_us").alias("from_us"), F.lit(None).cast("long").alias("to_us"))
    every = gaps.unionByName(still).join(usual.drop("last_us"), keys)
    silent = F.coalesce(length, end - F.col("from_us"))
    return every.filter(silent > times * F.col("usual_us")).select(
        *keys, F.timestamp_micros("from_us").alias("silent_from"), F.timestamp_micros("to_us").alias("resumed_at"),
        (silent / US).alias("silent_s"), (F.col("usual_us") / US).alias("usual_gap_s"))


_POINT = """entity IS NOT NULL AND regexp_matches(entity, '[^\\s]') AND metric IS NOT NULL AND regexp_matches(metric, '[^\\s]')
  AND value IS NOT NULL AND isfinite(value)"""
_LINE = "entity IS NOT NULL AND regexp_matches(entity, '[^\\s]') AND message IS NOT NULL"

SILENT_SERVICES_SQL = f"""
WITH a AS (
  SELECT 'metric' AS source, entity, ts, received_at FROM metric_points WHERE {_POINT}
  UNION ALL SELECT 'metric', entity, ts, received_at FROM agent_points WHERE {_POINT}
  UNION ALL SELECT 'log', entity, ts, received_at FROM log_lines WHERE {_LINE}
  UNION ALL SELECT 'log', entity, ts, received_at FROM agent_lines WHERE {_LINE}),
t AS (SELECT DISTINCT source, trim(lower(entity)) AS entity, coalesce(ts, received_at) AS ts FROM a
      WHERE coalesce(ts, received_at) BETWEEN received_at - INTERVAL 6 HOUR AND received_at + INTERVAL 5 MINUTE
        AND coalesce(ts, received_at) <= TIMESTAMPTZ '2026-03-02 12:00:00+00'),
g AS (SELECT *, lead(ts) OVER w AS next, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap FROM t
      WINDOW w AS (PARTITION BY source, entity ORDER BY ts)),
r AS (SELECT *, cume_dist() OVER (PARTITION BY source, entity ORDER BY gap) AS share FROM g WHERE gap IS NOT NULL),
u AS (SELECT source, entity, min(gap) AS usual FROM r WHERE share >= 0.95 GROUP BY ALL)
SELECT source, entity, ts AS silent_from, next AS resumed_at,
       coalesce(gap, epoch_us(TIMESTAMPTZ '2026-03-02 12:00:00+00') - epoch_us(ts)) / 1e6 AS silent_s, usual / 1e6 AS usual_gap_s
FROM g JOIN u USING (source, entity)
WHERE coalesce(gap, epoch_us(TIMESTAMPTZ '2026-03-02 12:00:00+00') - epoch_us(ts)) > 5 * usual
"""
