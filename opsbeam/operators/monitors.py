"""Request analytics and monitors over APM spans.

Per-minute request figures per service and environment, the service map from
parent-child span links, and three monitors (p95 latency, error rate,
throughput band) with alert notifications. Everything but the renotify chain
is aggregation and time-range windows over per-minute buckets, which are tiny
next to the spans they summarise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsbeam.operators.scan import cooldown_filter

MINUTE_US = 60_000_000
PROD = "prod"


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per span: repeated deliveries of a span are identical."""
    return spans.dropDuplicates(["span_id"])


def _bucket(ts: Column, width_us: int = MINUTE_US) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def latency_percentiles(spans: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """Exact p95 and p99 duration per (service, env, bucket), linearly interpolated."""
    s = distinct_spans(spans.select("span_id", "service", "env", "ts", "duration_s"))
    return (s.groupBy("service", "env", _bucket(F.col("ts"), bucket_us).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.percentile(F.col("duration_s"), F.lit(0.95)).alias("p95"),
                 F.percentile(F.col("duration_s"), F.lit(0.99)).alias("p99")))


def approx_latency_percentiles(spans: DataFrame, bucket_us: int = MINUTE_US, accuracy: int = 10000) -> DataFrame:
    """p95 and p99 from a mergeable quantile sketch: bounded memory per group, rank error 1/accuracy."""
    s = distinct_spans(spans.select("span_id", "service", "env", "ts", "duration_s"))
    q = F.percentile_approx(F.col("duration_s"), [0.95, 0.99], accuracy)
    return (s.groupBy("service", "env", _bucket(F.col("ts"), bucket_us).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("service", "env", "bucket_start", "requests", F.col("q")[0].alias("p95"),
                    F.col("q")[1].alias("p99")))


def request_counts(spans: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """Hits and errors per (service, env, bucket)."""
    s = distinct_spans(spans.select("span_id", "service", "env", "ts", "is_error"))
    return (s.groupBy("service", "env", _bucket(F.col("ts"), bucket_us).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("is_error")).alias("errors")))


def service_map(spans: DataFrame, env: str = PROD) -> DataFrame:
    """Dependency edges of one environment: the called (child) service is upstream of its caller."""
    s = distinct_spans(spans.select("span_id", "trace_id", "parent_span_id", "service", "env"))
    child = s.filter((F.col("env") == env) & F.col("parent_span_id").isNotNull()).select(
        "trace_id", F.col("parent_span_id").alias("parent_id"), F.col("service").alias("upstream"))
    parent = s.select("trace_id", F.col("span_id").alias("parent_id"), F.col("service").alias("downstream"))
    links = child.join(parent, ["trace_id", "parent_id"]).filter(F.col("upstream") != F.col("downstream"))
    return links.groupBy("upstream", "downstream").agg(F.count(F.lit(1)).alias("calls"))


def _seconds(col: str) -> Column:
    return F.unix_seconds(F.col(col))


def latency_monitor(percentiles: DataFrame, env: str = PROD, lookback_s: int = 600,
                    warn: float = 1.0, crit: float = 1.5) -> DataFrame:
    """Mean p95 over the buckets of the last ``lookback_s`` (bucket starts in [b - lookback + 1 min, b])."""
    p = percentiles.filter(F.col("env") == env).select("service", "bucket_start", "p95")
    w = Window.partitionBy("service").orderBy(_seconds("bucket_start")).rangeBetween(-(lookback_s - 60), 0)
    v = p.withColumn("value", F.avg("p95").over(w))
    state = F.when(F.col("value") > crit, "critical").when(F.col("value") > warn, "warning").otherwise("ok")
    return v.select("service", "bucket_start", "value", state.alias("state"))


def error_rate_monitor(counts: DataFrame, env: str = PROD, lookback_s: int = 300, crit: float = 0.05) -> DataFrame:
    """Errors over hits across the last ``lookback_s`` of buckets; no data gives no row."""
    c = counts.filter(F.col("env") == env).select("service", "bucket_start", "hits", "errors")
    w = Window.partitionBy("service").orderBy(_seconds("bucket_start")).rangeBetween(-(lookback_s - 60), 0)
    r = c.select("service", "bucket_start", F.sum("errors").over(w).cast("long").alias("errors"),
                 F.sum("hits").over(w).cast("long").alias("hits"))
    r = r.withColumn("rate", F.try_divide(F.col("errors").cast("double"), F.col("hits").cast("double")))
    return r.select("service", "bucket_start", "errors", "hits", "rate",
                    F.when(F.col("rate") > crit, "critical").otherwise("ok").alias("state"))


def throughput_monitor(counts: DataFrame, env: str = PROD, lookback_s: int = 4 * 3600, bounds: float = 2.0,
                       bucket_us: int = MINUTE_US) -> DataFrame:
    """Minutes whose hits fall outside mean ± bounds·σ of the trailing window, current minute excluded.

    Every minute between a service's first and last bucket is present, with 0
    hits where there were no requests.
    """
    c = counts.filter(F.col("env") == env).groupBy("service", "bucket_start").agg(F.sum("hits").alias("hits"))
    span = c.groupBy("service").agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    step = F.expr(f"make_dt_interval(0, 0, 0, {bucket_us // 1_000_000})")
    grid = span.select("service", F.explode(F.sequence("lo", "hi", step)).alias("bucket_start"))
    filled = grid.join(c, ["service", "bucket_start"], "left").withColumn(
        "hits", F.coalesce(F.col("hits"), F.lit(0)).cast("long"))
    bucket_s = bucket_us // 1_000_000
    w = Window.partitionBy("service").orderBy(_seconds("bucket_start")).rangeBetween(-lookback_s, -bucket_s)
    stats = filled.select("service", "bucket_start", "hits", F.count("hits").over(w).alias("n"),
                          F.avg("hits").over(w).alias("m"), F.stddev_samp("hits").over(w).alias("s"))
    enough = F.col("n") >= 2
    mean = F.when(enough, F.col("m"))
    std = F.when(enough, F.col("s"))
    anomalous = F.coalesce(enough & ((F.col("hits") < mean - bounds * std) | (F.col("hits") > mean + bounds * std)),
                           F.lit(False))
    return stats.select("service", "bucket_start", "hits", mean.alias("expected_mean"),
                        std.alias("expected_std"), anomalous.alias("anomalous"))


def monitor_notifications(states: DataFrame, renotify_s: int = 1800, alert_state: str = "critical") -> DataFrame:
    """A notification on entering alert and again every ``renotify_s`` while the alert persists.

    Episodes are runs of consecutive alerting rows per service; within an
    episode a row notifies when it is at least ``renotify_s`` after the
    episode's previous notification.
    """
    w = Window.partitionBy("service").orderBy("bucket_start")
    alerting = F.col("state") == alert_state
    marked = states.select("service", "bucket_start", alerting.alias("alerting")).withColumn(
        "prev", F.lag("alerting", 1, False).over(w))
    marked = marked.withColumn("episode", F.sum(F.when(F.col("alerting") & ~F.col("prev"), 1).otherwise(0))
                               .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    in_alert = marked.filter(F.col("alerting")).select("service", "episode", "bucket_start")
    fired = cooldown_filter(in_alert, ["service", "episode"], ["bucket_start"], "bucket_start", renotify_s)
    first = Window.partitionBy("service", "episode").orderBy("bucket_start")
    return fired.select("service", "bucket_start",
                        F.when(F.row_number().over(first) == 1, "alert").otherwise("renotify").alias("reason"))


def monitor_states(latency: DataFrame, error_rate: DataFrame, throughput: DataFrame) -> DataFrame:
    """All monitor states in one table: (monitor, service, bucket_start, state)."""
    return (latency.select(F.lit("latency").alias("monitor"), "service", "bucket_start", "state")
            .unionByName(error_rate.select(F.lit("error_rate").alias("monitor"), "service", "bucket_start", "state"))
            .unionByName(throughput.select(F.lit("throughput").alias("monitor"), "service", "bucket_start",
                                           F.when(F.col("anomalous"), "critical").otherwise("ok").alias("state"))))


_SPANS = "(SELECT DISTINCT ON (span_id) *, time_bucket(INTERVAL 1 MINUTE, ts) AS bucket_start FROM spans)"

LATENCY_PERCENTILES_SQL = f"""
SELECT service, env, bucket_start, count(*)::BIGINT AS requests,
       quantile_cont(duration_s, 0.95) AS p95, quantile_cont(duration_s, 0.99) AS p99
FROM {_SPANS} GROUP BY service, env, bucket_start
"""

REQUEST_COUNTS_SQL = f"""
SELECT service, env, bucket_start, count(*)::BIGINT AS hits, count_if(is_error)::BIGINT AS errors
FROM {_SPANS} GROUP BY service, env, bucket_start
"""

SERVICE_MAP_SQL = """
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans)
SELECT c.service AS upstream, p.service AS downstream, count(*)::BIGINT AS calls
FROM s c JOIN s p ON c.parent_span_id = p.span_id AND c.trace_id = p.trace_id
WHERE c.env = 'prod' AND c.service <> p.service GROUP BY ALL
"""

LATENCY_MONITOR_SQL = f"""
WITH p AS (SELECT service, bucket_start, p95 FROM ({LATENCY_PERCENTILES_SQL}) WHERE env = 'prod')
SELECT a.service, a.bucket_start, avg(b.p95) AS value,
       CASE WHEN avg(b.p95) > 1.5 THEN 'critical' WHEN avg(b.p95) > 1.0 THEN 'warning' ELSE 'ok' END AS state
FROM p a JOIN p b ON a.service = b.service AND b.bucket_start BETWEEN a.bucket_start - INTERVAL 9 MINUTE
                                                                 AND a.bucket_start
GROUP BY a.service, a.bucket_start
"""

ERROR_RATE_MONITOR_SQL = f"""
WITH c AS (SELECT service, bucket_start, hits, errors FROM ({REQUEST_COUNTS_SQL}) WHERE env = 'prod')
SELECT a.service, a.bucket_start, sum(b.errors)::BIGINT AS errors, sum(b.hits)::BIGINT AS hits,
       sum(b.errors) / sum(b.hits) AS rate,
       CASE WHEN sum(b.errors) / sum(b.hits) > 0.05 THEN 'critical' ELSE 'ok' END AS state
FROM c a JOIN c b ON a.service = b.service AND b.bucket_start BETWEEN a.bucket_start - INTERVAL 4 MINUTE
                                                                 AND a.bucket_start
GROUP BY a.service, a.bucket_start
"""

THROUGHPUT_MONITOR_SQL = f"""
WITH c AS (SELECT service, bucket_start, hits FROM ({REQUEST_COUNTS_SQL}) WHERE env = 'prod'),
g AS (SELECT service, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 MINUTE)) AS bucket_start
      FROM c GROUP BY service),
f AS (SELECT g.service, g.bucket_start, coalesce(c.hits, 0) AS hits FROM g LEFT JOIN c USING (service, bucket_start)),
s AS (SELECT a.service, a.bucket_start, a.hits, count(b.hits) AS n, avg(b.hits) AS m, stddev_samp(b.hits) AS sd
      FROM f a LEFT JOIN f b ON a.service = b.service AND b.bucket_start >= a.bucket_start - INTERVAL 4 HOUR
                             AND b.bucket_start < a.bucket_start
      GROUP BY a.service, a.bucket_start, a.hits)
SELECT service, bucket_start, hits, CASE WHEN n >= 2 THEN m END AS expected_mean,
       CASE WHEN n >= 2 THEN sd END AS expected_std,
       coalesce(n >= 2 AND (hits < m - 2 * sd OR hits > m + 2 * sd), false) AS anomalous
FROM s
"""
