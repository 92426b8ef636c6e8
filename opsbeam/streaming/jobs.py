"""Streaming twins of the stateful operators.

Each builder takes a raw streaming DataFrame (read with the table's fixed
schema) and returns named streaming DataFrames: the results, and side tables
for rejected rows. Results equal the batch operator over the accepted rows
because each key's rows reach the same step function in the same order (see
``ordered_release``). ``run_streams`` writes them to Parquet folders whose
checkpoints make every output exactly-once across stops and restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsbeam.functions.text import classify_severity, mask_variables, tokenize
from opsbeam.operators import fleet, forest, logs, metrics, templates
from opsbeam.operators.features import DEFAULT_FEATURES
from opsbeam.operators.scan import cooldown_step
from opsbeam.sources.ingest import (LOG_COLUMNS, METRIC_COLUMNS, delivered, log_reject_reason,
                                    metric_reject_reason)
from opsbeam.sources.tables import SCHEMAS
from opsbeam.streaming.ordered import (CLOCK, EMITTED, HEARTBEAT, Released, ReleaseJob, batch_step, keep, mark_heartbeats,
                                       ordered_release)

US = 1_000_000
# Acceptance window of streamed metric and log rows, relative to their ingest time.
ACCEPT_LATE_S = 6 * 3600
ACCEPT_FUTURE_S = 5 * 60

# Tables written by the detector streams with ``progress``.
ANOMALY_OUTPUT_SCHEMA = ("seq long, entity string, metric string, ts timestamp, value double, baseline_mean double, "
                         "baseline_std double, z_score double, severity string, emitted_us long")
TEMPLATE_OUTPUT_SCHEMA = ("seq long, entity string, ts timestamp, template_id long, template string, "
                          "occurrence_count long, is_new_template boolean, severity string, emitted_us long")


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int = 1,
                fmt: str = "parquet", control: bool = False) -> DataFrame:
    """A file stream of one table with its fixed schema, from Parquet files or JSON-lines payloads.

    ``control`` adds the text column of that name, by which metric points can
    reset their series (see ``stream_ewma``).

    JSON fields that fail to parse arrive as NULL, so the acceptance split
    sends such rows to the invalid side table.
    """
    schema = StructType([*SCHEMAS[table].fields, *[StructField("control", StringType())] * control])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt != "parquet":
        raise ValueError(f"unsupported stream format: {fmt}")
    return reader.parquet(path)


def stream_ingest(raw: DataFrame, table: str) -> dict[str, DataFrame]:
    """Typed rows and rejected rows of a streamed raw table, each ``seq`` once however late it comes again.

    ``table`` is ``metric_points`` or ``log_lines``. Results equal those of the batch
    ingest over all rows. The state holds every ``seq``, as any may be delivered again.
    """
    reason, columns = {"metric_points": (metric_reject_reason, METRIC_COLUMNS),
                       "log_lines": (log_reject_reason, LOG_COLUMNS)}[table]
    tagged = raw.filter(F.col("seq").isNotNull()).withColumn("reason", reason(raw))
    return {f"{table}_typed": delivered(tagged, columns).dropDuplicates(["seq"]),
            f"{table}_rejected": tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"])}


def _ingest_accept(raw: DataFrame, reason: Callable[[DataFrame], Column], columns: list[str]) -> dict:
    """Split raw metric or log rows into accepted, late-or-future and invalid streams.

    A row is accepted when its event time (after defaulting) lies within
    [received_at - 6 h, received_at + 5 min]. Rows without ``seq`` are
    heartbeats: every row with an event time before theirs has been delivered.
    """
    w = mark_heartbeats(raw, "received_at", "seq")
    tagged = (w.withColumn("reason", reason(w))
              .withColumn("ts_defaulted", F.col("ts").isNull())
              .withColumn("ts", F.coalesce(F.col("ts"), F.col("received_at"))))
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    in_bounds = (lag <= ACCEPT_LATE_S * US) & (lag >= -ACCEPT_FUTURE_S * US)
    data = ~F.col(HEARTBEAT)
    return {
        "accepted": tagged.filter(keep(F.col("reason").isNull() & in_bounds)).select(*columns, CLOCK, HEARTBEAT),
        "late": tagged.filter(data & F.col("reason").isNull() & ~in_bounds).drop("reason", HEARTBEAT, CLOCK)
                      .dropDuplicates(["seq"]),
        "invalid": tagged.filter(data & F.col("reason").isNotNull()).drop(HEARTBEAT, CLOCK)
                         .dropDuplicates(["seq"]),
    }


def stream_ewma(raw: DataFrame, progress: bool = False, **params) -> dict[str, DataFrame]:
    """Moving-baseline anomalies of streamed metric points, final when emitted.

    An optional ``control`` column holding ``reset`` restarts a series' warm-up
    at that point. With ``progress`` the anomalies carry ``emitted_us`` and
    progress rows (NULL ``seq``) for a downstream stream (see ``ordered_release``).
    """
    parts = _ingest_accept(raw, metric_reject_reason, ["seq", "entity", "metric", "value", "ts"]
                           + (["control"] if "control" in raw.columns else []))
    acc = parts["accepted"]
    cols = ["seq", "entity", "metric", "value", F.unix_micros("ts").alias("ts_us"), CLOCK, HEARTBEAT]
    if "control" in acc.columns:
        cols.append("control")
    step = metrics._ewma_step(params.get("alpha", 0.1), params.get("warmup", 20), params.get("warn", 3.0),
                              params.get("crit", 5.0), params.get("min_std", 1e-6), params.get("damping", 0.1), True)
    scored = ordered_release(acc.select(*cols), ["entity", "metric"], ["ts_us", "seq"],
                             metrics.ANOMALY_SCHEMA, batch_step(step), dedupe="seq", progress=progress)
    parts["anomalies"] = scored.then(lambda rows: rows.select(
        "seq", "entity", "metric", F.timestamp_micros("ts_us").alias("ts"), "value", "baseline_mean", "baseline_std",
        "z_score", "severity", *([EMITTED] if progress else [])))
    del parts["accepted"]
    return parts


def stream_templates(raw: DataFrame, threshold: float = 0.5, progress: bool = False) -> dict[str, DataFrame]:
    """Each streamed log line's template as of that line, mined fleet-wide in (ts, seq) order."""
    parts = _ingest_accept(raw, log_reject_reason, ["seq", "entity", "message", "ts"])
    acc = parts.pop("accepted")
    prepared = acc.select("seq", "entity", F.unix_micros("ts").alias("ts_us"), CLOCK, HEARTBEAT,
                          tokenize(mask_variables(F.col("message"))).alias("tokens"),
                          classify_severity(F.col("message")).alias("severity"))
    prepared = prepared.select("*", F.size("tokens").alias("n_tokens"), *templates.coded(F.col("tokens")),
                               F.when(~F.col(HEARTBEAT), F.coalesce(F.get(F.col("tokens"), 0), F.lit("")))
                               .alias("first_token")).drop("tokens")
    mined = ordered_release(prepared, ["n_tokens", "first_token"], ["ts_us", "seq"],
                            templates.TEMPLATE_SCHEMA, batch_step(templates._mine_bucket(threshold)), dedupe="seq",
                            progress=progress)
    parts["templates"] = mined.then(lambda rows: rows.select(
        "seq", "entity", F.timestamp_micros("ts_us").alias("ts"), "template_id", "template", "occurrence_count",
        "is_new_template", "severity", *([EMITTED] if progress else [])))
    return parts


def _uptime_step(key, state, rows: pd.DataFrame):
    prev = True if state is None else state
    out_idx, events = [], []
    for i, r in enumerate(rows["reachable"].tolist()):
        if r != prev:
            out_idx.append(i)
            events.append("recovered" if r else "down")
        prev = r
    sel = rows.iloc[out_idx]
    return prev, pd.DataFrame({"server": sel["server"].to_numpy(), "ts_us": sel["ts_us"].to_numpy(dtype=np.int64),
                               "seq": sel["seq"].to_numpy(dtype=np.int64), "event": events})


def stream_uptime(raw: DataFrame) -> dict[str, DataFrame]:
    """Down and recovery transitions of streamed health probes.

    Probes may arrive in any order; each counts once a heartbeat has passed it.
    """
    w = mark_heartbeats(raw, "ts", "seq").filter(keep(F.col("reachable").isNotNull()))
    probes = w.select("server", "seq", "reachable", CLOCK, F.unix_micros("ts").alias("ts_us"), HEARTBEAT)
    out = ordered_release(probes, ["server"], ["ts_us", "seq"],
                          "server string, ts_us long, seq long, event string", batch_step(_uptime_step), dedupe="seq")
    return {"transitions": out.then(lambda rows: rows.select("server", F.timestamp_micros("ts_us").alias("ts"), "seq",
                                                             "event"))}


def stream_scaling_decisions(raw: DataFrame, cooldown_s: int = 60) -> dict[str, DataFrame]:
    """Applied scaling changes of streamed autoscaler ticks, honouring the per-queue cooldown."""
    w = mark_heartbeats(raw, "ts", "seq")
    cap = fleet.capacity_columns(w).filter(keep(F.col("direction").isin("up", "down")))
    rows = cap.select("queue", "seq", CLOCK, F.unix_micros("ts").alias("ts_us"), HEARTBEAT,
                      F.col("current_replicas").alias("from_replicas"), F.col("desired").alias("to_replicas"),
                      "direction", F.lit(cooldown_s * US).alias("cooldown_us"))
    schema = ("queue string, seq long, ts_us long, from_replicas int, to_replicas int, direction string, "
              "cooldown_us long")
    out = ordered_release(rows, ["queue"], ["ts_us", "seq"], schema,
                          batch_step(cooldown_step("ts_us", "cooldown_us")), dedupe="seq")
    return {"decisions": out.then(lambda rows: rows.select(
        "queue", F.timestamp_micros("ts_us").alias("ts"), "seq", "from_replicas", "to_replicas", "direction"))}


class VolumeState:
    """Open step ends of one container with their line counts."""

    def __init__(self):
        self.counts: dict[int, int] = {}


def _volume_step(first_us: int, last_us: int, range_us: int, step_us: int, threshold: int):
    n_steps = range_us // step_us

    def step(key, state, rows: pd.DataFrame, wm_us: int):
        st = state if state is not None else VolumeState()
        if len(rows):
            ts = rows["ts_us"].to_numpy(dtype=np.int64)
            first = -((-ts) // step_us) * step_us
            for start, lines in zip(*(x.tolist() for x in np.unique(first, return_counts=True))):
                for e in range(start, start + n_steps * step_us, step_us):
                    if first_us <= e <= last_us:
                        st.counts[e] = st.counts.get(e, 0) + lines
        done = sorted(e for e in st.counts if e < wm_us)
        out = pd.DataFrame({"container": [key[0]] * len(done), "step_us": np.array(done, dtype=np.int64),
                            "lines": np.array([st.counts[e] for e in done], dtype=np.int64)})
        for e in done:
            del st.counts[e]
        out["over_threshold"] = out["lines"] >= threshold
        return st, out
    return step


def stream_log_volume(raw: DataFrame, first_end: dt.datetime, last_end: dt.datetime, range_s: int = 3600,
                      step_s: int = 300, threshold: int = 80) -> dict[str, DataFrame]:
    """Lines per container over a trailing range at each step end, one final row per step end."""
    parts = _ingest_accept(raw, log_reject_reason, ["seq", "entity", "job", "message", "ts"])
    acc = parts.pop("accepted")
    noisy = (F.col("job") == logs.APP_JOB) & F.col("message").rlike(logs.NOISY_CONTAINERS)
    shipped = logs.extract_labels(acc.filter(keep((F.col("job") == logs.APP_JOB) & ~noisy)))
    rows = shipped.select("container", "seq", F.unix_micros("ts").alias("ts_us"), CLOCK, HEARTBEAT)
    first_us = int(first_end.timestamp() * US)
    last_us = int(last_end.timestamp() * US)
    out = ordered_release(rows, ["container"], ["ts_us", "seq"],
                          "container string, step_us long, lines long, over_threshold boolean",
                          _volume_step(first_us, last_us, range_s * US, step_s * US, threshold), dedupe="seq")
    parts["volume"] = out.then(lambda counts: counts.select(
        "container", F.timestamp_micros("step_us").alias("step_end"), "lines", "over_threshold"))
    return parts


class MonitorState:
    """Open minute buckets of one service, recent closed buckets and the alert episode."""

    def __init__(self):
        self.buckets: dict[int, list] = {}
        self.history: list[tuple[int, float, int, int]] = []
        self.prev_alert = False
        self.last_notified: int | None = None


def _monitor_step(lookback_latency_us: int, lookback_errors_us: int, warn: float, crit: float,
                  error_crit: float, renotify_us: int, bucket_us: int):
    def step(key, state, rows: pd.DataFrame, wm_us: int):
        st = state if state is not None else MonitorState()
        if len(rows):
            ts = rows["ts_us"].to_numpy(dtype=np.int64)
            b = ts - ts % bucket_us
            for bk, d, e in zip(b.tolist(), rows["duration_s"].tolist(), rows["is_error"].tolist()):
                st.buckets.setdefault(bk, []).append((d, bool(e)))
        out = []
        for bk in sorted(k for k in st.buckets if k + bucket_us <= wm_us):
            spans = st.buckets.pop(bk)
            durations = np.array([d for d, _ in spans], dtype=np.float64)
            p95 = float(np.percentile(durations, 95))
            hits, errors = len(spans), sum(1 for _, e in spans if e)
            st.history = [h for h in st.history if h[0] >= bk - max(lookback_latency_us, lookback_errors_us)]
            st.history.append((bk, p95, hits, errors))
            lat = [h[1] for h in st.history if h[0] >= bk - lookback_latency_us]
            value = sum(lat) / len(lat)
            lat_state = "critical" if value > crit else ("warning" if value > warn else "ok")
            recent = [h for h in st.history if h[0] >= bk - lookback_errors_us]
            rate = sum(h[3] for h in recent) / sum(h[2] for h in recent)
            err_state = "critical" if rate > error_crit else "ok"
            out.append(("state", "latency", bk, lat_state))
            out.append(("state", "error_rate", bk, err_state))
            alerting = lat_state == "critical"
            if alerting and not st.prev_alert:
                out.append(("notification", "latency", bk, "alert"))
                st.last_notified = bk
            elif alerting and bk - st.last_notified >= renotify_us:
                out.append(("notification", "latency", bk, "renotify"))
                st.last_notified = bk
            st.prev_alert = alerting
        frame = pd.DataFrame(out, columns=["kind", "monitor", "bucket_us", "value"])
        frame["service"] = key[0]
        return st, frame
    return step


def stream_request_monitors(raw: DataFrame, env: str = "prod", warn: float = 1.0,
                            crit: float = 1.5, error_crit: float = 0.05, renotify_s: int = 1800) -> dict[str, DataFrame]:
    """Latency and error-rate monitor states per service minute, and latency notifications.

    Spans may arrive in any order; repeated spans count once. A minute is
    evaluated once a heartbeat has passed its end.
    """
    w = mark_heartbeats(raw, "ts", "span_id").filter(keep(F.col("env") == env))
    rows = w.select("service", "span_id", CLOCK, F.unix_micros("ts").alias("ts_us"), "duration_s", "is_error",
                    HEARTBEAT)
    minute = 60 * US
    out = ordered_release(
        rows, ["service"], ["ts_us", "span_id"],
        "kind string, monitor string, bucket_us long, value string, service string",
        _monitor_step(9 * minute, 4 * minute, warn, crit, error_crit, renotify_s * US, minute), dedupe="span_id")
    start = F.timestamp_micros("bucket_us").alias("bucket_start")
    states = out.then(lambda found: found.filter("kind = 'state'").select(
        "monitor", "service", start, F.col("value").alias("state")))
    notes = out.then(lambda found: found.filter("kind = 'notification'").select(
        "service", start, F.col("value").alias("reason")))
    return {"states": states, "notifications": notes}


FOREST_RUN_SCHEMA = "entity string, number long, start int, seq array<long>, ts_us array<long>, vectors array<double>"


class ForestState:
    """One entity's latest feature values, its count of vectors and the last of them."""

    def __init__(self, dims: int):
        self.latest = np.full(dims, np.nan)
        self.n = 0
        self.recent = np.empty((0, dims))


def _vector_runs_step(features: list[str], window: int, min_fit: int, retrain: int):
    """Cuts an entity's new vectors into runs that can be scored apart, each with the vectors that train it."""
    size = forest.block_size(window, retrain)
    lead = window + retrain - 1

    def step(key, state, rows: pd.DataFrame):
        st = state if state is not None else ForestState(len(features))
        metric = rows["metric"].to_numpy(dtype=object)
        value = rows["value"].to_numpy(dtype=np.float64)
        latest = pd.DataFrame({i: np.where(metric == f, value, np.nan) for i, f in enumerate(features)})
        latest = latest.ffill().fillna(dict(enumerate(st.latest))).to_numpy()
        st.latest = latest[-1].copy()
        complete = ~np.isnan(latest).any(axis=1)
        seq, ts_us = (rows[c].to_numpy(dtype=np.int64)[complete] for c in ("seq", "ts_us"))
        known = len(st.recent)
        vectors = np.vstack([st.recent, latest[complete]])
        runs = []
        start = 0
        while start < len(seq):
            # runs end where an epoch does
            end = min(start + size - (st.n + 1 + start - min_fit) % size, len(seq))
            low = max(known + start - lead, 0)
            runs.append((key[0], st.n + 1 + low - known, known + start - low, seq[start:end], ts_us[start:end],
                         vectors[low: known + end].ravel()))
            start = end
        st.n += len(seq)
        st.recent = vectors[-lead:].copy()
        return st, pd.DataFrame(runs, columns=["entity", "number", "start", "seq", "ts_us", "vectors"])
    return step


def stream_forest(raw: DataFrame, features=DEFAULT_FEATURES, window: int = 200, min_fit: int = 30,
                  retrain: int = 50, contamination: float = 0.05, trees: int = 100, seed: int = 42,
                  subsample: int = 256) -> dict[str, DataFrame]:
    """Isolation-forest outliers of streamed metric points, per entity, as the points are released.

    Accepted points (the rule of ``stream_ewma``) reach each entity in (ts,
    seq) order. The entity keeps its latest value per feature, its last
    ``window`` vectors and the training window of the current epoch; it refits
    at the same observations as the batch detector and scores each vector
    with the forest of its epoch, grown again from the stored training window
    and the epoch's seed, so the result equals the batch detector's.
    """
    features = list(features)
    parts = _ingest_accept(raw, metric_reject_reason, ["seq", "entity", "metric", "value", "ts"])
    acc = parts.pop("accepted")
    rows = acc.select("seq", "entity", "metric", "value", F.unix_micros("ts").alias("ts_us"), CLOCK,
                      HEARTBEAT)
    runs = ordered_release(rows, ["entity"], ["ts_us", "seq"], FOREST_RUN_SCHEMA,
                           batch_step(_vector_runs_step(features, window, min_fit, retrain)), dedupe="seq")
    outliers = forest.epoch_scorer(window, min_fit, retrain, contamination, trees, seed, subsample)

    def score(batches):
        for batch in batches:
            for r in batch.itertuples(index=False):
                found = outliers(r.entity, r.number, r.vectors.reshape(-1, len(features)), r.start)
                found["position"] -= r.start
                yield forest.outlier_rows(r.entity, r.seq, r.ts_us, found)

    def scored(found: DataFrame) -> DataFrame:
        # the runs are few bytes but much work each, so they are dealt out whatever their size
        tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = found.repartition(tasks, "entity", "number").mapInPandas(score, forest.FOREST_SCHEMA)
        return out.select("seq", "entity", F.timestamp_micros("ts_us").alias("ts"), "epoch", "score", "threshold")

    parts["outliers"] = runs.then(scored)
    return parts


def run_streams(streams: dict[str, DataFrame | Released], out_dir: str, checkpoint_root: str,
                available_now: bool = True) -> dict[str, str]:
    """Write each named stream under ``out_dir/<name>`` with its own checkpoint; wait for all.

    Results of the same release share one. With ``available_now`` the queries
    stop once the input present has been processed; running again with the same
    folders resumes where they stopped. Returns the paths to read the results from.
    """
    paths, writers, releases = {}, {}, {}
    for name, df in streams.items():
        paths[name] = f"{out_dir}/{name}"
        if isinstance(df, Released):
            releases.setdefault(id(df.release), {})[name] = df
        else:
            writers[name] = df.writeStream.format("parquet").option("path", paths[name]).outputMode("append")
    for results in releases.values():
        name, first = next(iter(results.items()))
        job = ReleaseJob(first.release, f"{checkpoint_root}/{name}_rows", {paths[n]: r for n, r in results.items()})
        writers[name] = first.release.rows.writeStream.foreachBatch(job.process)
        paths |= {n: f"{paths[n]}/v-*" for n in results}
    running = []
    for name, writer in writers.items():
        writer = writer.option("checkpointLocation", f"{checkpoint_root}/{name}")
        running.append((writer.trigger(availableNow=True) if available_now else writer).start())
    for q in running:
        q.awaitTermination()
    return paths
