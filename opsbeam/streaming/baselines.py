"""Moving baselines of streamed metric points with all state in tables, and resets by request.

Every micro-batch appends its points to a table of arrived points, cut by hour of event
time. Nothing is scored until a heartbeat says up to which time the input is complete.
Then the points between the last such time and this one are read back, each series goes
on from its stored baseline, and the anomalies, the changed baselines and the new time
are written as one version. So a batch costs what its own points and the released ones
cost, however many are waiting or how many series there are.

Reset requests are rows of ``entity`` and ``ts`` in a folder of Parquet files that may grow
at any time; a null entity means all. A request must arrive no later than its time. They
are looked up when points are released, so they reach series that start later too.

Spark runs a batch again if it was stopped midway. Appended points are counted once by
``seq``, and a version counts only once it is written to its end, so nothing is lost or
emitted twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.operators import metrics
from opsbeam.operators.scan import ordered_scan
from opsbeam.session import checkpoint_dir
from opsbeam.sources.ingest import metric_reject_reason
from opsbeam.sources.store import complete_versions, next_version, path_exists, version_path
from opsbeam.streaming.jobs import _ingest_accept
from opsbeam.streaming.ordered import CLOCK, HEARTBEAT

HOUR_US = 3_600_000_000
NEVER = -(1 << 62)  # before any time
MERGE_EVERY = 20  # versions, after which the baselines of all series are written together

REQUEST_SCHEMA = "entity string, ts timestamp"
_ARRIVED = "seq long, entity string, metric string, value double, ts_us long, hour long"
_BASELINE = "n long, warm array<double>, mean double, var double, since long"
_RELEASE = f"{metrics.ANOMALY_SCHEMA}, {_BASELINE}, batch long, complete_us long, version long"


def _scan_step(**params):
    """Scores a series whose first row may be its stored baseline; ``since`` is the last reset before a point."""
    score = metrics._ewma_step(*(params[k] for k in ("alpha", "warmup", "warn", "crit", "min_std", "damping")), True)

    def step(key, state, rows: pd.DataFrame):
        baseline, since = state if state is not None else (None, NEVER)
        if pd.isna(rows["seq"].iloc[0]):
            stored, rows = rows.iloc[0], rows.iloc[1:]
            baseline, since = metrics.SeriesState(), int(stored["since"])
            baseline.n, baseline.warm = int(stored["n"]), list(stored["warm"])
            baseline.mean, baseline.var = float(stored["mean"]), float(stored["var"])
        out = []
        for reset, piece in rows.groupby("since", sort=True):
            if reset != since:
                baseline, since = None, int(reset)
            baseline, flagged = score(key, baseline, piece.reset_index(drop=True))
            if flagged is not None:
                out.append(flagged)
        return (baseline, since), _framed(pd.concat(out)) if out else None

    def finish(key, state):
        baseline, since = state
        if baseline is None:
            return None
        last = {"entity": key[0], "metric": key[1], "n": baseline.n, "warm": baseline.warm if baseline.n < params["warmup"] else [],
                "mean": baseline.mean, "var": baseline.var, "since": since}
        return _framed(pd.DataFrame([last]))
    return step, finish


def _framed(rows: pd.DataFrame) -> pd.DataFrame:
    """Anomalies or baselines with the columns of both."""
    names = [c.split()[0] for c in f"{metrics.ANOMALY_SCHEMA}, {_BASELINE}".split(", ")]
    rows = rows.reindex(columns=names)
    for c in ("entity", "metric", "severity", "warm"):
        rows[c] = rows[c].astype(object).where(rows[c].notna(), None)
    return rows


class StoredBaselines:
    """The tables of one stream under ``root``; ``requests`` is the folder of reset requests."""

    def __init__(self, spark: SparkSession, root: str, requests: str, alpha: float = 0.1, warmup: int = 20,
                 warn: float = 3.0, crit: float = 5.0, min_std: float = 1e-6, damping: float = 0.1):
        metrics._check(alpha, warn, crit)
        checkpoint_dir(spark)
        self.spark, self.root, self.requests = spark, root, requests
        self.params = dict(alpha=alpha, warmup=warmup, warn=warn, crit=crit, min_std=min_std, damping=damping)

    def run(self, raw: DataFrame, available_now: bool = True) -> None:
        """Process a stream of raw ``metric_points``; rows without ``seq`` are heartbeats (``received_at``)."""
        writer = raw.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()

    def anomalies(self) -> DataFrame:
        """The rows of ``ewma_anomalies``, with every series cut at its resets."""
        return self._released().filter("severity is not null").select(
            "seq", "entity", "metric", F.timestamp_micros("ts_us").alias("ts"), "value", "baseline_mean", "baseline_std",
            "z_score", "severity")

    def side_table(self, name: str) -> DataFrame:
        """Rows that were not scored: ``late`` (or in the future), ``invalid``, and those ``behind`` a heartbeat."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _ARRIVED)
        return self.spark.read.parquet(path).dropDuplicates(["seq"])

    def _released(self, versions: list[int] | None = None) -> DataFrame:
        versions = complete_versions(self.spark, self.root, "released") if versions is None else versions
        if not versions:
            return self.spark.createDataFrame([], _RELEASE)
        return self.spark.read.schema(_RELEASE).parquet(*(version_path(self.root, "released", v) for v in versions))

    def _arrived(self, hours: Column) -> DataFrame:
        path = f"{self.root}/arrived"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _ARRIVED)
        return self.spark.read.schema(_ARRIVED).parquet(path).filter(hours)

    def process(self, batch: DataFrame, number: int) -> None:
        """Store one micro-batch, and score what it completes."""
        versions = complete_versions(self.spark, self.root, "released")
        last = self._released(versions[-1:]).filter("complete_us is not null").first() if versions else None
        if last and last.batch >= number:
            return
        complete = last.complete_us if last else NEVER
        batch = batch.persist()
        parts = _ingest_accept(batch, metric_reject_reason, ["seq", "entity", "metric", "value", "ts"])
        for name in ("late", "invalid"):
            parts[name].write.mode("append").parquet(f"{self.root}/{name}")
        ts_us = F.unix_micros("ts")
        points = parts["accepted"].filter(~F.col(HEARTBEAT)).select(
            "seq", "entity", "metric", "value", ts_us.alias("ts_us"), F.floor(ts_us / HOUR_US).alias("hour"))
        points.filter(F.col("ts_us") >= complete).write.mode("append").partitionBy("hour").parquet(f"{self.root}/arrived")
        behind = points.filter(F.col("ts_us") < complete)
        hours = [r.hour for r in behind.select("hour").distinct().collect()]  # those of some hours' delay
        if hours:
            scored = self._arrived(F.col("hour").isin(hours)).select("seq")
            behind.join(scored, "seq", "left_anti").write.mode("append").parquet(f"{self.root}/behind")
        beat = parts["accepted"].agg(F.unix_micros(F.max(CLOCK))).first()[0]
        batch.unpersist()
        if beat is not None and beat > complete:
            self._release(complete, beat, number, versions)

    def _release(self, start: int, end: int, number: int, versions: list[int]) -> None:
        """Score the points from ``start`` up to before ``end`` and write one version."""
        points = self._arrived((F.col("hour") >= start // HOUR_US) & (F.col("hour") <= end // HOUR_US)).filter(
            (F.col("ts_us") >= start) & (F.col("ts_us") < end)).drop("hour").dropDuplicates(["seq"])
        points = self._since(points, start, end).checkpoint()
        version = next_version(self.spark, self.root, "released")
        merge = version % MERGE_EVERY == 0
        full = [v for v in versions if v % MERGE_EVERY == 0][-1:]
        stored = (self._released([v for v in versions if not full or v >= full[0]]).filter("n is not null")
                  .groupBy("entity", "metric")
                  .agg(F.max_by(F.struct("n", "warm", "mean", "var", "since"), "version").alias("last"))
                  .select("entity", "metric", "last.*"))
        if not merge:
            stored = stored.join(points.select("entity", "metric").distinct(), ["entity", "metric"], "left_semi")
        rows = points.unionByName(stored, allowMissingColumns=True)
        step, finish = _scan_step(**self.params)
        scored = ordered_scan(rows, ["entity", "metric"], ["ts_us", "seq"],
                              f"{metrics.ANOMALY_SCHEMA}, {_BASELINE}", step, finish)
        done = self.spark.range(1).select(F.lit(number).cast("long").alias("batch"), F.lit(end).cast("long").alias("complete_us"))
        (scored.unionByName(done, allowMissingColumns=True).withColumn("version", F.lit(version).cast("long"))
         .write.mode("errorifexists").parquet(version_path(self.root, "released", version)))

    def _since(self, points: DataFrame, start: int, end: int) -> DataFrame:
        """Points with the time of the last reset at or before them, of their entity or of all."""
        if not path_exists(self.spark, self.requests):
            return points.withColumn("since", F.lit(NEVER))
        ts_us = F.unix_micros("ts")
        resets = (self.spark.read.schema(REQUEST_SCHEMA).parquet(self.requests).filter(ts_us < end)
                  .groupBy(F.col("entity").alias("of"))
                  .agg(F.max(F.when(ts_us < start, ts_us)).alias("before"),
                       F.collect_set(F.when(ts_us >= start, ts_us)).alias("within")))

        def last(before: Column, within: Column) -> Column:
            return F.greatest(F.coalesce(before, F.lit(NEVER)),
                              F.coalesce(F.array_max(F.filter(within, lambda r: r <= F.col("ts_us"))), F.lit(NEVER)))

        everyone = resets.filter("of is null").first()  # a time for each request since the last release
        points = points.join(resets, F.col("entity") == F.col("of"), "left").withColumn("since", last(F.col("before"), F.col("within")))
        if everyone:
            times = F.array(*map(F.lit, everyone.within)).cast("array<long>")
            points = points.withColumn("since", F.greatest("since", last(F.lit(everyone.before).cast("long"), times)))
        return points.drop("of", "before", "within")
