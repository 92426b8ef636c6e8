"""The incident job: detect, correlate, rank, decide and store.

Raw metrics and logs are validated, turned into signals by the detectors,
grouped into incidents over the service graph, and every incident state is
matched against the rule book to plan remediations. Intermediate tables that
several outputs reuse (the assigned signals, the bounded reachability table)
are checkpointed to the shared checkpoint folder, which cuts their lineage
and keeps the Python scans from running twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.operators import incidents as inc
from opsbeam.operators import metrics, remediation, templates, traces
from opsbeam.operators.graph import upstream_pairs
from opsbeam.plans import detection
from opsbeam.session import checkpoint_dir, work_dir
from opsbeam.sources.ingest import validate_log_lines, validate_metric_points
from opsbeam.sources.store import (append_new_keys, complete_versions, current_version, next_version, path_exists,
                                   read_version, write_version)
from opsbeam.sources.tables import read_table

ROOT_CAUSE_HOPS = 3
INCIDENT_COLUMNS = ["incident_id", "severity", "entities", "probable_root_cause", "opened_at", "last_seen_at",
                    "signal_count"]


def detector_signals(points: DataFrame | None, lines: DataFrame | None,
                     extra: DataFrame | None = None, features: list[str] | None = None) -> DataFrame:
    """The union of all detector signals in the common signal schema.

    ``points`` and ``lines`` are validated inputs; ``extra`` holds signals from
    outside detectors; ``features`` turns on the multivariate detector.
    """
    parts = []
    if points is not None:
        parts.append(metrics.metric_signals(metrics.ewma_anomalies(points)))
        if features:
            from opsbeam.plans.forest import multivariate_signals_from_points
            parts.append(multivariate_signals_from_points(points, features))
    if lines is not None:
        parts.append(templates.log_signals(templates.mine_templates(lines)))
    if extra is not None:
        parts.append(extra.select(*inc.SIGNAL_COLUMNS))
    out = parts[0].select(*inc.SIGNAL_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*inc.SIGNAL_COLUMNS))
    return out


@dataclass
class IncidentState:
    """Everything derived from one set of signals over one graph."""

    assigned: DataFrame
    upstream: DataFrame

    def summary(self) -> DataFrame:
        return inc.summarize_incidents(self.assigned, self.upstream)

    def with_status(self, as_of=None) -> DataFrame:
        as_of = as_of if as_of is not None else inc.latest_signal_time(self.assigned)
        return inc.close_stale(self.summary(), as_of)

    def timeline(self) -> DataFrame:
        return inc.incident_timeline(self.assigned, self.upstream)

    def matches(self, rules: DataFrame) -> DataFrame:
        return remediation.match_rules(inc.incident_states(self.assigned, self.upstream), rules)

    def firings(self, rules: DataFrame) -> DataFrame:
        return remediation.apply_cooldown(self.matches(rules))

    def records(self, rules: DataFrame, dry_run: bool = True) -> DataFrame:
        return remediation.plan_actions(self.firings(rules), dry_run=dry_run)


def correlate(signals: DataFrame, edges: DataFrame, window_s: int = 120, close_after_s: int = 300,
              max_hops: int = 2) -> IncidentState:
    spark = signals.sparkSession
    checkpoint_dir(spark)
    # Assignment reads the signals twice (members and the ordered scan); the
    # detectors behind them are Python scans, so they run once, here.
    signals = signals.checkpoint()
    walk = upstream_pairs(edges, max(ROOT_CAUSE_HOPS, max_hops)).checkpoint()
    upstream = walk.filter(F.col("hops") <= ROOT_CAUSE_HOPS)
    assigned = inc.assign_incidents(signals, edges, window_s, close_after_s, max_hops, upstream=walk).checkpoint()
    return IncidentState(assigned, upstream)


def _inputs(spark: SparkSession, data_dir: str, metrics_on: bool = True, logs_on: bool = True):
    points = validate_metric_points(read_table(spark, data_dir, "metric_points"))[0] if metrics_on else None
    lines = validate_log_lines(read_table(spark, data_dir, "log_lines"))[0] if logs_on else None
    return points, lines


def incident_state(spark: SparkSession, data_dir: str, metrics_on: bool = True, logs_on: bool = True,
                   features: list[str] | None = None) -> IncidentState:
    points, lines = _inputs(spark, data_dir, metrics_on, logs_on)
    signals = detector_signals(points, lines, features=features)
    return correlate(signals, read_table(spark, data_dir, "service_edges"))


def correlate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.correlate_signals(incident_state(spark, data_dir).assigned)


def summarize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_state(spark, data_dir).summary()


def rank_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    st = incident_state(spark, data_dir)
    return inc.rank_root_causes(st.assigned, st.upstream)


def close_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_state(spark, data_dir).with_status().select("incident_id", "last_seen_at", "status")


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_state(spark, data_dir).timeline().select(*inc.TIMELINE_COLUMNS)


def list_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = incident_state(spark, data_dir).with_status()
    return inc.list_incidents(incidents, None, 100).select(*INCIDENT_COLUMNS, "status")


def metric_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents formed by metric anomalies alone, with their probable root cause."""
    return incident_state(spark, data_dir, logs_on=False).summary().select(*INCIDENT_COLUMNS)


def log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents formed by rare error log patterns alone, with their probable root cause."""
    return incident_state(spark, data_dir, metrics_on=False).summary().select(*INCIDENT_COLUMNS)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "remediation_rules")


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_state(spark, data_dir).matches(_rules(spark, data_dir)).select(*remediation.MATCH_COLUMNS)


def apply_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_state(spark, data_dir).firings(_rules(spark, data_dir)).select(*remediation.COOLDOWN_COLUMNS)


def plan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_state(spark, data_dir).records(_rules(spark, data_dir))


def remediation_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The decision job: writes the remediation audit table and returns it."""
    out_dir = out_dir or work_dir(spark, "remediation_plan")
    records = incident_state(spark, data_dir).records(_rules(spark, data_dir))
    return append_new_keys(records, f"{out_dir}/remediations", ["incident_id", "rule_name", "executed_at"])


def incident_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery-time report: per root-cause service and day, time to quiet and to a first planned action."""
    st = incident_state(spark, data_dir)
    return inc.recovery_times(st.summary(), st.records(_rules(spark, data_dir)))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that each incident touched, from the traces of the same time."""
    return traces.incident_impact(incident_state(spark, data_dir).summary(), read_table(spark, data_dir, "spans"))


def try_rules(spark: SparkSession, data_dir: str, proposed: DataFrame) -> DataFrame:
    """What a proposed rule book would have done at past incidents, against the present one. Nothing is stored."""
    st = incident_state(spark, data_dir)
    plans = (remediation.plan_actions(st.firings(rules), carry=["kind", "seq"]) for rules in (_rules(spark, data_dir), proposed))
    return remediation.compare_plans(*plans)


def incident_details(spark: SparkSession, data_dir: str) -> DataFrame:
    st = incident_state(spark, data_dir)
    records = st.records(_rules(spark, data_dir))
    return inc.incident_details(st.with_status(), st.assigned, records)


def run_incident_job(spark: SparkSession, raw_points: DataFrame | None, raw_lines: DataFrame | None,
                     edges: DataFrame, rules: DataFrame, out_dir: str, extra_signals: DataFrame | None = None,
                     features: list[str] | None = None) -> DataFrame:
    """The whole incident job over raw inputs, writing every table under ``out_dir``.

    Raw rows are validated and appended by ``seq`` (invalid rows go to quarantine
    tables). Detection goes on from what the last finished run stored and scans
    only keys with new rows, from the time of these on (see ``plans.detection``);
    signals, few against the input, are then correlated again. So the result
    depends neither on how rows are split into runs nor on where a run stopped.
    The multivariate detector, which ``features`` turns on, scans all points.

    The signal table (with incident ids), the incident table and the remediation
    audit table are written as new versions. Edges and outside signals are stored
    too and kept in runs that don't pass them. Returns the stored incident table.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    version = next_version(spark, out_dir, "signals", "remediations", "incidents", *(
        f"{d}_{what}" for d in ("metric", "log") for what in ("signals", "states")))
    finished = complete_versions(spark, out_dir, "incidents")
    done = finished[-1] if finished else None
    parts, points = [], None
    for raw, validate, table, detector in ((raw_points, validate_metric_points, "metrics", detection.metric_detector()),
                                           (raw_lines, validate_log_lines, "logs", detection.log_detector())):
        path = f"{out_dir}/{table}"
        if raw is not None:
            valid, bad = validate(raw)
            append_new_keys(bad, f"{out_dir}/quarantine_{table}", ["seq"], by="seq")
            stored = append_new_keys(valid, path, ["seq"], by="seq", run=version)
        elif path_exists(spark, path):
            stored = spark.read.parquet(path)
        else:
            continue
        known = done if path_exists(spark, f"{out_dir}/{detector.name}_states") else None
        fresh = stored.filter(F.col("run") > (known or 0))
        parts.append(detection.detect_new(stored, fresh, detector, out_dir, known, version))
        points = stored if table == "metrics" else points
    edges = append_new_keys(edges.filter("upstream is not null and downstream is not null"), f"{out_dir}/edges",
                            ["upstream", "downstream"])
    outside = f"{out_dir}/outside_signals"
    if extra_signals is not None:
        parts.append(append_new_keys(extra_signals.select(*inc.SIGNAL_COLUMNS), outside, ["kind", "seq"]))
    elif path_exists(spark, outside):
        parts.append(spark.read.parquet(outside))
    if features and points is not None:
        from opsbeam.plans.forest import multivariate_signals_from_points
        parts.append(multivariate_signals_from_points(points, features))
    signals = parts[0].select(*inc.SIGNAL_COLUMNS)
    for part in parts[1:]:
        signals = signals.unionByName(part.select(*inc.SIGNAL_COLUMNS))
    st = correlate(signals, edges)
    write_version(st.assigned.select(*inc.SIGNAL_COLUMNS, "incident_id"), out_dir, "signals", version)
    records = write_version(st.records(rules), out_dir, "remediations", version)
    planned = records.groupBy("incident_id").agg(F.count(F.lit(1)).alias("actions_planned"))
    incidents = (st.with_status().join(planned, "incident_id", "left")
                 .withColumn("actions_planned", F.coalesce(F.col("actions_planned"), F.lit(0)).cast("long"))
                 .select("incident_id", "status", "severity", "entities", "probable_root_cause", "opened_at",
                         "last_seen_at", "signal_count", "actions_planned"))
    return write_version(incidents, out_dir, "incidents", version)


def changed_incidents(spark: SparkSession, out_dir: str) -> DataFrame:
    """How the last finished run changed the incident table: rows that it ``opened``, ``changed`` or ``removed``.

    Each has the incident as it is now, a removed one as it was.
    """
    *_, before, after = (None, None, *complete_versions(spark, out_dir, "incidents"))
    if after is None:
        raise ValueError(f"no incidents are stored in {out_dir}")
    new = read_version(spark, out_dir, "incidents", after)
    old = read_version(spark, out_dir, "incidents", before) if before else new.limit(0)
    columns = [c for c in new.columns if c != "incident_id"]
    old = old.select("incident_id", F.struct(*columns).alias("old"))
    both = new.select("incident_id", F.struct(*columns).alias("new")).join(old, "incident_id", "full")
    change = F.when(F.col("old").isNull(), "opened").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.filter(~F.col("old").eqNullSafe(F.col("new")))
            .select("incident_id", change.alias("change"), F.coalesce("new", "old").alias("row"))
            .select("incident_id", "change", "row.*"))


def stored_incidents(spark: SparkSession, out_dir: str, status: str | None = None, limit: int = 100) -> DataFrame:
    """The most recently active incidents that the last finished job run stored."""
    return inc.list_incidents(read_version(spark, out_dir, "incidents"), status, limit)


def fetch_incidents(spark: SparkSession, out_dir: str, ids: DataFrame) -> DataFrame:
    """Stored incidents by id, with their signals and planned actions nested inside.

    ``ids`` has a column ``incident_id``. One row per distinct id, ``found`` or not; an
    unknown id has NULL in all other columns. Nothing is detected again.
    """
    version = current_version(spark, out_dir, "incidents")
    ids = ids.select("incident_id").distinct()
    incidents, signals, records = (read_version(spark, out_dir, name, version).join(ids, "incident_id", "left_semi")
                                   for name in ("incidents", "signals", "remediations"))
    signals = (signals.withColumn("ts_us", F.unix_micros("ts")).withColumn("kind_rank", inc.kind_rank(F.col("kind"))))
    details = inc.incident_details(incidents, signals, records)
    return ids.join(details.withColumn("found", F.lit(True)), "incident_id", "left").select(
        "incident_id", F.coalesce("found", F.lit(False)).alias("found"), "status", "severity", "probable_root_cause",
        "signals", "remediations")


def incident_detection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "incident_detection")
    return run_incident_job(spark, read_table(spark, data_dir, "metric_points"),
                            read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "service_edges"),
                            read_table(spark, data_dir, "remediation_rules"), out_dir)
