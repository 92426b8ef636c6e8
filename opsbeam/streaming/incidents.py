"""The incident job as a chain of streams.

The job runs as three queries joined by Parquet tables, each exactly-once
through its own checkpoint:

1. the metric and log detectors (``stream_ewma`` and ``stream_templates`` with
   ``progress``), whose outputs say up to which time they are complete;
2. ``stream_incidents``: signals from both detector tables, assigned to incidents per graph component in exact signal order;
   it writes, per signal, the incident as it stood after it, and an incident
   row whenever an incident changes or closes;
3. ``stream_cooldown``: the rule book over those per-signal rows, then the
   per (rule, root cause) cooldown, appended to the remediation audit table.

The service graph is read once into a profile table kept beside the
checkpoint, so it stays fixed for the checkpoint's life. Each entity carries
its component, its one-hop out- and in-sets (each including itself) and the
set it reaches within the root-cause hop bound. Two entities are related
within two hops exactly when one's out-set meets the other's in-set, so an
incident keeps the union of its members' sets instead of any pair table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsbeam.functions.text import SEVERITY_RANK
from opsbeam.operators import incidents as inc
from opsbeam.operators import metrics, remediation, templates
from opsbeam.operators.graph import distinct_edges, graph_nodes, upstream_pairs, weak_components
from opsbeam.operators.scan import cooldown_step
from opsbeam.streaming.ordered import (CLOCK, EMITTED, HEARTBEAT, SOURCE, Released, batch_step, keep, ordered_release,
                                       read_progressive)

US = 1_000_000
ROOT_CAUSE_HOPS = 3
PROFILE_SCHEMA = ("entity string, component string, out1 array<string>, in1 array<string>, "
                  "down array<string>")

TIMELINE_SCHEMA = (
    "rtype string, incident_id string, status string, kind string, seq long, entity string, ts_us long, "
    "kind_rank int, description string, severity string, entities array<string>, probable_root_cause string, "
    "opened_us long, last_seen_us long, signal_count long, seen_terms array<string>")


def graph_profile(edges: DataFrame) -> DataFrame:
    """Per graph node: component, one-hop out- and in-sets (with itself), and downstream reach."""
    e = distinct_edges(edges).filter(F.col("src") != F.col("dst"))
    nodes = graph_nodes(edges)
    out1 = e.groupBy(F.col("src").alias("entity")).agg(F.collect_set("dst").alias("o"))
    in1 = e.groupBy(F.col("dst").alias("entity")).agg(F.collect_set("src").alias("i"))
    down = (upstream_pairs(edges, ROOT_CAUSE_HOPS).filter(F.col("upstream") != F.col("downstream"))
            .groupBy(F.col("upstream").alias("entity")).agg(F.collect_set("downstream").alias("d")))
    comps = weak_components(edges).withColumnRenamed("node", "entity")
    empty = F.array().cast("array<string>")
    prof = (nodes.withColumnRenamed("node", "entity").join(comps, "entity", "left")
            .join(out1, "entity", "left").join(in1, "entity", "left").join(down, "entity", "left"))
    return prof.select(
        "entity", F.coalesce("component", "entity").alias("component"),
        F.array_union(F.array("entity"), F.coalesce("o", empty)).alias("out1"),
        F.array_union(F.array("entity"), F.coalesce("i", empty)).alias("in1"),
        F.coalesce("d", empty).alias("down"))


def fixed_profile(spark: SparkSession, edges: DataFrame, checkpoint_root: str) -> DataFrame:
    """The graph profile of the checkpoint: computed and stored on the first run, read afterwards."""
    from opsbeam.sources.store import path_exists
    path = f"{checkpoint_root}/graph_profile"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        graph_profile(edges).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class _Incident:
    __slots__ = ("id", "opened", "last", "count", "members", "outs", "ins", "above", "first", "reach", "root",
                 "worst", "seen")

    def __init__(self, iid: str, t: int):
        self.id = iid
        self.opened = t
        self.last = t
        self.count = 0
        self.members: set[str] = set()
        self.outs: set[str] = set()
        self.ins: set[str] = set()
        self.above: dict[str, list[str]] = {}  # the members upstream of an entity, itself a member or not
        self.first: dict[str, tuple] = {}
        self.reach: dict[str, int] = {}
        self.root: str | None = None
        self.worst: tuple[int, str] | None = None
        self.seen: set[str] = set()

    def add(self, entity: str, order: tuple, out1, in1, down, severity, description, terms) -> None:
        if entity not in self.members:
            self.first[entity] = order
            self.reach[entity] = sum(1 for d in down if d in self.members)
            grown = self.above.get(entity, [])
            for m in grown:
                self.reach[m] += 1
            for d in down:
                self.above.setdefault(d, []).append(entity)
            self.members.add(entity)
            # a member's reach only grows, so no other member can become the root now
            self.root = min((*grown, entity, *[self.root] * (self.root is not None)),
                            key=lambda m: (-self.reach[m], self.first[m], m))
            self.outs.update(out1)
            self.ins.update(in1)
        self.count += 1
        self.last = order[0]
        rank = SEVERITY_RANK.get(severity, 0)
        if self.worst is None or rank > self.worst[0]:
            self.worst = (rank, severity)
        if description is not None and terms:
            text = description.lower()
            self.seen.update(t for t in terms if t in text)

    def row(self, status: str) -> dict:
        return {"rtype": "incident", "incident_id": self.id, "status": status, "severity": self.worst[1],
                "entities": sorted(self.members), "probable_root_cause": self.root, "opened_us": self.opened,
                "last_seen_us": self.last, "signal_count": self.count}


def _assign_step(window_us: int, close_us: int, terms: list[str]):
    """Greedy assignment of one component's released signals, with incident rows for every change.

    The graph profile of an entity comes once, in a row before its signals, which has no ``kind``.

    Only incident rows list the members: on every signal of a large incident they would be its square.
    """
    columns = [f.split()[0] for f in TIMELINE_SCHEMA.split(", ")]

    def step(key, state, rows: pd.DataFrame, wm_us: int):
        open_, profiles = state if state is not None else ([], {})
        out: list[dict] = []
        touched: dict[str, _Incident] = {}
        if len(rows):
            for e, *sets in rows.loc[rows["out1"].notna(), ["entity", "out1", "in1", "down"]].itertuples(index=False, name=None):
                profiles[e] = [set(s) for s in sets]
            recs = rows.loc[rows["kind"].notna(), ["ts_us", "seq", "kind_rank", "kind", "entity", "severity",
                                                   "description"]].itertuples(index=False, name=None)
            lasts = -math.inf  # none closes up to this time
            for t, seq, krank, kind, e, sev, desc in recs:
                t, seq, krank = int(t), int(seq), int(krank)
                if t > lasts:
                    alive = []
                    for x in open_:
                        if t - x.last <= close_us:
                            alive.append(x)
                        else:
                            out.append(x.row("closed"))
                            touched.pop(x.id, None)
                    open_ = alive
                    lasts = min((x.last for x in open_), default=t) + close_us
                o1, i1, down = profiles.get(e) or ({e}, {e}, set())
                chosen = None
                for x in open_:
                    if t - x.last <= window_us and (e in x.members or not x.ins.isdisjoint(o1)
                                                    or not x.outs.isdisjoint(i1)):
                        chosen = x
                        break
                if chosen is None:
                    chosen = _Incident(f"{kind}:{seq}", t)
                    open_.append(chosen)
                chosen.add(e, (t, seq, krank, kind), o1, i1, down, sev, desc, terms)
                touched[chosen.id] = chosen
                out.append({"rtype": "signal", "incident_id": chosen.id, "status": "open", "kind": kind, "seq": seq,
                            "entity": e, "ts_us": t, "kind_rank": krank, "description": desc,
                            "severity": chosen.worst[1],
                            "probable_root_cause": chosen.root, "opened_us": chosen.opened, "last_seen_us": t,
                            "signal_count": chosen.count, "seen_terms": sorted(chosen.seen)})
        alive = []
        for x in open_:
            if wm_us - x.last > close_us:
                out.append(x.row("closed"))
                touched.pop(x.id, None)
            else:
                alive.append(x)
        out.extend(x.row("open") for x in touched.values())
        # the profiles come again with the next release, which starts after a call without rows
        state = (alive, profiles if len(rows) else {})
        if not out:
            return state, None
        frame = pd.DataFrame(out, columns=columns)
        for c in ("entities", "seen_terms"):
            frame[c] = [v if isinstance(v, list) else None for v in frame[c]]
        return state, frame

    return step, columns


def _signals(anomalies: DataFrame, mined: DataFrame) -> DataFrame:
    """Metric and log signals of the detector streams, heartbeats kept."""
    carry = [HEARTBEAT, CLOCK, SOURCE]
    ms = metrics.metric_signals(anomalies, carry=carry)
    ls = templates.log_signals(mined, carry=carry, keep_rows=keep)
    return ms.select(*inc.SIGNAL_COLUMNS, *carry).unionByName(ls.select(*inc.SIGNAL_COLUMNS, *carry))


def stream_incidents(spark: SparkSession, anomalies_path: str, templates_path: str, profile: DataFrame,
                     terms: list[str] | None = None, window_s: int = 120,
                     close_after_s: int = 300) -> dict[str, Released]:
    """Incident stream over the detector tables at ``anomalies_path`` and ``templates_path``.

    Both tables must have been written by the detector streams with
    ``progress``. ``terms`` are the rule texts whose presence per incident the
    per-signal rows record (``remediation.rule_terms``).
    """
    from opsbeam.streaming.jobs import ANOMALY_OUTPUT_SCHEMA, TEMPLATE_OUTPUT_SCHEMA
    anomalies = read_progressive(spark, anomalies_path, ANOMALY_OUTPUT_SCHEMA, "metric")
    mined = read_progressive(spark, templates_path, TEMPLATE_OUTPUT_SCHEMA, "log")
    sig = (_signals(anomalies, mined).withColumn("ts_us", F.unix_micros(F.col("ts")))
           .withColumn("kind_rank", inc.kind_rank(F.col("kind"))))
    joined = sig.join(profile.select("entity", "component"), "entity", "left")
    rows = joined.select(
        F.when(~F.col(HEARTBEAT), F.coalesce("component", "entity")).alias("component"), "ts_us", "seq", "kind_rank",
        "kind", "entity", "description", "severity", HEARTBEAT, CLOCK, SOURCE,
        *[F.lit(None).cast("array<string>").alias(c) for c in ("out1", "in1", "down")])
    step, _ = _assign_step(window_s * US, close_after_s * US, sorted(terms or []))
    return {"incident_log": ordered_release(rows, ["component"], inc.ORDER_COLUMNS, TIMELINE_SCHEMA, step, progress=True,
                                            sources=2, context=profile)}


def incident_log_schema() -> str:
    return TIMELINE_SCHEMA + f", {EMITTED} long"


def correlated(log: DataFrame) -> DataFrame:
    """Each signal's incident, from the incident log: (kind, seq, entity, ts, incident_id)."""
    return log.filter(F.col("rtype") == "signal").select(
        "kind", "seq", "entity", F.timestamp_micros("ts_us").alias("ts"), "incident_id")


def incident_table(log: DataFrame, close_after_s: int = 300) -> DataFrame:
    """The incident table: each incident's latest row, with status as of the latest signal.

    An incident's rows are ordered by the release that emitted them, then its signal
    count; a closing row comes after an open row of the same state.
    """
    rows = log.filter(F.col("rtype") == "incident")
    latest = rows.groupBy("incident_id").agg(F.max_by(
        F.struct("severity", "entities", "probable_root_cause", "opened_us", "last_seen_us", "signal_count"),
        F.struct(EMITTED, "signal_count", (F.col("status") == "closed").alias("c"))).alias("r"))
    table = latest.select(
        "incident_id", "r.severity", "r.entities", "r.probable_root_cause",
        F.timestamp_micros("r.opened_us").alias("opened_at"), F.timestamp_micros("r.last_seen_us").alias("last_seen_at"),
        F.col("r.signal_count").alias("signal_count"))
    as_of = table.agg(F.max(F.unix_micros("last_seen_at"))).first()[0]
    idle = F.lit(as_of if as_of is not None else 0) - F.unix_micros(F.col("last_seen_at"))
    return table.select(
        "incident_id", F.when(idle > close_after_s * US, F.lit("closed")).otherwise(F.lit("open")).alias("status"),
        "severity", "entities", "probable_root_cause", "opened_at", "last_seen_at", "signal_count")


def stream_cooldown(spark: SparkSession, log_path: str, rules: DataFrame, dry_run: bool = True) -> Released:
    """Remediation records from the incident log stream: rules, then cooldown per (rule, root cause).

    The rule book is read once when the stream is defined.
    """
    log = read_progressive(spark, log_path, incident_log_schema())
    timeline = log.select(
        "incident_id", "kind", "seq", "ts_us", "kind_rank", "description", "severity", "probable_root_cause",
        "seen_terms", F.timestamp_micros("last_seen_us").alias("last_seen_at"), HEARTBEAT, CLOCK)
    cand = remediation.with_first_rule(timeline, rules).filter(keep(F.col("rule").isNotNull()))
    rows = cand.select(
        F.when(~F.col(HEARTBEAT), F.col("rule.rule_name")).alias("rule_name"),
        F.when(~F.col(HEARTBEAT), F.col("probable_root_cause")).alias("probable_root_cause"),
        "incident_id", "kind", "seq", "ts_us", "kind_rank", "rule.action", "rule.params", HEARTBEAT, CLOCK,
        F.unix_micros("last_seen_at").alias("last_seen_us"),
        (F.col("rule.cooldown_s").cast("long") * US).alias("cooldown_us"))
    schema = ("rule_name string, probable_root_cause string, incident_id string, kind string, seq long, ts_us long, "
              "kind_rank int, action string, params map<string,string>, last_seen_us long, cooldown_us long")
    fired = ordered_release(rows, ["rule_name", "probable_root_cause"], inc.ORDER_COLUMNS, schema,
                            batch_step(cooldown_step("last_seen_us", "cooldown_us")))
    return fired.then(lambda found: remediation.plan_actions(
        found.withColumn("executed_at", F.timestamp_micros("last_seen_us")), dry_run=dry_run))


def run_incident_streams(spark: SparkSession, metric_path: str, log_path: str, edges: DataFrame,
                         rules: DataFrame, root: str, available_now: bool = True,
                         files_per_trigger: int = 1) -> dict[str, str]:
    """Run the three stages over the metric and log file streams, tables and checkpoints under ``root``.

    With ``available_now`` each stage processes what its input holds and
    stops, in order; running again with the same ``root`` resumes every stage
    from its checkpoint. Returns the paths of the tables written.
    """
    from opsbeam.streaming import jobs
    out, ck = f"{root}/tables", f"{root}/checkpoints"
    paths = {}
    paths.update(jobs.run_streams(
        {"anomalies": jobs.stream_ewma(jobs.read_stream(spark, metric_path, "metric_points", files_per_trigger),
                                       progress=True)["anomalies"],
         "templates": jobs.stream_templates(jobs.read_stream(spark, log_path, "log_lines", files_per_trigger),
                                            progress=True)["templates"]}, out, ck, available_now))
    profile = fixed_profile(spark, edges, ck)
    log = stream_incidents(spark, paths["anomalies"], paths["templates"], profile, remediation.rule_terms(rules))
    paths.update(jobs.run_streams(log, out, ck, available_now))
    records = stream_cooldown(spark, paths["incident_log"], rules)
    paths.update(jobs.run_streams({"remediations": records}, out, ck, available_now))
    return paths
