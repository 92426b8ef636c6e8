"""Incidents: signals grouped by time and service-graph proximity.

Assignment is greedy in signal order (ts, seq, kind): a signal joins the
oldest open incident seen within ``window`` that has a member equal or related
to its entity, otherwise it opens one. Incidents idle for longer than
``close_after`` close for good and never merge.

Two facts make this exact and parallel. Related services always share a
weakly connected component of the graph, so components never interact. And
within a component, a gap between consecutive signals longer than the
smaller of ``window`` and ``close_after`` leaves no incident able to take the
next signal, so the component's timeline splits into independent segments
there. Each segment is one ordered scan that carries its open incidents and
only the related pairs among the segment's own entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsbeam.functions.text import severity_rank
from opsbeam.operators import chunked
from opsbeam.operators.graph import related_pairs, weak_components
from opsbeam.operators.scan import ordered_scan

# Signal kinds in the order they are taken at equal (ts, seq): metric before
# multivariate before log; kinds from outside detectors come last.
KIND_ORDER = ("metric", "multivariate", "log")
SIGNAL_COLUMNS = ["kind", "seq", "entity", "description", "severity", "score", "ts", "source_id"]
ORDER_COLUMNS = ["ts_us", "seq", "kind_rank", "kind"]

ASSIGNED_SCHEMA = ("kind string, seq long, entity string, description string, severity string, score double, "
                   "ts_us long, source_id string, kind_rank int, incident_id string")


def kind_rank(kind: Column) -> Column:
    expr = None
    for i, k in enumerate(KIND_ORDER):
        expr = F.when(kind == k, F.lit(i)) if expr is None else expr.when(kind == k, F.lit(i))
    return expr.otherwise(F.lit(len(KIND_ORDER)))


def signal_order(df: DataFrame) -> Column:
    """A comparable struct giving the signal order."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def with_order(signals: DataFrame) -> DataFrame:
    return (signals.select(*SIGNAL_COLUMNS)
            .withColumn("ts_us", F.unix_micros(F.col("ts")))
            .withColumn("kind_rank", kind_rank(F.col("kind"))))


def _assign_step(window_us: int, close_us: int):
    import math

    import numpy as np
    import pandas as pd

    def step(key, state, rows: pd.DataFrame):
        if state is None:
            state = {"related": {}, "open": []}
        related = state["related"]
        rtype = rows["rtype"].to_numpy()
        pairs = rows[rtype == 0]
        for a, b in zip(pairs["entity"].tolist(), pairs["other"].tolist()):
            related.setdefault(a, set()).add(b)
        sig = rows[rtype == 1]
        if len(sig) == 0:
            return state, None
        open_ = state["open"]
        ts = sig["ts_us"].to_numpy(dtype=np.int64)
        ents = sig["entity"].tolist()
        kinds = sig["kind"].tolist()
        seqs = sig["seq"].astype("int64").tolist()
        ids = []
        lasts = -math.inf  # none closes up to this time
        for i in range(len(sig)):
            t = int(ts[i])
            e = ents[i]
            if t > lasts:
                open_ = [inc for inc in open_ if t - inc[1] <= close_us]
                lasts = min((inc[1] for inc in open_), default=t) + close_us
            near = related.get(e, ())
            chosen = None
            for inc in open_:
                if t - inc[1] <= window_us and (e in inc[2] or not inc[2].isdisjoint(near)):
                    chosen = inc
                    break
            if chosen is None:
                chosen = [f"{kinds[i]}:{seqs[i]}", t, {e}]
                open_.append(chosen)
            else:
                chosen[1] = t
                chosen[2].add(e)
            ids.append(chosen[0])
        state["open"] = open_
        out = sig[["kind", "seq", "entity", "description", "severity", "score", "ts_us", "source_id",
                   "kind_rank"]].copy()
        out["seq"] = out["seq"].astype("int64")
        out["kind_rank"] = out["kind_rank"].astype("int32")
        out["incident_id"] = ids
        return state, out
    return step


def assign_incidents(signals: DataFrame, edges: DataFrame, window_s: int = 120, close_after_s: int = 300,
                     max_hops: int = 2, chunk_us: int = chunked.HOUR_US,
                     upstream: DataFrame | None = None) -> DataFrame:
    """Every signal with its incident_id, plus the order columns ts_us and kind_rank.

    ``upstream`` may carry a reachability table of at least ``max_hops`` hops.
    """
    sig = with_order(signals)
    comps = weak_components(edges)
    sig = (sig.join(comps, sig["entity"] == comps["node"], "left")
           .withColumn("component", F.coalesce(F.col("component"), F.col("entity"))).drop("node"))
    gap_us = min(window_s, close_after_s) * 1_000_000
    sig = chunked.with_chunk(sig, F.col("ts_us"), chunk_us)
    sig = chunked.previous_value(sig, ["component"], ORDER_COLUMNS, "ts_us", "prev_ts")
    starts = F.col("prev_ts").isNull() | (F.col("ts_us") - F.col("prev_ts") > gap_us)
    start_id = F.concat_ws(":", F.col("ts_us").cast("string"), F.col("seq").cast("string"), F.col("kind"))
    sig = chunked.running_last(sig, ["component"], ORDER_COLUMNS, {"segment": F.when(starts, start_id)})
    sig = sig.drop("prev_ts", chunked.CHUNK)

    seg_entities = sig.select("component", "segment", "entity").distinct()
    rel = related_pairs(edges, max_hops, upstream).filter(F.col("a") != F.col("b"))
    pairs = (seg_entities.join(rel, seg_entities["entity"] == rel["a"]).select("component", "segment", "a", "b")
             .join(seg_entities.select("component", "segment", F.col("entity").alias("b")),
                   ["component", "segment", "b"]))
    null = F.lit(None)
    pair_rows = pairs.select(
        "component", "segment", F.lit(0).alias("rtype"), null.cast("long").alias("ts_us"),
        null.cast("long").alias("seq"), null.cast("int").alias("kind_rank"), null.cast("string").alias("kind"),
        F.col("a").alias("entity"), F.col("b").alias("other"), null.cast("string").alias("description"),
        null.cast("string").alias("severity"), null.cast("double").alias("score"),
        null.cast("string").alias("source_id"))
    sig_rows = sig.select(
        "component", "segment", F.lit(1).alias("rtype"), "ts_us", "seq", "kind_rank", "kind", "entity",
        null.cast("string").alias("other"), "description", "severity", "score", "source_id")
    scan_input = pair_rows.unionByName(sig_rows)
    assigned = ordered_scan(scan_input, ["component", "segment"], ["rtype", *ORDER_COLUMNS], ASSIGNED_SCHEMA,
                            _assign_step(window_s * 1_000_000, close_after_s * 1_000_000))
    return assigned.withColumn("ts", F.timestamp_micros("ts_us"))


def correlate_signals(assigned: DataFrame) -> DataFrame:
    return assigned.select("kind", "seq", "entity", "ts", "incident_id")


def _members(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("incident_id", "entity").agg(F.min(signal_order(assigned)).alias("first"))


def _member_links(members: DataFrame, upstream: DataFrame) -> DataFrame:
    """(incident_id, entity, other): both members, entity upstream of other, entity != other."""
    up = (upstream.filter((F.col("hops") >= 1) & (F.col("upstream") != F.col("downstream")))
          .select(F.col("upstream").alias("entity"), F.col("downstream").alias("other")))
    return (members.select("incident_id", "entity").join(up, "entity")
            .join(members.select("incident_id", F.col("entity").alias("other")), ["incident_id", "other"]))


def rank_root_causes(assigned: DataFrame, upstream: DataFrame) -> DataFrame:
    """The member upstream of the most other members (within the hops of ``upstream``).

    Ties go to the member whose first signal comes first, then to the smallest name.
    """
    members = _members(assigned)
    reach = _member_links(members, upstream).groupBy("incident_id", "entity").agg(F.count(F.lit(1)).alias("reach"))
    ranked = members.join(reach, ["incident_id", "entity"], "left").withColumn(
        "reach", F.coalesce(F.col("reach"), F.lit(0)).cast("long"))
    best = ranked.groupBy("incident_id").agg(
        F.min(F.struct((-F.col("reach")).alias("neg_reach"), "first", "entity")).alias("best"))
    return best.select("incident_id", F.col("best.entity").alias("probable_root_cause"),
                       (-F.col("best.neg_reach")).alias("reach"))


def _worst_severity(assigned: DataFrame) -> Column:
    key = F.struct((-severity_rank(F.col("severity"))).alias("r"), *[F.col(c) for c in ORDER_COLUMNS],
                   F.col("severity").alias("s"))
    return F.min(key)["s"]


def summarize_incidents(assigned: DataFrame, upstream: DataFrame) -> DataFrame:
    """One row per incident: worst severity, members, root cause, count, first and last signal time."""
    summary = assigned.groupBy("incident_id").agg(
        _worst_severity(assigned).alias("severity"),
        F.sort_array(F.collect_set("entity")).alias("entities"),
        F.count(F.lit(1)).alias("signal_count"),
        F.min("ts").alias("opened_at"),
        F.max("ts").alias("last_seen_at"))
    roots = rank_root_causes(assigned, upstream).select("incident_id", "probable_root_cause")
    return summary.join(roots, "incident_id").select(
        "incident_id", "severity", "entities", "probable_root_cause", "opened_at", "last_seen_at", "signal_count")


def latest_signal_time(assigned: DataFrame):
    """The latest signal time in microseconds: the default ``as_of`` of incident status."""
    return assigned.agg(F.max(F.unix_micros(F.col("ts")))).first()[0]


def close_stale(incidents: DataFrame, as_of, close_after_s: int = 300) -> DataFrame:
    """Status per incident: closed once idle for strictly longer than ``close_after_s`` at ``as_of``.

    ``as_of`` is a timezone-aware datetime or microseconds since the epoch.
    """
    if as_of is None:
        return incidents.withColumn("status", F.lit("open"))
    as_of_us = as_of if isinstance(as_of, int) else int(as_of.timestamp() * 1_000_000)
    idle = F.lit(as_of_us) - F.unix_micros(F.col("last_seen_at"))
    return incidents.withColumn(
        "status", F.when(idle > close_after_s * 1_000_000, F.lit("closed")).otherwise(F.lit("open")))


def incident_states(assigned: DataFrame, upstream: DataFrame) -> DataFrame:
    """Each incident as it stood right after each of its signals, with the number of its members.

    Running count, worst severity, member count and last-seen time are running
    window aggregates. The root cause so far uses the fact that a member's
    reach only grows: every (upstream member, downstream member) link adds one
    to the upstream member's reach at the later of the two members' first
    signals, so the best member after a signal is the running minimum of
    (-reach, first signal, name) over those increments. No pairs of members are
    formed beyond the actual links.
    """
    members = _members(assigned)
    links = _member_links(members, upstream)
    firsts = members.select("incident_id", "entity", "first")
    inc = (links.join(firsts, ["incident_id", "entity"])
           .join(firsts.select("incident_id", F.col("entity").alias("other"), F.col("first").alias("other_first")),
                 ["incident_id", "other"])
           .select("incident_id", "entity", "first", F.greatest("first", "other_first").alias("at"),
                   F.lit(1).alias("n")))
    arrivals = members.select("incident_id", "entity", "first", F.col("first").alias("at"), F.lit(0).alias("n"))
    steps = (inc.unionByName(arrivals).groupBy("incident_id", "entity", "first", "at").agg(F.sum("n").alias("n")))
    wm = Window.partitionBy("incident_id", "entity").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    candidates = steps.select(
        "incident_id", "at", F.lit(0).alias("tag"), (F.col("at") == F.col("first")).cast("int").alias("joins"),
        F.struct((-F.sum("n").over(wm)).alias("neg_reach"), F.col("first"), F.col("entity")).alias("cand"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("kind", "string"), ("seq", "long"), ("ts", "timestamp"), ("entity", "string"), ("severity", "string"),
           ("ts_us", "long"), ("kind_rank", "int"), ("description", "string"))])
    sig_rows = assigned.select(
        "incident_id", signal_order(assigned).alias("at"), F.lit(1).alias("tag"), F.lit(0).alias("joins"),
        F.lit(None).cast(candidates.schema["cand"].dataType).alias("cand"),
        "kind", "seq", "ts", "entity", "severity", "ts_us", "kind_rank", "description")
    both = candidates.unionByName(sig_rows)
    w = Window.partitionBy("incident_id").orderBy("at", "tag").rowsBetween(Window.unboundedPreceding, 0)
    sev_key = F.when(F.col("tag") == 1, F.struct(
        (-severity_rank(F.col("severity"))).alias("r"), F.col("at"), F.col("severity").alias("s")))
    timeline = both.select(
        "incident_id", "kind", "seq", "ts", "ts_us", "kind_rank", "description", "tag",
        F.sum("tag").over(w).alias("signal_count"),
        F.min(sev_key).over(w)["s"].alias("severity"),
        F.sum("joins").over(w).alias("members"),
        F.max("ts").over(w).alias("last_seen_at"),
        F.min("cand").over(w)["entity"].alias("probable_root_cause"))
    return timeline.filter(F.col("tag") == 1).drop("tag")


def incident_timeline(assigned: DataFrame, upstream: DataFrame, chunk_us: int = 600_000_000) -> DataFrame:
    """``incident_states`` with the names of the members so far.

    A large incident lists thousands of members after each of its signals, so its
    rows are dealt out by time and take the names from one sorted list.
    """
    by_arrival = Window.partitionBy("incident_id").orderBy("first", "entity")
    lists = (_members(assigned).withColumn("number", F.row_number().over(by_arrival)).groupBy("incident_id")
             .agg(F.sort_array(F.collect_list(F.struct("entity", "number"))).alias("all")))
    chunks = chunked.with_chunk(assigned, F.col("ts_us"), chunk_us).select("incident_id", chunked.CHUNK).distinct()
    states = chunked.with_chunk(incident_states(assigned, upstream), F.col("ts_us"), chunk_us)
    # the rows are few bytes until they get their names, so they are dealt out whatever their size
    tasks = int(assigned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    states = states.repartition(tasks, "incident_id", chunked.CHUNK)
    so_far = F.filter("all", lambda m: (m["number"] <= F.col("members")) & m["entity"].isNotNull())
    return (states.join(chunks.join(lists, "incident_id"), ["incident_id", chunked.CHUNK])
            .withColumn("entities", F.transform(so_far, lambda m: m["entity"])).drop("all", "members", chunked.CHUNK))


TIMELINE_COLUMNS = ["incident_id", "kind", "seq", "ts", "signal_count", "severity", "entities", "last_seen_at",
                    "probable_root_cause"]


def list_incidents(incidents: DataFrame, status: str | None = None, limit: int = 100) -> DataFrame:
    """The most recently active incidents, newest first, ties by id."""
    df = incidents if status is None else incidents.filter(F.col("status") == status)
    return df.orderBy(F.desc("last_seen_at"), F.asc("incident_id")).limit(limit)


def incident_details(incidents: DataFrame, assigned: DataFrame, records: DataFrame) -> DataFrame:
    """Every incident with its signals and remediation records nested inside it.

    Each child table is aggregated to one row per incident before the joins,
    so the joins are one-to-one.
    """
    sig = assigned.groupBy("incident_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("ts_us").alias("o1"), F.col("seq").alias("o2"), F.col("kind_rank").alias("o3"),
        F.col("kind").alias("o4"), F.struct("kind", "seq", "entity", "severity", "score", "ts", "description",
                                            "source_id").alias("v")))).alias("sigs"))
    rec = records.groupBy("incident_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("executed_at").alias("o1"), F.col("rule_name").alias("o2"),
        F.struct("rule_name", "action", "dry_run", "success", "message", "executed_at").alias("v")))).alias("recs"))
    sig_type = "array<struct<kind:string,seq:bigint,entity:string,severity:string,score:double,ts:timestamp," \
               "description:string,source_id:string>>"
    rec_type = "array<struct<rule_name:string,action:string,dry_run:boolean,success:boolean,message:string," \
               "executed_at:timestamp>>"
    out = incidents.join(sig, "incident_id", "left").join(rec, "incident_id", "left")
    return out.select(
        "incident_id", "status", "severity", "probable_root_cause",
        F.coalesce(F.transform("sigs", lambda x: x["v"]), F.array().cast(sig_type)).alias("signals"),
        F.coalesce(F.transform("recs", lambda x: x["v"]), F.array().cast(rec_type)).alias("remediations"))


def upsert_incidents(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or update incident rows by id, keeping the earliest opening time.

    A row present in ``updates`` takes its columns from there except
    ``opened_at``, the earlier of both; a row only in ``stored`` is kept.
    Applying the same updates twice changes nothing.
    """
    cols = [c for c in updates.columns if c != "incident_id"]
    s = stored.select("incident_id", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s_present"))
    u = updates.select("incident_id", *[F.col(c).alias(f"u_{c}") for c in cols], F.lit(True).alias("u_present"))
    both = s.join(u, "incident_id", "full_outer")
    in_updates = F.coalesce(F.col("u_present"), F.lit(False))
    out = []
    for c in cols:
        if c == "opened_at":
            val = F.when(in_updates & F.col("s_present").isNotNull(), F.least("s_opened_at", "u_opened_at")) \
                .when(in_updates, F.col("u_opened_at")).otherwise(F.col("s_opened_at"))
        else:
            val = F.when(in_updates, F.col(f"u_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(val.alias(c))
    return both.select("incident_id", *out)


def recovery_times(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Recovery figures per probable root cause and opening day (UTC).

    ``active_s`` is the time from an incident's first to its last signal and
    ``to_action_s`` the time from its first signal to its first planned
    remediation. Incidents without any planned action count in ``incidents``
    but not in the action figures. Both inputs are keyed by incident, so the
    join and the first-action aggregate shuffle on ``incident_id`` and the
    final aggregate combines partially before its shuffle.
    """
    first_action = records.groupBy("incident_id").agg(F.min("executed_at").alias("first_action_at"))
    opened = F.unix_micros(F.col("opened_at"))
    per_incident = incidents.join(first_action, "incident_id", "left").select(
        F.col("probable_root_cause").alias("service"), F.to_date("opened_at").alias("day"),
        ((F.unix_micros(F.col("last_seen_at")) - opened) / 1e6).alias("active_s"),
        ((F.unix_micros(F.col("first_action_at")) - opened) / 1e6).alias("to_action_s"))
    return per_incident.groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("active_s").alias("mean_active_s"),
        F.max("active_s").alias("max_active_s"),
        F.count("to_action_s").alias("incidents_with_action"),
        F.avg("to_action_s").alias("mean_to_action_s"),
        F.max("to_action_s").alias("max_to_action_s"))
