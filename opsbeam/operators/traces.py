"""What traces say about the service graph and about where requests spend their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsbeam.operators.graph import distinct_edges
from opsbeam.operators.monitors import PROD, distinct_spans, service_map


def check_topology(edges: DataFrame, spans: DataFrame, env: str = PROD) -> DataFrame:
    """Declared dependencies against the calls seen: confirmed, never seen, or undeclared."""
    declared = distinct_edges(edges).select(F.col("src").alias("upstream"), F.col("dst").alias("downstream"),
                                            F.lit(True).alias("declared"))
    both = declared.join(service_map(spans, env), ["upstream", "downstream"], "full_outer")
    return both.select("upstream", "downstream", F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                       F.when(F.col("declared").isNull(), "undeclared").when(F.col("calls").isNull(), "unseen")
                       .otherwise("confirmed").alias("finding"))


def request_bottlenecks(spans: DataFrame, env: str = PROD) -> DataFrame:
    """Per entry endpoint, the own time of every service and operation that its requests reach.

    A span's own time is what none of its children cover; overlapping children
    count once. A trace belongs to its earliest root span, if that ran in ``env``.
    Spans with an impossible duration are left out.
    """
    sound = (F.col("duration_s") >= 0) & ~F.isnan("duration_s") & (F.col("duration_s") < float("inf"))
    s = distinct_spans(spans.filter(sound).select("span_id", "trace_id", "parent_span_id", "service", "env", "resource",
                                                  "ts", "duration_s"))
    start = F.unix_micros("ts")
    s = s.withColumn("start", start).withColumn("end", start + F.round(F.col("duration_s") * 1e6).cast("long"))
    parent = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("start").alias("p_start"),
                      F.col("end").alias("p_end"))
    inside = (s.filter(F.col("parent_span_id") != F.col("span_id"))
              .select("trace_id", "parent_span_id", "start", "end").join(parent, ["trace_id", "parent_span_id"])
              .select("trace_id", "parent_span_id", F.greatest("start", "p_start").alias("start"),
                      F.least("end", "p_end").alias("end")).filter("end > start"))
    earlier = (Window.partitionBy("trace_id", "parent_span_id").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    covered = (inside.select("trace_id", F.col("parent_span_id").alias("span_id"), F.greatest(fresh, F.lit(0)).alias("us"))
               .groupBy("trace_id", "span_id").agg(F.sum("us").alias("covered")))
    entry = (s.filter("parent_span_id is null").groupBy("trace_id")
             .agg(F.min_by(F.struct("service", "resource", "env"), F.struct("start", "span_id")).alias("e"))
             .filter(F.col("e.env") == env)
             .select("trace_id", F.col("e.service").alias("entry_service"), F.col("e.resource").alias("entry_resource")))
    own = F.col("end") - F.col("start") - F.coalesce("covered", F.lit(0))
    spent = (s.join(covered, ["trace_id", "span_id"], "left").join(entry, "trace_id")
             .groupBy("entry_service", "entry_resource", "service", "resource")
             .agg(F.count_distinct("trace_id").alias("requests"), F.count("*").alias("calls"), F.sum(own).alias("own_us")))
    total = F.sum("own_us").over(Window.partitionBy("entry_service", "entry_resource"))
    return spent.withColumn("share", F.try_divide(F.col("own_us").cast("double"), total.cast("double")))


SLOT_S = 600


def incident_impact(incidents: DataFrame, spans: DataFrame, env: str = PROD, close_after_s: int = 300) -> DataFrame:
    """How many requests each incident touched, how many of these failed, and where they came in.

    A request is a trace with a root span, the earliest of which is its entry. An incident
    touches it by any span on one of its entities between its opening and its closing,
    ``close_after_s`` after its last signal. Both are cut into slots of time, so that a busy
    service is compared within a slot only.
    """
    spans = distinct_spans(spans.filter(F.col("env") == env).select(
        "span_id", "trace_id", "parent_span_id", "service", "ts", "is_error"))
    entries = (spans.filter("parent_span_id is null").groupBy("trace_id")
               .agg(F.min_by(F.struct("service", "is_error"), F.struct("ts", "span_id")).alias("entry")))
    end = F.timestamp_micros(F.unix_micros("last_seen_at") + close_after_s * 1_000_000)

    def slot(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / (SLOT_S * 1_000_000))

    open_in = (incidents.select("incident_id", "opened_at", end.alias("closes_at"), F.explode("entities").alias("service"))
               .withColumn("slot", F.explode(F.sequence(slot("opened_at"), slot("closes_at")))))
    touched = (spans.select("trace_id", "service", "ts", slot("ts").alias("slot")).join(open_in, ["service", "slot"])
               .filter(F.col("ts").between(F.col("opened_at"), F.col("closes_at"))).select("incident_id", "trace_id").distinct())
    failed = F.col("entry.is_error")
    counts = touched.join(entries, "trace_id").groupBy("incident_id").agg(
        F.count("*").alias("requests"), F.count_if(failed).alias("failed_requests"),
        F.array_sort(F.collect_set(F.when(failed, F.col("entry.service")))).alias("failed_entries"))
    return incidents.select("incident_id", "severity", "probable_root_cause").join(counts, "incident_id", "left").select(
        "incident_id", "severity", "probable_root_cause", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("failed_requests", F.lit(0)).alias("failed_requests"),
        F.coalesce("failed_entries", F.array().cast("array<string>")).alias("failed_entries"))
