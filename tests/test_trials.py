"""Requests touched by incidents and rule books tried on past ones. All rows are made up for the tests."""

import datetime as dt

from opsbeam.operators.remediation import compare_plans
from opsbeam.operators.traces import incident_impact

T = dt.datetime(2026, 3, 2, 5, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T + dt.timedelta(minutes=minutes)


def test_impact_counts_requests_by_entry(spark):
    incidents = spark.createDataFrame(
        [("a", "critical", ["db", "api"], "db", at(0), at(20)), ("b", "warning", ["web"], "web", at(90), at(90))],
        "incident_id string, severity string, entities array<string>, probable_root_cause string, opened_at timestamp, "
        "last_seen_at timestamp")
    spans = [(1, 1, None, "web", "prod", at(-1), True), (2, 1, 1, "db", "prod", at(0), False),  # touched as it opens
             (3, 2, None, "api", "prod", at(25), False), (4, 3, None, "api", "prod", at(25.1), True),  # as it closes, after it
             (5, 4, None, "api", "dev", at(5), True), (6, 5, 99, "api", "prod", at(5), True),  # other env, no root
             (7, 6, None, "web", "prod", at(7), True), (8, 6, 7, "api", "prod", at(7), True), (9, 6, 7, "db", "prod", at(8), True)]
    df = spark.createDataFrame(spans + spans[:3], "span_id long, trace_id long, parent_span_id long, service string, env string, "
                                                  "ts timestamp, is_error boolean")
    got = {r.incident_id: (r.requests, r.failed_requests, r.failed_entries) for r in incident_impact(incidents, df).collect()}
    assert got == {"a": (3, 2, ["web"]), "b": (0, 0, [])}


def test_plans_are_compared_by_signal(spark):
    schema = "kind string, seq long, incident_id string, executed_at timestamp, rule_name string, message string"
    now = spark.createDataFrame([("log", 1, "a", T, "r", "x"), ("log", 2, "a", T, "r", "x"), ("log", 3, "a", T, "r", "x")], schema)
    then = spark.createDataFrame([("log", 1, "a", T, "r", "x"), ("log", 2, "a", T, "r", "y"), ("metric", 3, "b", T, "s", "x")], schema)
    got = {(r.kind, r.seq): (r.change, r.incident_id) for r in compare_plans(now, then).collect()}
    assert got == {("log", 1): ("kept", "a"), ("log", 2): ("changed", "a"), ("log", 3): ("dropped", "a"), ("metric", 3): ("added", "b")}
    assert {r.change for r in compare_plans(now, now).collect()} == {"kept"}
