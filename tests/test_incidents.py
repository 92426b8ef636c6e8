import pytest
from pyspark.sql import functions as F

from opsbeam.operators import incidents as inc
from opsbeam.plans import incidents as plans
from opsbeam.sources.tables import read_table
from tests import incident_model as model


def _signals(state):
    rows = state.assigned.select("kind", "seq", "entity", "severity", "description", "ts_us").collect()
    return [r.asDict() for r in rows]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    d = request.getfixturevalue(request.param)
    st = plans.incident_state(spark, d)
    edges = [(r.upstream, r.downstream) for r in read_table(spark, d, "service_edges").collect()]
    rules = [r.asDict() for r in read_table(spark, d, "remediation_rules").collect()]
    sigs = _signals(st)
    ids = model.assign(sigs, edges)
    return d, st, edges, rules, sigs, ids


def test_assignment_matches_sequential_model(case):
    d, st, edges, rules, sigs, ids = case
    got = {(r.kind, r.seq): r.incident_id for r in inc.correlate_signals(st.assigned).collect()}
    assert len(got) == len(sigs) > 0
    assert got == ids


def test_summary_and_root_cause(case):
    d, st, edges, rules, sigs, ids = case
    up3 = model.reach_table(edges, 3)
    by_inc = {}
    for s in sorted(sigs, key=model.order_key):
        by_inc.setdefault(ids[(s["kind"], s["seq"])], []).append(s)
    got = {r.incident_id: r for r in st.summary().collect()}
    assert set(got) == set(by_inc)
    for iid, part in by_inc.items():
        r = got[iid]
        assert r.signal_count == len(part)
        assert r.severity == model.worst(part)
        assert list(r.entities) == sorted({x["entity"] for x in part})
        assert r.probable_root_cause == model.root_cause(part, up3)[0]


def test_timeline(case):
    d, st, edges, rules, sigs, ids = case
    want = model.timeline(sigs, ids, edges)
    got = {(r.kind, r.seq): r for r in st.timeline().collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (r.incident_id, r.signal_count, r.severity, list(r.entities), r.probable_root_cause) == \
            (w["incident_id"], w["signal_count"], w["severity"], w["entities"], w["probable_root_cause"]), k


def test_rules_and_cooldown(case):
    d, st, edges, rules, sigs, ids = case
    spark = st.assigned.sparkSession
    rules_df = read_table(spark, d, "remediation_rules")
    matches, fired = model.plan(sigs, ids, edges, rules)
    got_m = {(r.kind, r.seq): r.rule_name for r in st.matches(rules_df).collect()}
    assert got_m == {k: r["name"] for _, k, _, r in matches}
    got_f = sorted((r.kind, r.seq, r.rule_name) for r in st.firings(rules_df).collect())
    assert got_f == sorted((k[0], k[1], r["name"]) for k, _, r in fired)


def test_signal_count_law(case):
    d, st, edges, rules, sigs, ids = case
    total = st.summary().agg(F.sum("signal_count")).first()[0]
    assert total == len(sigs)


def _recovery_brute_force(incidents, records):
    first = {}
    for r in records:
        first[r["incident_id"]] = min(first.get(r["incident_id"], r["executed_at"]), r["executed_at"])
    groups = {}
    for i in incidents:
        key = (i["probable_root_cause"], i["opened_at"].date())
        active = (i["last_seen_at"] - i["opened_at"]).total_seconds()
        act = first.get(i["incident_id"])
        groups.setdefault(key, []).append((active, None if act is None else (act - i["opened_at"]).total_seconds()))
    out = {}
    for key, vals in groups.items():
        acts = [a for _, a in vals if a is not None]
        out[key] = (len(vals), round(sum(v for v, _ in vals) / len(vals), 6), max(v for v, _ in vals), len(acts),
                    round(sum(acts) / len(acts), 6) if acts else None, max(acts) if acts else None)
    return out


def test_recovery_times_match_brute_force(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 23, 58)
    s = dt.timedelta(seconds=1)
    # Made-up incidents: one crosses midnight, one has no action, one has
    # repeated actions, one has no root cause, two share a service and day.
    incidents = [
        {"incident_id": 1, "probable_root_cause": "db", "opened_at": t0, "last_seen_at": t0 + 90 * s},
        {"incident_id": 2, "probable_root_cause": "db", "opened_at": t0 + 30 * s, "last_seen_at": t0 + 30 * s},
        {"incident_id": 3, "probable_root_cause": "db", "opened_at": t0 + 200 * s, "last_seen_at": t0 + 260 * s},
        {"incident_id": 4, "probable_root_cause": "api", "opened_at": t0 + 5 * s, "last_seen_at": t0 + 65 * s},
        {"incident_id": 5, "probable_root_cause": None, "opened_at": t0, "last_seen_at": t0 + 10 * s},
    ]
    records = [
        {"incident_id": 1, "executed_at": t0 + 40 * s}, {"incident_id": 1, "executed_at": t0 + 20 * s},
        {"incident_id": 3, "executed_at": t0 + 200 * s}, {"incident_id": 3, "executed_at": t0 + 200 * s},
        {"incident_id": 4, "executed_at": t0 + 65 * s}, {"incident_id": 5, "executed_at": t0 + 10 * s},
    ]
    inc_df = spark.createDataFrame(
        [(i["incident_id"], i["probable_root_cause"], i["opened_at"], i["last_seen_at"]) for i in incidents],
        "incident_id long, probable_root_cause string, opened_at timestamp, last_seen_at timestamp")
    rec_df = spark.createDataFrame([(r["incident_id"], r["executed_at"]) for r in records],
                                   "incident_id long, executed_at timestamp")
    got = {(r.service, r.day): (r.incidents, round(r.mean_active_s, 6), r.max_active_s, r.incidents_with_action,
                                None if r.mean_to_action_s is None else round(r.mean_to_action_s, 6),
                                r.max_to_action_s)
           for r in inc.recovery_times(inc_df, rec_df).collect()}
    assert got == _recovery_brute_force(incidents, records)
    assert got[("db", dt.date(2026, 3, 3))] == (1, 60.0, 60.0, 1, 0.0, 0.0)
    assert got[("db", dt.date(2026, 3, 2))][3] == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_incident_mttr_covers_every_incident(spark, request, which):
    data_dir = request.getfixturevalue(which)
    st = plans.incident_state(spark, data_dir)
    report = plans.incident_mttr(spark, data_dir)
    assert report.agg(F.sum("incidents")).first()[0] == st.summary().count() > 0
    assert report.filter(F.col("incidents_with_action") > F.col("incidents")).count() == 0
    assert report.filter((F.col("mean_active_s") < 0) | (F.col("mean_to_action_s") < 0)).count() == 0


def test_timeline_names_members_from_one_list(spark):
    """States only count members, so that a large incident need not gather their names on each row."""
    from opsbeam.operators import incidents as operators

    # Made-up signals of one incident over ten hours.
    assigned = spark.range(600).selectExpr(
        "'log:0' AS incident_id", "'log' AS kind", "id AS seq", "concat('svc-', id % 40) AS entity", "'' AS description",
        "'error' AS severity", "timestamp_seconds(id * 60) AS ts", "id * 60000000 AS ts_us", "2 AS kind_rank").checkpoint()
    upstream = spark.createDataFrame([("svc-0", "svc-1", 1)], "upstream string, downstream string, hops int")
    timeline = operators.incident_timeline(assigned, upstream)
    states = operators.incident_states(assigned, upstream)
    assert "entities" not in states.columns
    assert {r.seq: r.members for r in states.collect()} == {i: min(i + 1, 40) for i in range(600)}
    assert {r.seq: len(r.entities) for r in timeline.collect()} == {i: min(i + 1, 40) for i in range(600)}
