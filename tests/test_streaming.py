import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsbeam.operators import fleet, metrics, templates
from opsbeam.sources.ingest import valid_log_lines, valid_metric_points, validate_log_lines, validate_metric_points
from opsbeam.sources.tables import SCHEMAS, read_table
from opsbeam.streaming import jobs
from tests.compare import spark_rows

UTC = dt.timezone.utc
FAR = dt.datetime(2100, 1, 1, tzinfo=UTC)


def _heartbeat(spark, table, time=FAR):
    schema = SCHEMAS[table]
    row = tuple(time if f.name in ("ts", "received_at") else None for f in schema.fields)
    return spark.createDataFrame([row], schema)


def _write_parts(df, folder, parts):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // parts + 1
    chunks = [df.filter(F.floor((F.col("seq") - lo) / width) == i) for i in range(parts)]
    return chunks


def _append(chunks, folder):
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def _replay(spark, df, table, build, parts=4):
    root = tempfile.mkdtemp(prefix="opsbeam-stream-")
    inbox = root + "/inbox"
    chunks = _write_parts(df, inbox, parts)
    _append(chunks[: parts // 2], inbox)
    jobs.run_streams(build(jobs.read_stream(spark, inbox, table)), root + "/out", root + "/ck")
    _append(chunks[parts // 2:] + [_heartbeat(spark, table)], inbox)
    paths = jobs.run_streams(build(jobs.read_stream(spark, inbox, table)), root + "/out", root + "/ck")
    return {k: spark.read.parquet(v) for k, v in paths.items()}


def _accepted(df):
    lag = F.unix_micros("received_at") - F.unix_micros(F.coalesce("ts", "received_at"))
    return df.filter((lag <= 6 * 3600 * 10**6) & (lag >= -300 * 10**6))


def test_uptime_stream_equals_batch_over_restart(spark, odd_dir):
    raw = read_table(spark, odd_dir, "db_checks")
    out = _replay(spark, raw, "db_checks", jobs.stream_uptime)["transitions"]
    assert spark_rows(out) == spark_rows(fleet.uptime_transitions(raw))


def test_ewma_stream_equals_batch_and_sides_rejects(spark, odd_dir):
    raw = read_table(spark, odd_dir, "metric_points")
    out = _replay(spark, raw, "metric_points", jobs.stream_ewma)
    want = metrics.ewma_anomalies(valid_metric_points(_accepted(raw)))
    assert spark_rows(out["anomalies"]) == spark_rows(want)
    late = {r.seq for r in out["late"].collect()}
    valid = valid_metric_points(raw)
    want_late = {r.seq for r in valid.join(_accepted(raw).select("seq"), "seq", "left_anti").collect()}
    assert late == want_late
    invalid = raw.join(valid.select("seq"), "seq", "left_anti").select("seq").distinct()
    assert out["invalid"].count() == invalid.count()


def test_template_stream_equals_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "log_lines")
    out = _replay(spark, raw, "log_lines", jobs.stream_templates)["templates"]
    want = templates.mine_templates(valid_log_lines(_accepted(raw)))
    assert spark_rows(out) == spark_rows(want)


def test_ewma_stream_reset_restarts_warmup(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    schema = StructType([*SCHEMAS["metric_points"].fields, StructField("control", StringType())])
    rows = []
    # Made-up series: 20 steady points, a reset, 20 new-level points, then a jump.
    for i in range(20):
        rows.append((i, "svc", "m", 10.0 + (i % 2), base + dt.timedelta(seconds=i),
                     base + dt.timedelta(seconds=i), None))
    rows.append((20, "svc", "m", 0.0, base + dt.timedelta(seconds=20), base + dt.timedelta(seconds=20), "reset"))
    for i in range(21, 41):
        rows.append((i, "svc", "m", 100.0 + (i % 2), base + dt.timedelta(seconds=i),
                     base + dt.timedelta(seconds=i), None))
    rows.append((41, "svc", "m", 200.0, base + dt.timedelta(seconds=41), base + dt.timedelta(seconds=41), None))
    df = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="opsbeam-reset-")
    df.coalesce(1).write.parquet(root + "/inbox")
    time.sleep(1.1)
    hb = spark.createDataFrame([(None, None, None, None, FAR, FAR, None)], schema)
    hb.coalesce(1).write.mode("append").parquet(root + "/inbox")
    stream = jobs.read_stream(spark, root + "/inbox", "metric_points", control=True)
    paths = jobs.run_streams(jobs.stream_ewma(stream), root + "/out", root + "/ck")
    flagged = spark.read.parquet(paths["anomalies"]).collect()
    # Without the reset the new level would be flagged; with it only the final jump is.
    assert [r.seq for r in flagged] == [41]


def test_incident_stream_chain_equals_batch_over_restart(spark, odd_dir):
    from opsbeam.plans import incidents as plans
    from opsbeam.streaming import incidents as incident_streams

    root = tempfile.mkdtemp(prefix="opsbeam-incidents-")
    tables = {t: read_table(spark, odd_dir, t) for t in ("metric_points", "log_lines")}
    inboxes = {t: f"{root}/inbox_{t}" for t in tables}
    chunks = {t: _write_parts(df, inboxes[t], 4) for t, df in tables.items()}
    edges = read_table(spark, odd_dir, "service_edges")
    rules = read_table(spark, odd_dir, "remediation_rules")
    for t in tables:
        _append(chunks[t][:2], inboxes[t])
    incident_streams.run_incident_streams(spark, inboxes["metric_points"], inboxes["log_lines"], edges, rules,
                                          root + "/job")
    for t in tables:
        _append(chunks[t][2:] + [_heartbeat(spark, t)], inboxes[t])
    paths = incident_streams.run_incident_streams(spark, inboxes["metric_points"], inboxes["log_lines"], edges,
                                                  rules, root + "/job")
    log = spark.read.parquet(paths["incident_log"])

    points = valid_metric_points(_accepted(tables["metric_points"]))
    lines = valid_log_lines(_accepted(tables["log_lines"]))
    st = plans.correlate(plans.detector_signals(points, lines), edges)
    table = incident_streams.incident_table(log)
    assert spark_rows(table) == spark_rows(st.with_status().select(*table.columns))
    got = incident_streams.correlated(log)
    assert spark_rows(got) == spark_rows(st.assigned.select(*got.columns))
    records = spark.read.parquet(paths["remediations"])
    assert records.count() > 0
    assert spark_rows(records) == spark_rows(st.records(rules).select(*records.columns))
    # Each signal is assigned once: no signal row repeats across batches and the restart.
    assert log.filter("rtype = 'signal'").groupBy("kind", "seq").count().filter("count > 1").count() == 0


def test_forest_stream_equals_batch_over_restart(spark, odd_dir):
    from opsbeam.operators import features, forest

    raw = read_table(spark, odd_dir, "metric_points")
    out = _replay(spark, raw, "metric_points", lambda s: jobs.stream_forest(s, min_fit=10, retrain=7, window=25))
    got = out["outliers"]
    vectors = features.align_features(valid_metric_points(_accepted(raw)))
    want = forest.forest_anomalies(vectors, min_fit=10, retrain=7, window=25)
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _run(spark, table, build, *parts):
    """Made-up rows as files in the order given, the stream stopped and resumed after each."""
    root = tempfile.mkdtemp(prefix="opsbeam-late-")
    for part in parts:
        part = part if hasattr(part, "coalesce") else spark.createDataFrame(part, SCHEMAS[table])
        _append([part], root + "/inbox")
        paths = jobs.run_streams(build(jobs.read_stream(spark, root + "/inbox", table)), root + "/out", root + "/ck")
    return {k: spark.read.schema(build(jobs.read_stream(spark, root + "/inbox", table))[k].schema).parquet(v)
            for k, v in paths.items()}


def test_probe_hours_late_counts(spark):
    def probe(seq, hours, up):
        return ("db", BASE + dt.timedelta(hours=hours), seq, up, None, None, None)
    parts = [[probe(1, 0, True)], [probe(2, 5, True)], [probe(3, 1.5, False)]]
    out = _run(spark, "db_checks", jobs.stream_uptime, *parts, _heartbeat(spark, "db_checks"))["transitions"]
    assert sorted((r.seq, r.event) for r in out.collect()) == [(2, "recovered"), (3, "down")]


def _points(times, value=lambda i: 10.0 + i % 2):
    return [(i, "svc", "m", value(i), BASE + dt.timedelta(minutes=i), BASE + dt.timedelta(minutes=i)) for i in times]


def test_newest_file_first_gives_the_same(spark):
    value = lambda i: 500.0 if i in (50, 900) else 10.0 + i % 2
    late = [(2000, "svc", "m", 1.0, BASE, BASE + dt.timedelta(hours=9))]
    old, new = _points(range(500), value) + late, _points(range(500, 1000), value)
    out = _run(spark, "metric_points", jobs.stream_ewma, new, old, _heartbeat(spark, "metric_points"))
    want = metrics.ewma_anomalies(valid_metric_points(spark.createDataFrame(old[:-1] + new, SCHEMAS["metric_points"])))
    assert spark_rows(out["anomalies"]) == spark_rows(want)
    assert {50, 900} <= {r.seq for r in out["anomalies"].collect()}
    assert [r.seq for r in out["late"].collect()] == [2000]


def test_point_delivered_again_after_release_counts_once(spark):
    value = lambda i: 500.0 if i in (40, 90) else 10.0 + i % 2
    points = _points(range(100), value)
    middle = _heartbeat(spark, "metric_points", BASE + dt.timedelta(minutes=50))
    out = _run(spark, "metric_points", jobs.stream_ewma, points[:60], middle, points[35:45] + points[60:],
               _heartbeat(spark, "metric_points"))["anomalies"]
    want = metrics.ewma_anomalies(valid_metric_points(spark.createDataFrame(points, SCHEMAS["metric_points"])))
    assert spark_rows(out) == spark_rows(want)


def test_quiet_logs_send_progress(spark):
    """Without it, incidents that only metrics feed would wait for the next log line."""
    build = lambda s: {"templates": jobs.stream_templates(s, progress=True)["templates"]}
    out = _run(spark, "log_lines", build, _heartbeat(spark, "log_lines", BASE))["templates"]
    assert {(r.seq, r.emitted_us) for r in out.collect()} >= {(None, int(BASE.timestamp() * 1e6))}


@pytest.mark.parametrize("table", ["metric_points", "log_lines"])
def test_streamed_ingest_equals_batch(spark, odd_dir, table):
    raw = read_table(spark, odd_dir, table)
    half = F.col("seq") % 2 == 0
    out = _run(spark, table, lambda s: jobs.stream_ingest(s, table), raw.filter(~half), raw)
    valid, rejects = (validate_metric_points if table == "metric_points" else validate_log_lines)(raw)
    assert spark_rows(out[f"{table}_typed"]) == spark_rows(valid)
    assert spark_rows(out[f"{table}_rejected"]) == spark_rows(rejects)


def test_batch_without_heartbeat_stores_only_its_own_rows(spark):
    """However many rows are waiting, and no state is written for them."""
    root = tempfile.mkdtemp(prefix="opsbeam-waiting-")
    for part in (_points(range(100)), _points(range(100, 110))):
        _append([spark.createDataFrame(part, SCHEMAS["metric_points"])], root + "/inbox")
        stream = jobs.stream_ewma(jobs.read_stream(spark, root + "/inbox", "metric_points"))
        jobs.run_streams({"anomalies": stream["anomalies"]}, root + "/out", root + "/ck")
    waiting = spark.read.parquet(root + "/ck/anomalies_rows/waiting")
    assert {r.batch: r["count"] for r in waiting.groupBy("batch").count().collect()} == {0: 100, 1: 10}


def test_incident_log_names_members_only_per_incident():
    import pandas as pd

    from opsbeam.streaming.incidents import _assign_step

    # Made-up signals of services that all depend on svc-0.
    names = [f"svc-{i}" for i in range(50)]
    rows = pd.DataFrame([{"ts_us": i, "seq": i, "kind_rank": 0, "kind": "metric", "entity": e, "out1": names if not i else [e],
                          "in1": [e, "svc-0"], "down": names[1:] if not i else [], "severity": "warning", "description": ""}
                         for i, e in enumerate(names)])
    _, log = _assign_step(10**6, 10**6, [])[0](("svc-0",), None, rows, 50)
    signals, incidents = log[log.rtype == "signal"], log[log.rtype == "incident"]
    assert len(signals) == 50 and signals["entities"].isna().all()
    assert incidents["entities"].tolist() == [sorted(names)] and incidents["probable_root_cause"].tolist() == ["svc-0"]


def test_graph_profiles_come_once_and_relate_all_signals():
    import pandas as pd

    from opsbeam.streaming.incidents import _assign_step

    # Made-up signals of a service, one that depends on it and one outside the graph.
    columns = ["entity", "kind", "seq", "ts_us", "kind_rank", "severity", "description", "out1", "in1", "down"]
    profiles = [("a", None, 0, -1, 0, None, None, ["a", "b"], ["a"], ["b"]),
                ("b", None, 0, -1, 0, None, None, ["b"], ["b", "a"], [])]
    signals = [(e, "metric", i, i, 0, "warning", "", None, None, None) for i, e in enumerate("baxb")]
    step = _assign_step(10**6, 10**6, [])[0]
    state, _ = step(("a",), None, pd.DataFrame(profiles, columns=columns), -1)
    state, log = step(("a",), state, pd.DataFrame(signals, columns=columns), 3)
    found = log[log["rtype"] == "signal"]
    assert found["incident_id"].tolist() == ["metric:0", "metric:0", "metric:2", "metric:0"]
    assert found["probable_root_cause"].tolist() == ["b", "a", "x", "a"]
