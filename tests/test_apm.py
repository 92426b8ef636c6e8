import pytest

from opsbeam.operators import monitors as ops
from opsbeam.plans import apm
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

CASES = [
    ("latency_percentiles", ops.LATENCY_PERCENTILES_SQL),
    ("request_counts", ops.REQUEST_COUNTS_SQL),
    ("service_map", ops.SERVICE_MAP_SQL),
    ("latency_monitor", ops.LATENCY_MONITOR_SQL),
    ("error_rate_monitor", ops.ERROR_RATE_MONITOR_SQL),
    ("throughput_monitor", ops.THROUGHPUT_MONITOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(apm, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_percentiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    approx = {(r.service, r.env, r.bucket_start): r for r in apm.approx_latency_percentiles(spark, data_dir).collect()}
    con = duck(data_dir)
    groups = con.sql("SELECT service, env, time_bucket(INTERVAL 1 MINUTE, ts) AS b, list(duration_s ORDER BY duration_s)"
                     " FROM (SELECT DISTINCT ON (span_id) * FROM spans) GROUP BY ALL").fetchall()
    assert len(groups) == len(approx)
    by_key = {}
    for service, env, b, durations in groups:
        by_key[(service, env, b.replace(tzinfo=None))] = durations
    for (service, env, b), r in approx.items():
        durations = by_key[(service, env, b.replace(tzinfo=None))]
        n = len(durations)
        assert r.requests == n
        for p, v in ((0.95, r.p95), (0.99, r.p99)):
            ranks = [i for i, d in enumerate(durations, start=1) if d == v]
            assert ranks, "value must be an actual duration"
            assert min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)


def _brute_notifications(states):
    by_service = {}
    for s, b, st in sorted(states, key=lambda x: (x[0], x[1])):
        by_service.setdefault(s, []).append((b, st))
    out = set()
    for s, rows in by_service.items():
        prev_alert = False
        last = None
        for b, st in rows:
            if st == "critical":
                if not prev_alert:
                    out.add((s, b, "alert"))
                    last = b
                elif (b - last).total_seconds() >= 1800:
                    out.add((s, b, "renotify"))
                    last = b
            prev_alert = st == "critical"
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_notifications_match_sequential(spark, request, which):
    data_dir = request.getfixturevalue(which)
    states = [(r.service, r.bucket_start, r.state) for r in apm.latency_monitor(spark, data_dir).collect()]
    got = {(r.service, r.bucket_start, r.reason) for r in apm.monitor_notifications(spark, data_dir).collect()}
    assert got == _brute_notifications(states)


def test_notifications_synthetic(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    states = [("s", t0 + dt.timedelta(minutes=i), "critical" if i < 70 or i > 72 else "ok") for i in range(80)]
    df = spark.createDataFrame(states, "service string, bucket_start timestamp, state string")
    got = sorted((r.bucket_start, r.reason) for r in ops.monitor_notifications(df).collect())
    mins = [(b - t0).total_seconds() / 60 for b, _ in got]
    assert mins == [0, 30, 60, 73]
    assert [r for _, r in got] == ["alert", "renotify", "renotify", "alert"]
