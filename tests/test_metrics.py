import pytest

from opsbeam.operators import metrics as ops
from opsbeam.plans import metrics
from opsbeam.sources import ingest
from opsbeam.plans.ingest import ingest_metric_points_frame
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("ewma_anomalies", ops.EWMA_ANOMALIES_SQL),
    ("series_baselines", ops.SERIES_BASELINES_SQL),
    ("metric_signals", ops.METRIC_SIGNALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(metrics, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_warmup_step_and_damping(spark):
    import datetime as dt
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up series: 20 alternating points, a jump, then a return to normal.
    vals = [10.0 + (i % 2) for i in range(20)] + [100.0, 10.0]
    rows = [(i, "svc", "m", v, base + dt.timedelta(seconds=i)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "seq long, entity string, metric string, value double, ts timestamp")
    out = ops.ewma_anomalies(df).collect()
    assert [r.seq for r in out] == [20]
    assert out[0].severity == "critical"
    mean = sum(vals[:20]) / 20
    assert abs(out[0].baseline_mean - mean) < 1e-12
    base_rows = ops.series_baselines(df).collect()
    assert base_rows[0].points == 22


def test_metric_signal_rounding(spark):
    df = spark.createDataFrame([(1, "e", "latency_ms", 2.675, -0.001, 101.225, 99.745, "warning", None)],
                               "seq long, entity string, metric string, value double, z_score double, "
                               "baseline_mean double, baseline_std double, severity string, ts timestamp")
    r = ops.metric_signals(df).first()
    assert r.description == "latency_ms = 2.67 (z=-0.00, baseline 101.22±99.75)"
    assert r.source_id == "e:latency_ms" and r.score == 0.001
