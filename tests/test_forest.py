import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from opsbeam.operators import features, forest
from opsbeam.plans import forest as plans
from opsbeam.sources.ingest import valid_metric_points
from opsbeam.sources.tables import read_table
from opsbeam.streaming import jobs

FEATS = ["cpu_pct", "mem_pct", "latency_ms"]


def _brute_align(points):
    out = {}
    by_entity = {}
    for p in points:
        by_entity.setdefault(p.entity, []).append(p)
    for e, rows in by_entity.items():
        latest = {}
        for p in sorted(rows, key=lambda r: (r.ts, r.seq)):
            if p.metric in FEATS:
                latest[p.metric] = p.value
            if len(latest) == len(FEATS):
                out[p.seq] = (e, [latest[f] for f in FEATS])
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_align_and_attribution_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    pts = valid_metric_points(read_table(spark, d, "metric_points"))
    want = _brute_align(pts.collect())
    vec = features.align_features(pts)
    got = {r.seq: (r.entity, list(r.features)) for r in vec.collect()}
    assert got == want
    rows = sorted(vec.collect(), key=lambda r: (r.entity, r.ts, r.seq))
    attr = {r.seq: r for r in features.feature_attribution(vec).collect()}
    hist = {}
    for r in rows:
        h = hist.setdefault(r.entity, [])
        h.append(list(r.features))
        win = np.array(h[-200:])
        mean, sd = win.mean(axis=0), win.std(axis=0)
        sd[sd == 0] = 1e-9
        dev = np.where(np.ptp(win, axis=0) == 0, 0, np.abs(np.array(r.features) - mean) / sd)
        order = sorted(range(3), key=lambda i: (-dev[i], i))
        a = attr[r.seq]
        assert a.window_size == len(win)
        assert [t.feature for t in a.top_features] == [FEATS[i] for i in order]
        assert np.allclose([t.deviation for t in a.top_features], [dev[i] for i in order], rtol=1e-6, atol=1e-6)


def test_isolation_scores_separate_outliers():
    rng = np.random.default_rng(7)
    # Made-up data: a correlated normal cloud, and held-out points that break the correlation.
    base = rng.normal(0, 1, size=(400, 1))
    cloud = np.hstack([base, base * 2 + rng.normal(0, 0.1, size=(400, 1)), rng.normal(0, 1, size=(400, 1))])
    odd = np.hstack([rng.normal(0, 1, size=(30, 1)) + 4, rng.normal(0, 1, size=(30, 1)) - 6,
                     rng.normal(0, 1, size=(30, 1))])
    train, normal_test = cloud[:200], cloud[200:]
    scores = forest.isolation_scores(train, np.vstack([normal_test, odd]), 100, np.random.default_rng(1))
    thr = np.quantile(scores[:200], 0.95)
    fp = (scores[200:400] > thr).mean()
    hit = (scores[400:] > thr).mean()
    assert hit > 0.9 and hit > 2 * fp
    assert np.all((scores > 0) & (scores <= 1))


def test_forest_epochs_and_flags(spark):
    base = dt.datetime(2026, 1, 1)
    rng = np.random.default_rng(3)
    rows = []
    # Made-up vectors for one entity: 300 normal observations with a burst of extreme ones.
    for i in range(300):
        v = rng.normal(50, 1, size=3)
        if 250 <= i < 255:
            v = v + 40
        rows.append((i, "svc", base + dt.timedelta(seconds=i), [float(x) for x in v]))
    df = spark.createDataFrame(rows, "seq long, entity string, ts timestamp, features array<double>")
    flagged = forest.forest_anomalies(df).collect()
    seqs = {r.seq for r in flagged}
    assert {250, 251, 252, 253, 254} <= seqs
    # Nothing before the first fit is scored; epochs follow the refit period.
    assert min(seqs) >= 29
    for r in flagged:
        assert r.epoch == (r.seq + 1 - 30) // 51
    assert len(seqs) < 0.2 * 300


def test_multivariate_signal_text(spark):
    flagged = spark.createDataFrame([(5, "svc", None, 0.7)], "seq long, entity string, ts timestamp, score double")
    attr = spark.createDataFrame([(5, [("mem_pct", 2.25), ("cpu_pct", 1.0)])],
                                 "seq long, top_features array<struct<feature:string,deviation:double>>")
    r = plans.multivariate_signals_frame(flagged, attr, FEATS).first()
    assert r.description == ("multivariate outlier across cpu_pct, mem_pct, latency_ms "
                             "(top factor: mem_pct, 2.2σ from window mean)")
    assert r.severity == "critical" and r.source_id == "iforest" and r.kind == "multivariate"


def test_forest_work_of_one_entity_is_dealt_out(spark):
    df = spark.range(6000).selectExpr("id AS seq", "'svc' AS entity", "timestamp_seconds(id) AS ts",
                                      "array(rand(1), rand(2), rand(3)) AS features")
    flagged = forest.forest_anomalies(df, trees=5)
    assert flagged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = flagged.withColumn("task", spark_partition_id()).select("task").distinct().count()
    assert tasks > 1


def test_streamed_vectors_leave_in_runs_that_score_alike():
    # Made-up points of one entity, released in two parts.
    rng = np.random.default_rng(5)
    points = pd.DataFrame({"seq": range(5000), "ts_us": range(5000), "metric": [FEATS[i % 3] for i in range(5000)],
                           "value": rng.normal(50, 5, 5000)})
    step = jobs._vector_runs_step(FEATS, 200, 30, 50)
    state, first = step(("svc",), None, points[:1234])
    _, second = step(("svc",), state, points[1234:])
    runs = pd.concat([first, second])
    assert len(runs) > 3
    outliers = forest.epoch_scorer(200, 30, 50, 0.05, 10, 42, 256)
    got = [(int(r.seq[f.position - r.start]), f.epoch, f.score, f.threshold) for r in runs.itertuples()
           for f in outliers("svc", r.number, r.vectors.reshape(-1, 3), r.start).itertuples()]
    _, whole = step(("svc",), None, points)
    vectors = np.vstack([r.vectors.reshape(-1, 3)[r.start:] for r in whole.itertuples()])
    want = [(f.position + 2, f.epoch, f.score, f.threshold) for f in outliers("svc", 1, vectors, 0).itertuples()]
    assert got == want


def test_attribution_over_several_blocks(spark):
    # 600 vectors fill three blocks of 200 exactly, so a fourth holds only rows that came before it.
    df = spark.range(600).selectExpr("id AS seq", "'svc' AS entity", "timestamp_seconds(id) AS ts",
                                     "array(rand(1), id div 250, rand(3)) AS features").checkpoint()
    x = np.array([r.features for r in df.orderBy("seq").collect()], dtype=float)
    mean, sd, flat = features.window_stats(x, 0, 200)
    got = {r.seq: r for r in features.feature_attribution(df, block=200).collect()}
    assert len(got) == 600
    for i in range(600):
        w = x[max(i - 199, 0): i + 1]
        assert np.allclose(mean[i], w.mean(axis=0)) and np.allclose(sd[i], w.std(axis=0))
        assert flat[i].tolist() == (np.ptp(w, axis=0) == 0).tolist()
        dev = np.where(flat[i], 0, np.abs(x[i] - w.mean(axis=0)) / np.where(sd[i] == 0, 1e-9, sd[i]))
        assert got[i].window_size == len(w)
        assert np.allclose([t.deviation for t in got[i].top_features], sorted(dev, reverse=True))
