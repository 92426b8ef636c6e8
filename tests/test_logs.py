import datetime as dt
import re

import pytest
from tests.compare import normalize_rows, spark_rows


def _brute_templates(lines, threshold=0.5):
    """Straightforward sequential miner over all lines, for comparison."""
    buckets = {}
    out = {}
    for seq, ts, tokens in sorted(lines, key=lambda r: (r[1], r[0])):
        key = (len(tokens), tokens[0] if tokens else "")
        tpls = buckets.setdefault(key, [])
        best, best_sim = None, -1
        for t in tpls:
            sim = 1.0 if not tokens else sum(a == b or a == "<*>" for a, b in zip(t[1], tokens)) / len(tokens)
            if sim > best_sim:
                best, best_sim = t, sim
        if best is not None and best_sim >= threshold and best_sim > 0:
            best[1] = [a if a == b else "<*>" for a, b in zip(best[1], tokens)]
            best[2] += 1
            new = False
        else:
            best = [seq, list(tokens), 1]
            tpls.append(best)
            new = True
        out[seq] = (best[0], " ".join(best[1]), best[2], new)
    return out


def test_repeated_lines_match_sequential_miner(spark):
    from opsbeam.operators import templates
    t0 = dt.datetime(2026, 3, 2, 10)
    # Made-up lines of one bucket: runs of repeats after a new template, after
    # a generalisation, across ties and split over many small batches.
    texts = ["go a b c", "go x y z", "go x y z", "go a y z", "go a y z", "go a b z", "go a b z", "go a b z",
             "go q r s", "go a b c", "go a b c", "go x y z", "go", "go", "stop", "stop", "go q r s"]
    rows = [(i + 1, "svc", "job", text, t0 + dt.timedelta(seconds=i // 2), t0) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "seq long, entity string, job string, message string, ts timestamp, "
                                     "received_at timestamp").repartition(3)
    lines = [(seq, ts, text.split(" ")) for seq, _, _, text, ts, _ in rows]
    want = _brute_templates(lines)
    got = {r.seq: (r.template_id, r.template, r.occurrence_count, r.is_new_template)
           for r in templates.mine_templates(df).collect()}
    assert got == want


def _drift_brute_force(rows, min_change):
    counts, totals, text = {}, {}, {}
    for seq, ts, tid, tpl, occ in rows:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        counts[(tid, hour)] = counts.get((tid, hour), 0) + 1
        totals[hour] = totals.get(hour, 0) + 1
        if tid not in text or occ > text[tid][0]:
            text[tid] = (occ, tpl)
    out = {}
    one = dt.timedelta(hours=1)
    for hour in totals:
        if hour - one not in totals:
            continue
        for tid in text:
            share = counts.get((tid, hour), 0) / totals[hour]
            prev = counts.get((tid, hour - one), 0) / totals[hour - one]
            if abs(share - prev) >= min_change:
                direction = ("appeared" if prev == 0 else "vanished" if share == 0
                             else "rose" if share > prev else "fell")
                out[(tid, hour)] = (text[tid][1], counts.get((tid, hour), 0), round(share, 9), round(prev, 9),
                                    direction)
    return out


def test_template_drift_matches_brute_force(spark):
    from opsbeam.operators import templates
    h = dt.datetime(2026, 3, 2, 10)
    m = dt.timedelta(minutes=1)
    # Made-up mined lines: template 1 steady, 2 fades out, 3 appears late,
    # an hour with no lines breaks the chain, and a template text that was
    # generalised keeps its final (most absorbed) form.
    rows = []
    seq = 0
    plan = {0: [1, 1, 2, 2], 1: [1, 1, 1, 2], 2: [1, 1, 3, 3, 3], 4: [1, 3], 5: [3, 3, 3, 1]}
    occ = {}
    for hour, tids in plan.items():
        for i, tid in enumerate(tids):
            seq += 1
            occ[tid] = occ.get(tid, 0) + 1
            tpl = f"tpl {tid} <*>" if occ[tid] > 1 else f"tpl {tid} first"
            rows.append((seq, h + hour * 60 * m + i * m, tid, tpl, occ[tid]))
    df = spark.createDataFrame(rows, "seq long, ts timestamp, template_id long, template string, "
                                     "occurrence_count long")
    want = _drift_brute_force(rows, 0.05)
    got = {(r.template_id, r.hour_start): (r.template, r.lines, round(r.share, 9), round(r.prev_share, 9),
                                           r.direction)
           for r in templates.template_drift(df, 0.05).collect()}
    assert got == want
    assert {v[4] for v in got.values()} >= {"appeared", "vanished", "rose", "fell"}
    assert all(k[1] != h + dt.timedelta(hours=4) for k in got)
