"""Each job against a plain sequential version over all rows."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opsbeam.operators import failover
from opsbeam.plans import apm, fleet
from opsbeam.sources.tables import read_table
from tests.compare import normalize_rows, spark_rows

BOTH = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


@pytest.fixture
def data_dir(request, which):
    return request.getfixturevalue(which)


def rows(spark, data_dir, table):
    return list(dict.fromkeys(tuple(r) for r in read_table(spark, data_dir, table).collect()))


@BOTH
def test_head_blockers(spark, data_dir):
    waits = defaultdict(set)
    for server, at, waiter, blocker in rows(spark, data_dir, "db_lock_waits"):
        if waiter != blocker:
            waits[server, at, blocker].add(waiter)
    waiting = {(s, t, w) for (s, t, _), all_ in waits.items() for w in all_}
    threads = {(r[0], r[1], r[2]): r[3] for r in rows(spark, data_dir, "db_transactions")}
    want = []
    for head in waits.keys() - waiting:
        held, todo = set(), [head[2]]
        while todo:
            new = waits.get((*head[:2], todo.pop()), set()) - held
            held |= new
            todo += new
        thread = threads.get(head)
        want.append((*head, len(held), thread, None if thread is None else f"KILL {thread};"))
    assert spark_rows(fleet.head_blockers(spark, data_dir)) == normalize_rows(want)


def test_head_blockers_follow_long_chains_and_circles(spark):
    waits = [("s", None, i, i + 1) for i in range(12)] + [("s", None, 50, 51), ("s", None, 51, 50), ("s", None, 60, 60)]
    df = spark.createDataFrame(waits, "server string, snapshot_ts timestamp, requesting_trx_id long, blocking_trx_id long")
    df = df.withColumn("snapshot_ts", F.lit("2026-01-01").cast("timestamp"))
    trx = spark.createDataFrame([], "server string, snapshot_ts timestamp, trx_id long, thread_id long")
    assert [(r.trx_id, r.blocked, r.kill_command) for r in failover.head_blockers(df, trx).collect()] == [(12, 12, None)]


@BOTH
def test_failover_report(spark, data_dir):
    clusters = defaultdict(list)
    for r in {tuple(r): r for r in read_table(spark, data_dir, "db_checks").collect()}.values():
        if r.reachable is not None and re.search("-[ab]$", r.server):
            clusters[r.server[:-2]].append(r)
    want = []
    for cluster, probes in clusters.items():
        state, earlier, last, periods = {}, {}, None, []
        for r in sorted(probes, key=lambda r: (r.ts, r.seq)):
            state[r.server] = r.reachable and r.in_recovery is False
            if len(state) == 2 and state != last:
                before, delay = earlier.get(r.server), None
                if state[r.server] and before and before.in_recovery and before.last_replay_ts:
                    delay = (before.ts - before.last_replay_ts).total_seconds()
                names = sorted(k for k, v in state.items() if v)
                periods.append([cluster, r.ts, r.seq, None, ["no_primary", "ok", "split_brain"][len(names)], names, delay])
                if len(periods) > 1:
                    periods[-2][3] = r.ts
                last = dict(state)
            if r.reachable:
                earlier[r.server] = r
        want += periods
    assert want and spark_rows(fleet.failover_report(spark, data_dir)) == normalize_rows(want)


@BOTH
def test_restorable_ranges(spark, data_dir):
    held = defaultdict(set)
    for server, location, name, size, _ in rows(spark, data_dir, "archive_files"):
        if name and re.fullmatch("[0-9A-F]{24}", name) and int(name[16:], 16) <= 255 and size == 16777216:
            held[server, name[:8], location].add(int(name[8:16], 16) * 256 + int(name[16:], 16))
    want = []
    for server, timeline in {k[:2] for k in held}:
        remote, local = held[server, timeline, "remote"], held[server, timeline, "local"]
        name = lambda p: f"{timeline}{p // 256:08X}{p % 256:08X}"
        starts = sorted(p for p in remote if p - 1 not in remote)
        ends = sorted(p for p in remote if p + 1 not in remote)
        for i, (a, b) in enumerate(zip(starts, ends)):
            gap = set(range(b + 1, starts[i + 1])) if i + 1 < len(starts) else None
            want.append((server, timeline, name(a), name(b), b - a + 1, None if gap is None else len(gap),
                         None if gap is None else len(gap & local)))
    assert want and spark_rows(fleet.restorable_ranges(spark, data_dir)) == normalize_rows(want)


@BOTH
def test_merge_split_brain(spark, data_dir):
    copies = defaultdict(dict)
    for payment, server, *values in rows(spark, data_dir, "server_payments"):
        if re.search("-[ab]$", server):
            copies[server[:-2], payment][server] = tuple(values)
    merged, conflicts = [], []
    for key, by in copies.items():
        both = sorted(by.values(), key=lambda v: v[3], reverse=True)
        if len(both) == 2 and both[0] != both[1] and both[0][3] == both[1][3]:
            conflicts += [(*key, s, *v) for s, v in by.items()]
        else:
            merged.append((*key, *both[0], "single" if len(both) == 1 else "same" if both[0] == both[1] else "newer"))
    got, other = failover.merge_split_brain(read_table(spark, data_dir, "server_payments"))
    assert spark_rows(got) == normalize_rows(merged) == spark_rows(fleet.merge_split_brain(spark, data_dir))
    assert spark_rows(other) == normalize_rows(conflicts)


@BOTH
def test_scaling_rollouts(spark, data_dir):
    pods = defaultdict(list)
    for _, queue, _, ready, ended in rows(spark, data_dir, "pod_runs"):
        if ready is not None:
            pods[queue].append((ready, ended))
    want = []
    for d in fleet.scaling_decisions(spark, data_dir).collect():
        own = pods[d.queue]
        times = [d.ts] + sorted(t for p in own for t in p if t and 0 < (t - d.ts).total_seconds() <= 60)
        count = lambda t: sum(a <= t and (b is None or b > t) for a, b in own)
        at = next((t for t in times if own and count(t) == d.to_replicas), None)
        want.append((d.queue, d.ts, d.seq, d.from_replicas, d.to_replicas, at, "rolled_out" if at else "failed"))
    assert want and spark_rows(fleet.scaling_rollouts(spark, data_dir)) == normalize_rows(want)


@BOTH
def test_check_topology(spark, data_dir):
    declared = {(r[0], r[1]) for r in rows(spark, data_dir, "service_edges")}
    calls = {(r.upstream, r.downstream): r.calls for r in apm.service_map(spark, data_dir).collect()}
    want = [(*p, calls.get(p, 0), "confirmed" if p in declared and p in calls else "unseen" if p in declared else "undeclared")
            for p in declared | calls.keys()]
    assert want and spark_rows(apm.check_topology(spark, data_dir)) == normalize_rows(want)


@BOTH
def test_request_bottlenecks(spark, data_dir):
    traces = defaultdict(dict)
    for r in read_table(spark, data_dir, "spans").withColumn("us", F.unix_micros("ts")).collect():
        if r.duration_s is not None and 0 <= r.duration_s < float("inf"):
            traces[r.trace_id][r.span_id] = r
    sums = defaultdict(lambda: [set(), 0, 0])
    end = lambda r: r.us + int(r.duration_s * 1e6 + 0.5)
    for trace, spans in traces.items():
        roots = [r for r in spans.values() if r.parent_span_id is None]
        entry = min(roots, key=lambda r: (r.ts, r.span_id), default=None)
        if entry is None or entry.env != "prod":
            continue
        children = defaultdict(list)
        for r in spans.values():
            if r.parent_span_id != r.span_id:
                children[r.parent_span_id].append(r)
        for r in spans.values():
            own, at = end(r) - r.us, r.us
            for a, b in sorted((c.us, end(c)) for c in children[r.span_id]):
                a, b = max(a, at), min(b, end(r))
                own, at = own - max(0, b - a), max(at, b)
            total = sums[entry.service, entry.resource, r.service, r.resource]
            total[0].add(trace)
            total[1] += 1
            total[2] += own
    whole = defaultdict(int)
    for key, (_, _, own) in sums.items():
        whole[key[:2]] += own
    want = [(*k, len(t), n, own, own / whole[k[:2]] if whole[k[:2]] else None) for k, (t, n, own) in sums.items()]
    assert want and spark_rows(apm.request_bottlenecks(spark, data_dir)) == normalize_rows(want)
