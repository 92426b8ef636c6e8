import pytest

from opsbeam.operators import fleet as ops
from opsbeam.plans import fleet
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("active_query_counts", ops.ACTIVE_QUERY_COUNTS_SQL),
    ("slow_queries", ops.SLOW_QUERIES_SQL),
    ("locked_queries", ops.LOCKED_QUERIES_SQL),
    ("lock_chains", ops.LOCK_CHAINS_SQL),
    ("statement_load", ops.STATEMENT_LOAD_SQL),
    ("db_health_report", ops.DB_HEALTH_REPORT_SQL),
    ("uptime_transitions", ops.UPTIME_TRANSITIONS_SQL),
    ("replication_health", ops.REPLICATION_HEALTH_SQL),
    ("backlog_counts", ops.BACKLOG_COUNTS_SQL),
    ("required_capacity", ops.REQUIRED_CAPACITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(fleet, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scaling_decisions_match_sequential(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cap = fleet.required_capacity(spark, data_dir).collect()
    last = {}
    want = set()
    for r in sorted((r for r in cap if r.direction in ("up", "down")), key=lambda r: (r.queue, r.ts, r.seq)):
        if r.queue not in last or (r.ts - last[r.queue]).total_seconds() >= 60:
            want.add((r.queue, r.seq, r.current_replicas, r.desired, r.direction))
            last[r.queue] = r.ts
    got = {(r.queue, r.seq, r.from_replicas, r.to_replicas, r.direction)
           for r in fleet.scaling_decisions(spark, data_dir).collect()}
    assert got == want


def test_cooldown_equal_elapsed_fires(spark):
    import datetime as dt
    from opsbeam.operators.scan import cooldown_filter
    t0 = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("k", t0 + dt.timedelta(seconds=s), s) for s in (0, 200, 300, 599, 600)],
                               "key string, ts timestamp, n long")
    fired = sorted(r.n for r in cooldown_filter(df, ["key"], ["ts", "n"], "ts", 300).collect())
    assert fired == [0, 300, 600]


def test_statement_with_a_long_value_list(spark):
    values = ", ".join(str(i) for i in range(100_000))
    df = spark.createDataFrame([(f"SELECT a FROM t WHERE id IN ({values}) AND b = 'x'",)], "info string")
    assert df.select(ops.statement_shape(df["info"])).first()[0] == "select a from t where id in (?) and b = ?"
