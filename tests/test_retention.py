import pytest

from opsbeam.operators import retention as ops
from opsbeam.plans import retention
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("retention_preview", ops.RETENTION_PREVIEW_SQL),
    ("retention_summary", ops.RETENTION_SUMMARY_SQL),
    ("retention_cleanup", ops.RETENTION_SUMMARY_SQL),
    ("apply_retention", ops.APPLY_RETENTION_SQL),
    ("log_retention_by_age", ops.LOG_RETENTION_BY_AGE_SQL),
    ("pending_archives", ops.PENDING_ARCHIVES_SQL),
    ("reconcile_archive", ops.RECONCILE_ARCHIVE_SQL),
    ("merge_topology", ops.MERGE_TOPOLOGY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(retention, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


@pytest.mark.parametrize("text", ["2026-02-30", "2026-3-02", "20260302", "2026-03-02 ", "x"])
def test_invalid_cutoff_fails_before_reading(spark, text):
    with pytest.raises(ValueError):
        retention.retention_preview(spark, "/nonexistent/folder", text)


def test_merge_is_idempotent(spark, small_dir):
    from opsbeam.sources.tables import read_table
    posted = read_table(spark, small_dir, "service_edges")
    once = ops.merge_topology(None, posted)
    twice = ops.merge_topology(once, posted.sample(0.5, seed=3))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_reconcile_tables_matches_counts(spark):
    from collections import Counter

    from opsbeam.operators.retention import reconcile_tables
    # Made-up rows: a row missing on the replica, one only there, a repeated
    # row held fewer and more times, NULLs that must compare equal.
    primary = [(1, "a", 1.5), (1, "a", 1.5), (2, None, None), (3, "c", 0.0), (4, "d", 2.0), (5, None, 7.0)]
    replica = [(1, "a", 1.5), (2, None, None), (2, None, None), (3, "c", 0.0), (6, "f", 1.0), (5, None, 7.0)]
    schema = "id long, name string, v double"
    got = {(r.id, r.name, r.v): (r.primary_copies, r.replica_copies, r.side)
           for r in reconcile_tables(spark.createDataFrame(primary, schema),
                                     spark.createDataFrame(replica, schema)).collect()}
    p, r = Counter(primary), Counter(replica)
    want = {}
    for row in set(p) | set(r):
        if p[row] != r[row]:
            side = ("primary_only" if r[row] == 0 else "replica_only" if p[row] == 0
                    else "fewer_on_replica" if p[row] > r[row] else "more_on_replica")
            want[row] = (p[row], r[row], side)
    assert got == want
    assert {v[2] for v in got.values()} == {"primary_only", "replica_only", "fewer_on_replica", "more_on_replica"}
    same = spark.createDataFrame(primary, schema)
    assert reconcile_tables(same, same).count() == 0
