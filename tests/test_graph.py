import pytest

from opsbeam.operators import graph
from opsbeam.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_upstream_pairs(spark, request, which):
    d = request.getfixturevalue(which)
    df = graph.upstream_pairs(read_table(spark, d, "service_edges"), 3)
    assert_same(df, duck(d), graph.UPSTREAM_PAIRS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_related_pairs(spark, request, which):
    d = request.getfixturevalue(which)
    df = graph.related_pairs(read_table(spark, d, "service_edges"), 2)
    assert_same(df, duck(d), graph.RELATED_PAIRS_SQL)


def test_direction_and_siblings(spark):
    # Two callers of one database are not related; direction is kept.
    e = spark.createDataFrame([("db", "api1", None), ("db", "api2", None), ("api1", "web", None)],
                              "upstream string, downstream string, added_at timestamp")
    up = {(r.upstream, r.downstream): r.hops for r in graph.upstream_pairs(e, 3).collect()}
    assert up[("db", "web")] == 2 and ("web", "db") not in up and ("api1", "api2") not in up
    rel = {(r.a, r.b) for r in graph.related_pairs(e, 2).collect()}
    assert ("api1", "api2") not in rel and ("web", "db") in rel and ("db", "db") in rel


def test_components(spark):
    e = spark.createDataFrame([("a", "b", None), ("c", "b", None), ("x", "y", None), ("y", "y", None)],
                              "upstream string, downstream string, added_at timestamp")
    comp = dict(graph.weak_components(e).collect())
    assert comp == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
