import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from opsbeam.plans import incidents
from opsbeam.sources.store import read_version
from opsbeam.sources.tables import read_table
from tests.compare import spark_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return [read_table(spark, odd_dir, t) for t in ("metric_points", "log_lines", "service_edges", "remediation_rules")]


def test_runs_over_parts_equal_one_run(spark, tables):
    points, lines, edges, rules = tables
    one, many = (tempfile.mkdtemp(prefix="opsbeam-job-") for _ in range(2))
    incidents.run_incident_job(spark, points, lines, edges, rules, one)
    late = F.col("received_at") >= F.lit(dt.datetime(2026, 3, 2, 9, 0, tzinfo=UTC))
    # late arrivals from the first hours come with the second part
    first = incidents.run_incident_job(spark, points.filter(~late), lines.filter(~late), edges, rules, many)
    before = {r.incident_id: r for r in first.collect()}
    incidents.run_incident_job(spark, points.filter(late), lines.filter(late), edges, rules, many)
    for name in ("signals", "incidents", "remediations"):
        assert spark_rows(read_version(spark, many, name)) == spark_rows(read_version(spark, one, name))

    after = {r.incident_id: r for r in read_version(spark, many, "incidents").collect()}
    want = {k: "opened" if k not in before else "removed" if k not in after else "changed"
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    got = incidents.changed_incidents(spark, many).collect()
    assert {r.incident_id: r.change for r in got} == want and {"opened", "changed"} <= set(want.values())
    for r in got:
        row = r.asDict()
        del row["change"]
        assert row == after.get(r.incident_id, before.get(r.incident_id)).asDict()

    incidents.run_incident_job(spark, points.filter(late), lines.filter(late), edges, rules, many)
    assert incidents.changed_incidents(spark, many).count() == 0
