import os
import tempfile

from opsbeam.sources.ingest import valid_metric_points
from opsbeam.sources.tables import read_records, read_table
from tests.compare import spark_rows


def test_json_records_equal_table(spark, odd_dir):
    raw = read_table(spark, odd_dir, "metric_points")
    folder = tempfile.mkdtemp(prefix="opsbeam-json-")
    raw.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder + "/points")
    # A made-up broken line and a record with an unparsable value, as a client could send.
    with open(os.path.join(folder, "points", "extra.json"), "w") as f:
        f.write('{"seq": 99000001, "entity": "web-1", "metric": "cpu_pct", "value": "high"}\n')
        f.write("not a record\n")
    records, malformed = read_records(spark, folder + "/points", "metric_points")
    assert sorted(r.raw for r in malformed.collect())[-1] == "not a record"
    assert records.count() == raw.count() + 2
    assert records.filter("seq = 99000001").first().value is None
    assert spark_rows(valid_metric_points(records)) == spark_rows(valid_metric_points(raw))
