import datetime as dt
import tempfile
import time

from pyspark.sql import functions as F

from opsbeam.operators.metrics import ewma_anomalies
from opsbeam.sources.ingest import valid_metric_points
from opsbeam.sources.tables import SCHEMAS, read_table
from opsbeam.streaming import baselines, jobs
from opsbeam.streaming.baselines import StoredBaselines
from tests.compare import spark_rows

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 3, 2, tzinfo=UTC)
FAR = dt.datetime(2100, 1, 1, tzinfo=UTC)


def _beat(spark, time):
    return spark.createDataFrame([(None, None, None, None, time, time)], SCHEMAS["metric_points"])


def test_resets_cut_series_over_restarts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(baselines, "MERGE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="opsbeam-baselines-")
    raw = read_table(spark, odd_dir, "metric_points")
    lag = F.unix_micros("received_at") - F.unix_micros(F.coalesce("ts", "received_at"))
    accepted = raw.filter((lag <= 6 * 3600 * 10**6) & (lag >= -300 * 10**6))
    entity = accepted.groupBy("entity").count().orderBy(F.desc("count")).filter("entity is not null").first().entity
    resets = [(entity, DAY + dt.timedelta(hours=h)) for h in (3, 3, 9)] + [(None, DAY + dt.timedelta(hours=6)), ("none", DAY)]
    spark.createDataFrame(resets, baselines.REQUEST_SCHEMA).write.parquet(f"{root}/requests")

    hour = F.floor((F.unix_micros("received_at") - int(DAY.timestamp()) * 10**6) / (4 * 3600 * 10**6))
    for i in range(3):
        part = raw.filter(hour == i if i < 2 else (hour >= 2) | (hour < 0))
        rest = accepted.filter(hour > i if i < 2 else F.lit(False)).agg(F.min(F.coalesce("ts", "received_at"))).first()[0]
        part.coalesce(2).write.mode("append").parquet(f"{root}/inbox")
        time.sleep(1.1)
        _beat(spark, rest.astimezone(UTC) if rest else FAR).write.mode("append").parquet(f"{root}/inbox")
        time.sleep(1.1)
        stream = StoredBaselines(spark, f"{root}/job", f"{root}/requests")
        stream.run(jobs.read_stream(spark, f"{root}/inbox", "metric_points", files_per_trigger=2))

    points = valid_metric_points(accepted)
    six = F.lit(DAY + dt.timedelta(hours=6))
    piece = (F.col("ts") >= six).cast("int")
    for h in (3, 9):
        piece = piece + ((F.col("entity") == entity) & (F.col("ts") >= F.lit(DAY + dt.timedelta(hours=h)))).cast("int")
    cut = ewma_anomalies(points.withColumn("metric", F.concat_ws("#", "metric", piece)))
    want = cut.withColumn("metric", F.regexp_extract("metric", r"(?s)(.*)#\d+$", 1))
    got = stream.anomalies()
    assert got.count() > 0 and got.select("seq").distinct().count() == got.count()
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(want) != spark_rows(ewma_anomalies(points))
    rejected = raw.join(accepted.select("seq"), "seq", "left_anti").select("seq").distinct().count()
    assert stream.side_table("late").count() + stream.side_table("invalid").join(
        accepted.select("seq"), "seq", "left_anti").count() == rejected
    assert stream.side_table("behind").count() == 0


def test_point_behind_a_heartbeat_is_kept_aside(spark):
    root = tempfile.mkdtemp(prefix="opsbeam-baselines-")
    stream = StoredBaselines(spark, root, f"{root}/requests")
    schema = SCHEMAS["metric_points"]

    def point(seq, minute):
        ts = DAY + dt.timedelta(minutes=minute)
        return (seq, "api-a", "cpu_pct", 1.0 + seq % 3 if seq < 90 else 500.0, ts, ts + dt.timedelta(minutes=5))

    first = spark.createDataFrame([point(i, i) for i in range(30)], schema).union(_beat(spark, DAY + dt.timedelta(minutes=30)))
    stream.process(first, 0)
    stream.process(first, 0)  # as after a stop before Spark noted the end of the batch
    assert stream.anomalies().count() == 0
    stream.process(spark.createDataFrame([point(3, 3), point(95, 10), point(99, 40)], schema).union(_beat(spark, FAR)), 1)
    assert [r.seq for r in stream.anomalies().collect()] == [99]
    assert [r.seq for r in stream.side_table("behind").collect()] == [95]
