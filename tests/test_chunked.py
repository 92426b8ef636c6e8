import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from opsbeam.operators import chunked


def _data(spark):
    rng = random.Random(5)
    rows = []
    # Made-up rows: a hot key with many rows, a sparse key, NULL values and tied times.
    for i in range(400):
        key = "hot" if i % 5 else "cold"
        ts = rng.randrange(0, 50) * 7
        v = None if rng.random() < 0.3 else rng.randrange(100)
        rows.append((key, ts, i, v))
    return spark.createDataFrame(rows, "k string, t long, seq long, v long")


def test_chunked_matches_plain_windows(spark):
    df = chunked.with_chunk(_data(spark), F.col("t"), 20)
    w = Window.partitionBy("k").orderBy("t", "seq")
    plain = df.select("seq",
                      F.row_number().over(w).alias("n"),
                      F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
                      F.lag("v").over(w).alias("prev"))
    want = {r.seq: (r.n, r.last, r.prev) for r in plain.collect()}
    got_n = {r.seq: r.n for r in chunked.row_numbers(df, ["k"], ["t", "seq"]).collect()}
    got_last = {r.seq: r.last for r in chunked.running_last(df, ["k"], ["t", "seq"], {"last": F.col("v")}).collect()}
    got_prev = {r.seq: r.prev for r in chunked.previous_value(df, ["k"], ["t", "seq"], "v", "prev").collect()}
    assert {s: (got_n[s], got_last[s], got_prev[s]) for s in want} == want
