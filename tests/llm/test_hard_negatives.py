import math
import random

import pytest
from pyspark.sql import functions as F

from opsbeam.llm import hard_negatives as module
from opsbeam.llm.hard_negatives import hard_negatives


def expected(rows: list[tuple]) -> list[tuple]:
    """All scores of all pairs, compared one by one."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    rows = [min(r for r in rows if r[0] == i) for i in sorted({r[0] for r in rows})]
    out = []
    for me, label, v in rows:
        if me % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if i != me)
            for p, i, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                out += [(me, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("shard", [60, 4096])
def test_equals_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(module, "BLOCK", shard // 2)
    monkeypatch.setattr(module, "STEP", 16)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(60)]  # ties
    rows += [(5, rows[7][1], 0), (3, rows[3][1], rows[3][2]), (2000, None, 1), (2005, [1.0, None], 1), (None, [1.0], 1),
             (2010, [float("nan")] * 7, 1), (2015, [float("inf")] * 7, 1), (2020, [1.0] * 7, None), (2025, [], 1),
             (2030, [900.0, 3.0, 1.0], 2), (2035, [800.0, -7.5], 2), (2036, [700.0], 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, shard int")
    got = hard_negatives(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert got.count() == len(expected(rows)) > 500


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(df, F.col("vec_id") % 5 == 0).count() == 0
