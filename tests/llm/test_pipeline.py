"""All texts and credentials here are invented for the tests."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from opsbeam.llm.byte_pairs import decode_ids
from opsbeam.llm.queries import rank_file


def test_every_decision_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(5)) for _ in range(n))
    clean, item = text(120), text(30)
    docs = [(1, clean), (2, clean), (3, clean + " more"), (4, "too short"), (5, f"{text(90)} {item} {text(20)}"),
            (6, f"{text(60)} password=hunter2345 {text(5)}"), (7, text(40)), (8, None), (7, None)]
    rows = [(i, t, "en", f"s{i}", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "ids"]
    got = {r.doc_id: bytes(r.bytes).decode() for r in decode_ids(out, rank_file()).collect()}
    assert sorted(got) == [1, 6, 7] and os.path.exists(rank_file())
    assert got[1] == clean and got[7] == docs[6][1]
    assert got[6] == docs[5][1].replace("password=hunter2345", "[removed]")


def test_other_columns_pass_unchanged_whatever_their_names(spark, tmp_path):
    names = ["row", "id", "row_key", "kept", "spans", "quality", "bad_doc", "leak_doc", "live_spans", "item_id", "stratum"]
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text + " token=a1b2c3d4", "en", "s"), (2, text, "en", "s"), (3, None, None, None)],
                                 "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *(F.lit(name).alias(name) for name in names))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for rows, left in ((docs, {1: [1, 2], 2: [1, 3], 3: [1, 2, 3], 4: [1, 2, 3]}), (docs.limit(0), {})):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4], 1):
            out = stage(spark, rows, str(tmp_path))
            assert out.schema.names == docs.schema.names
            got = out.collect()
            assert sorted(r.doc_id for r in got) == left.get(number, [])
            assert all(r[name] == name for r in got for name in names)
