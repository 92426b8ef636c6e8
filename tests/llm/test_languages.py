import os

from pyspark.sql import functions as F

from opsbeam.llm.languages import fit, identify
from opsbeam.llm.queries import text_languages
from tests.conftest import data_root

# Invented sentences of made-up words.
A = ["the thing was on a hill", "that other thing and those", "with this there is nothing", "then she went there"]
B = ["être où ça passé déjà", "garçon très léger à côté", "élève près du théâtre", "même forêt, même été"]


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = text_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = got.filter("held_out").join(docs, "doc_id").filter("lang_pred <> 'und'").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert got.count() == docs.count() and got.filter("score not between 0 and 1").count() == 0


def test_odd_texts(spark):
    rows = [(i, t, "a", 1.0) for i, t in enumerate(A * 3)] + [(50 + i, t, "b", 1.0) for i, t in enumerate(B * 3)]
    learned = spark.createDataFrame([*rows, (90, None, "a", 1.0), (91, "lost", None, 1.0), (92, "", "b", 1.0)],
                                    "doc_id long, text string, lang string, score double")
    model = fit(learned)
    assert set(model.languages) == {"a", "b"}
    texts = [(1, None, None), (2, "", None), (3, "12 % \n", "a"), (4, "there was nothing on that hill", "b"),
             (5, "où est le théâtre, élève?", None), (5, "où est le théâtre, élève?", None), (None, "the " * 800_000, "b"),
             (7, "ж", None)]
    new = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = sorted(((r.doc_id or 0, r.lang_pred, r.near) for r in identify(new, model, F.col("doc_id")).collect()))
    assert [g[:2] for g in got[:-1]] == [(0, "a"), (1, "und"), (2, "und"), (3, "und"), (4, "a"), (5, "b"), (5, "b")]
    assert got[-1][1] in ("a", "b") and not got[-1][2]
    assert fit(learned.limit(0)) is None
    assert {r.lang_pred for r in identify(new, None, F.col("doc_id")).collect()} == {"und"}
    assert identify(new.limit(0), model, F.col("doc_id")).count() == 0
