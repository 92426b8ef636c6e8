"""Names the language of texts by the nearest centroid of byte n-grams.

A text is a vector of its n-grams of one to four bytes, weighted by how often they occur
in it and how few texts have them. Each language has several centroids, found by clustering
a sample of its texts, so that one language can hold unlike kinds of text. A text gets the
language of the centroid with the highest cosine, and is marked as far off if that is lower
than almost all texts of that centroid have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.llm.text_arrays import SLICE_BYTES, column_bytes, slices
from opsbeam.session import ship_package

UNKNOWN = "und"
GRAMS = 4  # n-grams of one to so many bytes
BITS = 14
WIDTH = 1 << BITS  # n-grams are hashed to so many numbers
TOGETHER = 16  # texts whose n-grams are counted at a time
SAMPLE = 1000  # texts of each language that are clustered, on average
CENTROIDS = 4  # of each language, at most
OUTSIDE = 0.005  # the share of a centroid's own texts that may count as far off

# Letters of ASCII stay, other ASCII characters count as spaces; bytes of other characters stay.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class Model:
    languages: list[str]  # of each centroid
    weights: np.ndarray  # of each n-gram
    centroids: np.ndarray  # n-grams by centroids, each of length 1
    limits: np.ndarray  # the least cosine that is near


def _counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows at a time, how often which n-gram is in which of them."""
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    for first, last in slices(column):
        data, offsets = column_bytes(column[first:last])
        data = _LETTERS[data]
        for start in range(0, last - first, TOGETHER):
            cuts = offsets[start:start + TOGETHER + 1]
            rows = np.repeat(np.arange(len(cuts) - 1) * WIDTH, np.diff(cuts))
            ends = np.repeat(cuts[1:], np.diff(cuts))
            times = np.zeros((len(cuts) - 1) * WIDTH + 1, np.int64)  # and those that run beyond their text
            for at in range(cuts[0], cuts[-1], SLICE_BYTES):  # a single text may be longer
                size = min(SLICE_BYTES, cuts[-1] - at)
                part = np.zeros(size + GRAMS - 1, np.uint32)
                part[:len(data) - at] = data[at:at + len(part)]
                room = ends[at - cuts[0]:][:size] - np.arange(at, at + size)
                keys, gram = np.empty((GRAMS, size), np.int64), np.zeros(size, np.uint32)
                for n in range(GRAMS):
                    gram = gram << np.uint32(8) | part[n:n + size]
                    # the length is mixed in too
                    keys[n] = (gram ^ np.uint32(n * 0x3C6EF35F)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
                    keys[n] += rows[at - cuts[0]:][:size]
                    keys[n][room <= n] = len(times) - 1
                times += np.bincount(keys.ravel(), minlength=len(times))
            held = np.flatnonzero(times[:-1])
            yield first + start, first + start + len(cuts) - 1, held // WIDTH, held % WIDTH, times[held]


def _vectors(rows: np.ndarray, grams: np.ndarray, times: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The weight of each n-gram in its row; the squares of a row add up to 1."""
    values = (1 + np.log(times)) * weights[grams]
    length = np.sqrt(np.bincount(rows, values * values, minlength=n))
    return values / np.maximum(length, 1e-12)[rows]


def _cluster(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Up to CENTROIDS directions that the vectors lie close to, and the limit of each."""
    centroids = vectors[rng.choice(len(vectors), 1)]
    while len(centroids) < min(CENTROIDS, len(vectors)):  # far from those that are there
        far = np.maximum(1 - (vectors @ centroids.T).max(1), 0) ** 2
        if far.sum() < 1e-9:
            break
        centroids = np.vstack([centroids, vectors[rng.choice(len(vectors), p=far / far.sum())]])
    for _ in range(20):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centroids[k]
                         for k in range(len(centroids))])
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        if np.allclose(moved, centroids, atol=1e-6):
            break
        centroids = moved
    cosines = vectors @ centroids.T
    nearest, best = cosines.argmax(1), cosines.max(1)
    return centroids, np.array([np.quantile(best[nearest == k], OUTSIDE) if (nearest == k).any() else 1.0
                                for k in range(len(centroids))])


def fit(docs: DataFrame) -> Model | None:
    """Learns from all rows with ``text`` and ``lang``; without any there is no model.

    How many texts have each n-gram is counted over all of them. Clusters are fitted to
    about SAMPLE texts of each language, picked by a hash of ``doc_id`` and text, so the
    model has CENTROIDS * WIDTH numbers per language, whatever the input.
    """
    ship_package(docs.sparkSession)
    texts = docs.filter("text is not null and lang is not null").select(
        F.col("lang").cast("string").alias("lang"), "text",
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("lot"))

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(WIDTH + 1, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, _, grams, _ in _counts(batch.column(0)):
                total[:WIDTH] += np.bincount(grams, minlength=WIDTH)
        total[WIDTH] = rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["gram", "texts"])

    counted = texts.select("text").mapInArrow(holders, "gram long, texts long").groupBy("gram").agg(F.sum("texts"))
    having = np.zeros(WIDTH + 1)
    for gram, number in counted.collect():  # WIDTH numbers
        having[gram] = number
    if not having[WIDTH]:
        return None
    weights = np.log((1 + having[WIDTH]) / (1 + having[:WIDTH])) + 0.1

    sizes = texts.groupBy("lang").agg(F.count("*").alias("texts"))
    sample = (texts.join(F.broadcast(sizes.withColumnRenamed("lang", "of")), F.col("lang") == F.col("of"))
              .filter(F.col("lot") * F.col("texts") <= SAMPLE).select("lang", "text"))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, rows, grams, times in _counts(batch.column(1)):
                values = _vectors(rows, grams, times, weights, end - start).astype(np.float32)
                cuts = pa.array(np.searchsorted(rows, np.arange(end - start + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.ListArray.from_arrays(cuts, pa.array(grams.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(values))], ["lang", "grams", "values"])

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(group), WIDTH), np.float32)
        for i, (grams, values) in enumerate(zip(group["grams"], group["values"])):
            vectors[i, grams] = values
        centroids, limits = _cluster(vectors, np.random.default_rng(0))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centroids), "least": limits})

    found = (sample.mapInArrow(sparse, "lang string, grams array<int>, values array<float>")
             .groupBy("lang").applyInPandas(clusters, "lang string, centroid array<float>, least double")
             .orderBy("lang", "least").collect())
    return Model([r.lang for r in found], weights, np.array([r.centroid for r in found], np.float32).T,
                 np.array([r.least for r in found]))


def identify(docs: DataFrame, model: Model | None, *keep: Column) -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred``, ``score`` (the cosine) and ``near``.

    Texts without a letter and null ones are UNKNOWN with score 0, as is all text if there is
    no model. ``near`` is false for these and for texts as far from their centroid as hardly
    any it was made of; their language is a guess. Only ``text`` is looked at, and all of it.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, F.col("text").alias("text"))
    kept = rows.schema[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(text), np.int64), np.zeros(len(text))
            if model is None:
                known[:] = False
            else:
                for start, end, row, grams, times in _counts(text):
                    values = _vectors(row, grams, times, model.weights, end - start)
                    cosines = np.stack([np.bincount(row, values * c[grams], minlength=end - start)
                                        for c in model.centroids.T])
                    best[start:end], score[start:end] = cosines.argmax(0), np.clip(cosines.max(0), 0, 1)
            score[~known] = 0
            names = np.array([*(model.languages if model else ()), UNKNOWN], object)
            near = known & (score >= model.limits[best]) if model else known
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(score),
                 pa.array(near)], [*(f.name for f in kept), "lang_pred", "score", "near"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double, near boolean")
