"""Finds rows that look nearly as close to an anchor as its true neighbours, but have another label.

Vectors are cut in two halves, each with a codebook, and a row lies in the cell of its two
nearest codewords (an inverted multi-index). No row of a cell can score more than its
codewords' half scores and radii add up to. An anchor visits cells from the highest such
bound down, by a heap over the two sorted lists of half bounds, and stops once no cell that
is left can change its result. So results are exact, however rough the codebooks are.

Rows are dealt to shards of even size and every anchor searches each shard; the best of all
shards are then merged. The work grows with anchors times rows, less what bounds rule out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir, ship_package

SHARD = 4096  # rows in a shard, on average
BLOCK = 4096  # anchors that search a shard in one task, on average
CODEWORDS = 8  # of each half
SAMPLE = 10_000  # rows that the codebooks are fitted to, on average
STEP = 1024  # rows that are scored at a time

Books = tuple[np.ndarray, np.ndarray]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros. Integers stay exact: in 24 bits if all sums fit, else in 53."""
    column = column.combine_chunks()
    flat, cuts = column.flatten().to_numpy(), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < cuts[:, None]] = flat
    return out


class Shard:
    """Rows in the cells of a multi-index."""

    def __init__(self, vectors: np.ndarray, books: Books):
        self.cut = books[0].shape[1]
        halves = vectors[:, :self.cut], vectors[:, self.cut:]
        codes = [((b * b).sum(1) - 2 * half @ b.T).argmin(1) for half, b in zip(halves, books)]
        away = [np.linalg.norm(half - b[code], axis=1) for half, b, code in zip(halves, books, codes)]
        self.words = [np.unique(code) for code in codes]  # codewords that have rows here
        self.books = [b[used] for b, used in zip(books, self.words)]
        self.radii = [np.array([far[code == k].max() for k in used])
                      for far, code, used in zip(away, codes, self.words)]
        cells = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.across = len(books[1])
        exact = (vectors * vectors).sum(1).max(initial=0) < 1 << 24
        self.vectors = vectors[self.order].astype(np.float32 if exact else np.float64)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows with their scores, and what no row after them can exceed, from the best cells down."""
        halves = anchor[:self.cut], anchor[self.cut:]
        bounds = [b @ half + np.linalg.norm(half) * r for b, half, r in zip(self.books, halves, self.radii)]
        ranks = [np.argsort(-b) for b in bounds]
        first, second = (b[r].tolist() for b, r in zip(bounds, ranks))
        left, right = (w[r].tolist() for w, r in zip(self.words, ranks))
        narrow = self.vectors.dtype == np.float32 and (anchor * anchor).sum() < 1 << 24
        vectors = self.vectors if narrow else self.vectors.astype(np.float64)
        anchor = anchor.astype(vectors.dtype)
        heap, held, parts = [(-first[0] - second[0], 0, 0)], 0, []
        while heap:
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            cell = left[i] * self.across + right[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                parts.append(np.arange(start, end))
                held += end - start
            if held >= STEP or not heap:
                places = np.concatenate(parts) if parts else np.zeros(0, np.int64)
                rest = -heap[0][0] * (1 + 1e-9) + 1e-3 if heap and heap[0][0] < 0 else 1e-3 if heap else -np.inf
                yield self.order[places], (vectors[places] @ anchor).astype(np.int64), rest
                held, parts = 0, []


def _fit(rows: DataFrame, width: int) -> Books:
    """The codebooks: k-means over the halves of about SAMPLE rows, in one task."""
    cut = (width + 1) // 2

    def books(sample: pd.DataFrame) -> pd.DataFrame:
        vectors, rng, out = _matrix(pa.chunked_array([pa.array(sample["vector"])]), width), np.random.default_rng(0), []
        for half in (vectors[:, :cut], vectors[:, cut:]):
            words = half[rng.choice(len(half), min(CODEWORDS, len(half)), replace=False)]
            for _ in range(15):
                code = ((words * words).sum(1) - 2 * half @ words.T).argmin(1)
                words = np.stack([half[code == k].mean(0) if (code == k).any() else words[k] for k in range(len(words))])
            out.append(words)
        return pd.DataFrame({"half": [0] * len(out[0]) + [1] * len(out[1]), "word": [*out[0], *out[1]]})

    share = F.lit(SAMPLE / max(1, rows.count()))
    lot = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    found = (rows.filter(lot <= share).select("vector", F.lit(0).alias("one")).groupBy("one")
             .applyInPandas(books, "half int, word array<double>")
             .collect())
    found = [[r.word for r in found if r.half == h] for h in (0, 1)]
    widths = cut, width - cut
    return tuple(np.array(f).reshape(len(f), w) if f else np.zeros((1, w)) for f, w in zip(found, widths))


def _first(df: DataFrame, keys: list[str], score: str, ident: str, number: int) -> DataFrame:
    """The first rows of each key by score, ties by id; most are dropped before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= number)


def _positives(books: Books, width: int, number: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and anchors.num_rows:
            shard, ids = Shard(_matrix(rows["vector"], width), books), rows["vec_id"].to_numpy()
            for me, anchor in zip(anchors["me"].to_pylist(), _matrix(anchors["anchor"], width)):
                best_id, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for places, scores, rest in shard.visit(anchor):
                    other = ids[places] != me
                    best_id, best = np.append(best_id, ids[places][other]), np.append(best, scores[other])
                    top = np.lexsort((best_id, -best))[:number]
                    best_id, best = best_id[top], best[top]
                    if len(best) == number and best[-1] > rest:
                        break
                found += zip([me] * len(best), best_id.tolist(), best.tolist())
        return pa.table(list(map(pa.array, zip(*found))) if found else [pa.array([], pa.int64())] * 3,
                        ["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(books: Books, width: int, number: int, low: int, high: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and anchors.num_rows:
            shard, ids = Shard(_matrix(rows["vector"], width), books), rows["vec_id"].to_numpy()
            labels = rows["label"].to_numpy()
            for me, label, anchor, positives in zip(anchors["me"].to_pylist(), anchors["own"].to_pylist(),
                                                    _matrix(anchors["anchor"], width), anchors["positives"].to_pylist()):
                # the window of each positive's score p: low * p <= 100 * score <= high * p
                scores_of = np.array([p["positive_score"] for p in positives], np.int64)
                least, most = -(-low * scores_of // 100), high * scores_of // 100
                best_id, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for places, scores, rest in shard.visit(anchor):
                    fits = (labels[places] != label) & (scores >= least.min()) & (scores <= most.max())
                    best_id, best = np.append(best_id, ids[places][fits]), np.append(best, scores[fits])
                    order = np.lexsort((best_id, -best))
                    best_id, best = best_id[order], best[order]
                    starts = np.searchsorted(-best, -most)
                    last = starts + number - 1
                    full = last < len(best)
                    full[full] = best[last[full]] > rest
                    if (full | (rest < least)).all():
                        break
                for p, start, floor in zip(positives, starts, least):
                    for k in range(start, min(start + number, len(best))):
                        if best[k] >= floor:
                            found.append((me, p["positive_id"], p["positive_score"], int(best_id[k]), int(best[k])))
        return pa.table(list(map(pa.array, zip(*found))) if found else [pa.array([], pa.int64())] * 5,
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return search


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """The hardest negatives of each anchor and positive among rows of ``vec_id``, ``embedding`` and ``label``.

    Components are multiplied by ``scale`` and rounded down, so scores (inner products) are
    exact integers; they must stay under 2**53. An anchor's positives are the first rows of
    its label, its negatives the first of other labels that score between ``low`` and ``high``
    percent of the positive. Higher scores come first, then smaller ids. ``anchors`` is a
    condition on the columns of ``vectors``.

    Rows without id, label or vector, or with a null or non-finite component, take no part.
    Of rows with the same id the smallest counts. Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.struct(F.col("label").cast("long").alias("label"), numbers.alias("vector"), anchors.alias("anchor"))
                    .alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())
    labels = rows.groupBy("label").agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
                                       F.max(F.size("vector")).alias("width"))
    size = labels.agg(F.sum("rows").alias("rows"), F.sum("anchors").alias("anchors"), F.max("rows").alias("label_rows"),
                      F.max("anchors").alias("label_anchors"), F.max("width").alias("width")).first()
    width = max(2, size.width or 0)
    books = _fit(rows, width)

    def dealt(df: DataFrame, ident: str, one: str, shards: int, other: str, copies: int) -> DataFrame:
        """Rows dealt by hash to ``shards``, with a copy for each part of the other side."""
        return df.withColumn(one, F.pmod(F.xxhash64(ident), F.lit(shards))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def parts(number: int | None, each: int) -> int:
        return -(-(number or 1) // each) or 1

    # both sides come from one table, so their columns need names of their own
    asked = rows.filter("anchor").select(F.col("vec_id").alias("me"), F.col("label").alias("own"), F.col("vector").alias("anchor"))
    shards, blocks = parts(size.label_rows, SHARD), parts(size.label_anchors, BLOCK)
    keys = ["label", "shard", "block"]
    near = (dealt(rows.drop("anchor"), "vec_id", "shard", shards, "block", blocks).groupBy(*keys)
            .cogroup(dealt(asked, "me", "own_block", blocks, "own_shard", shards).groupBy("own", "own_shard", "own_block"))
            .applyInArrow(_positives(books, width, positives), "anchor_id long, positive_id long, positive_score long"))
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = asked.join(near, F.col("me") == F.col("anchor_id")).drop("anchor_id").checkpoint()

    shards, blocks = parts(size.rows, SHARD), parts(size.anchors, BLOCK)
    keys = ["shard", "block"]
    far = (dealt(rows.drop("anchor"), "vec_id", "shard", shards, "block", blocks).groupBy(*keys)
           .cogroup(dealt(asked, "me", "own_block", blocks, "own_shard", shards).groupBy("own_shard", "own_block"))
           .applyInArrow(_negatives(books, width, negatives, low, high),
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"))
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
