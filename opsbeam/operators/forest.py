"""Per-entity isolation forest over a sliding window of feature vectors.

Each entity's vectors are numbered in (ts, seq) order. The model is refitted
at observations ``min_fit``, ``min_fit + retrain + 1``, ... on the last
``window`` vectors up to and including that observation, and scores every
vector until the next refit (Liu, Ting and Zhou, "Isolation Forest", 2008).

An entity's vectors are split into blocks of ``BLOCK_EPOCHS`` epochs, each with
the training window of its first epoch, so group size is bounded whatever the
skew of entities and few vectors are copied. The forest is built level by level
with NumPy across all trees at once.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.operators import chunked
from opsbeam.session import ship_package

EULER = 0.5772156649015329
BLOCK_EPOCHS = 20
FOREST_SCHEMA = "seq long, entity string, ts_us long, epoch long, score double, threshold double"


def average_path(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def isolation_scores(train: np.ndarray, points: np.ndarray, trees: int, rng: np.random.Generator,
                     subsample: int = 256) -> np.ndarray:
    """Anomaly scores 2^(-E[h(x)] / c(psi)) of ``train`` then ``points`` under a forest grown on ``train``."""
    n, dims = train.shape
    psi = min(subsample, n)
    limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    x = np.vstack([train, points])
    total = x.shape[0]
    # Which training rows each tree sees (sampling without replacement).
    in_sample = np.zeros((trees, total), dtype=bool)
    if psi == n:
        in_sample[:, :n] = True
    else:
        for t in range(trees):
            in_sample[t, rng.choice(n, size=psi, replace=False)] = True
    sampled = in_sample.ravel()
    # A random feature and a random place of the split for each node of each level.
    draws = [(rng.integers(0, dims, size=trees << d), rng.random(trees << d)) for d in range(limit)]
    values = x.ravel()
    leaf_path = average_path(np.arange(psi + 1))
    path = np.empty(trees * total)
    # Flat state per (tree, point), sampled ones first: its place in ``path``, where its vector
    # starts in ``values``, and its node, numbered within the level (children 2i and 2i + 1).
    place = np.concatenate([np.flatnonzero(sampled), np.flatnonzero(~sampled)])
    seen = trees * psi
    node = place // total
    first = (place - node * total) * dims
    for depth, (feat, rand) in enumerate(draws):
        counts = np.bincount(node[:seen], minlength=len(feat))
        chosen = values[first + feat[node]]
        # Nodes are split uniformly between the sampled min and max of their feature.
        lo, hi = np.full(len(feat), np.inf), np.full(len(feat), -np.inf)
        np.minimum.at(lo, node[:seen], chosen[:seen])
        np.maximum.at(hi, node[:seen], chosen[:seen])
        is_leaf = (counts <= 1) | ~(hi > lo)
        split = lo + rand * np.where(is_leaf, 0.0, hi - lo)
        right = chosen >= split[node]
        if is_leaf.any():
            ends = is_leaf[node]
            path[place[ends]] = (depth + leaf_path[counts])[node[ends]]
            go = np.flatnonzero(~ends)
            seen = int(np.searchsorted(go, seen))
            place, first, node, right = place[go], first[go], node[go], right[go]
        node = node * 2 + right
    counts = np.bincount(node[:seen], minlength=trees << limit)
    path[place] = limit + leaf_path[counts[node]]
    mean_path = path.reshape(trees, total).mean(axis=0)
    c = average_path(np.array([psi]))[0] or 1.0
    return np.power(2.0, -mean_path / c)


def epoch_scorer(window: int, min_fit: int, retrain: int, contamination: float, trees: int, seed: int,
                 subsample: int):
    """A function that finds the outliers in a run of an entity's vectors.

    It takes the entity, the number of the run's first vector, the vectors, and
    the position from which on they are to be scored; those before it only
    train. It returns position, epoch, score and threshold of each outlier.
    """
    period = retrain + 1

    def outliers(entity: str, number: int, vectors: np.ndarray, start: int) -> pd.DataFrame:
        found = []
        start = max(start, min_fit - number)
        while start < len(vectors):
            epoch = (number + start - min_fit) // period
            fitted = min_fit + period * epoch - number
            end = min(fitted + period, len(vectors))
            train = vectors[max(fitted + 1 - window, 0): fitted + 1]
            rng = np.random.default_rng([seed, zlib.crc32(str(entity).encode("utf-8")), epoch])
            scores = isolation_scores(train, vectors[start:end], trees, rng, subsample)
            threshold = float(np.quantile(scores[: len(train)], 1.0 - contamination))
            scores = scores[len(train):]
            found.extend((start + i, epoch, scores[i], threshold) for i in np.flatnonzero(scores > threshold).tolist())
            start = end
        return pd.DataFrame(found, columns=["position", "epoch", "score", "threshold"]).astype(
            {"position": "int64", "epoch": "int64", "score": "float64", "threshold": "float64"})
    return outliers


def outlier_rows(entity: str, seq: np.ndarray, ts_us: np.ndarray, found: pd.DataFrame) -> pd.DataFrame:
    """The rows of ``FOREST_SCHEMA`` for outliers found in a run with these ids and times."""
    at = found["position"].to_numpy()
    return pd.DataFrame({"seq": seq[at], "entity": np.full(len(at), entity, dtype=object), "ts_us": ts_us[at],
                         "epoch": found["epoch"], "score": found["score"], "threshold": found["threshold"]})


def block_size(window: int, retrain: int) -> int:
    """Vectors in a block: whole epochs, and no fewer than the window."""
    return (retrain + 1) * max(BLOCK_EPOCHS, math.ceil(window / (retrain + 1)))


def forest_anomalies(vectors: DataFrame, window: int = 200, min_fit: int = 30, retrain: int = 50,
                     contamination: float = 0.05, trees: int = 100, seed: int = 42, subsample: int = 256,
                     dims: int = 3) -> DataFrame:
    """Vectors that score above the (1 - contamination) quantile of their epoch's training scores."""
    if min_fit > window:
        raise ValueError("min_fit must not exceed the window")
    if not 0 < contamination < 0.5:
        raise ValueError("contamination must be in (0, 0.5)")
    ship_package(vectors.sparkSession)
    staged = chunked.with_chunk(vectors.select("seq", "entity", F.unix_micros("ts").alias("ts_us"), "features"),
                                F.col("ts_us"))
    numbered = chunked.row_numbers(staged, ["entity"], ["ts_us", "seq"]).drop(chunked.CHUNK)
    size = block_size(window, retrain)
    since_fit = F.col("n") - min_fit
    own = F.greatest(F.floor(since_fit / size), F.lit(0))
    trains_next = since_fit > (own + 1) * size - window
    placed = numbered.select(
        "seq", "entity", "ts_us", "n", *[F.col("features")[i].alias(f"f{i}") for i in range(dims)], own.alias("own"),
        F.explode(F.when(trains_next, F.array(own, own + 1)).otherwise(F.array(own))).alias("block"))
    outliers = epoch_scorer(window, min_fit, retrain, contamination, trees, seed, subsample)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        entity = rows["entity"].iloc[0]
        found = outliers(entity, int(rows["n"].iloc[0]), rows[[f"f{i}" for i in range(dims)]].to_numpy(dtype=np.float64),
                         int((rows["own"] < rows["block"]).sum()))
        return outlier_rows(entity, rows["seq"].to_numpy(), rows["ts_us"].to_numpy(), found)

    # The rows are few bytes but much work each, so they are dealt out whatever their size.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitted = placed.repartition(tasks, "entity", "block").groupBy("entity", "block").applyInPandas(fit, FOREST_SCHEMA)
    return fitted.select("seq", "entity", F.timestamp_micros("ts_us").alias("ts"), "epoch", "score", "threshold")
