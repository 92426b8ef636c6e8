"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule rejects documents whose measure is above a cutoff. Per stratum (a language,
say) the cutoffs are chosen on labelled documents. From none at all on, one cutoff after
the other is lowered by a step, and each time an exact binomial test asks whether all
rules together reject more than the allowed share of good documents. The first set of
cutoffs that the test does not clear ends the search. The order of steps is set by other
documents than those tested, so the trials need no correction; the error rate is divided
by the number of strata only. Among the cleared sets the one that best separates good from
bad documents is used, which the guarantee covers, as it holds for all of them at once.
A stratum with too few labelled good documents to clear any cutoff rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.llm.text_arrays import Stretches, column_bytes, covered, mixed, slices, words
from opsbeam.session import checkpoint_dir, ship_package

#: Characters that stand for markup and tables rather than prose.
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
CONTINUED = np.arange(256) & 0xC0 == 0x80

WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

#: The share that each rule measures: what is counted, and of what.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Cutoffs are multiples of one GRID-th.
GRID = 100

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")


def _within(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows."""
    return mixed(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def measured(text: pa.Array) -> list[np.ndarray]:
    """The MEASURES of each text."""
    data, offsets = column_bytes(text)
    starts, ends, first = words(data, offsets)

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    stretches = Stretches(data)
    # windows of words that stand twice or more in their text
    at = np.flatnonzero((np.searchsorted(first, np.arange(len(starts)), "right") - 1)[:max(0, len(starts) - WINDOW + 1)]
                        == (np.searchsorted(first, np.arange(len(starts)), "right") - 1)[WINDOW - 1:])
    row = np.searchsorted(first, at, "right") - 1
    hashes = Stretches(stretches.hashes(starts, ends)).hashes(at, at + WINDOW)
    _, same, count = np.unique(_within(row, hashes), return_inverse=True, return_counts=True)
    at = at[count[same] > 1]
    repeated = covered(at, at + WINDOW, len(starts))
    # lines with a word that equal an earlier one
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    good = line_starts < len(data)
    line_starts, line_row = line_starts[good], line_row[good]
    stop = np.append(breaks, len(data))
    line_ends = np.minimum(stop[np.searchsorted(stop, line_starts)], offsets[line_row + 1])
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = line_starts[full], line_ends[full], line_row[full]
    earliest = np.unique(_within(line_row, stretches.hashes(line_starts, line_ends)), return_index=True)[1]
    again = np.ones(len(line_starts), bool)
    again[earliest] = False
    lines = np.searchsorted(line_row, np.arange(len(text) + 1))
    chars = ~CONTINUED[data] & (np.append(0, np.cumsum(np.bincount(starts, minlength=len(data) + 1)
                                                       - np.bincount(ends, minlength=len(data) + 1)))[1:-1] > 0)
    return [np.diff(first), per_row(chars, offsets), per_row(SYMBOLS[data], offsets), per_row(again, lines),
            per_row(repeated, first), per_row(UPPER[data], offsets), np.diff(lines)]


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per input row: ``doc_id``, ``stratum``, ``row_key`` and the MEASURES of the whole text.

    Words are separated by ASCII white space. Null text has no words; a null stratum is
    one of its own.
    """
    ship_package(docs.sparkSession)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in ("doc_id", "stratum", "row_key")]
                    + [pa.array(x.astype(np.int64)) for x in measured(part["text"])],
                    ["doc_id", "stratum", "row_key", *MEASURES])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row_key"),
                        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    return keyed.mapInArrow(rows, "doc_id long, stratum string, row_key long, "
                            + ", ".join(f"{c} long" for c in MEASURES))


def at_most(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` hits in ``n`` trials of probability ``p``."""
    i = np.arange(k + 1)
    steps = np.log(np.maximum(n - i[:-1], 1e-300)) - np.log(i[1:]) + math.log(p) - math.log1p(-p)
    logs = n * math.log1p(-p) + np.append(0, np.cumsum(steps))
    top = logs.max()
    return min(1.0, math.exp(top) * float(np.exp(logs - top).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, error: float) -> int:
    """A cutoff from 1 on that rejects at most the allowed share of good documents, or one above all steps.

    ``good`` and ``bad`` count labelled documents by step, from 0 on; a document of step i is
    rejected by cutoffs up to i. The share holds but for a probability of ``error``.
    """
    all_good, all_bad = int(good.sum()), max(1, int(bad.sum()))
    best, gain = len(good), 0.0
    for cutoff in range(len(good) - 1, 0, -1):
        lost = int(good[cutoff:].sum())
        if all_good == 0 or at_most(lost, all_good, allowed) > error:
            break
        # a good document lost weighs as much as ten bad ones let through
        now = bad[cutoff:].sum() / all_bad - 10 * lost / all_good
        if now > gain:
            best, gain = cutoff, now
    return best


def order_steps(bad: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The turn of each rule's steps, a row per rule: high ones come first, and 0 never.

    ``bad`` and ``other`` count documents by rule and step. The rule whose cutoffs reject the
    most bad documents for each other one is lowered first, as far as that pays best.
    """
    above = [np.cumsum(x[:, ::-1], axis=1)[:, ::-1] for x in (bad, other)]
    worth = above[0] / ((above[1] + 1) / (other.sum(axis=1, keepdims=True) + 1))
    worth = np.maximum.accumulate(worth[:, 1:], axis=1)
    rule, step = np.indices(worth.shape)
    turns = np.zeros(bad.shape, np.int64)
    order = np.lexsort((-step.ravel(), rule.ravel(), -worth.ravel()))
    turns[rule.ravel()[order], step.ravel()[order] + 1] = np.arange(worth.size, 0, -1)
    return turns


def _step(part: str, whole: str) -> Column:
    """The share in grid steps; without words it is 0."""
    return F.least(F.floor(F.coalesce(F.try_divide(part, whole), F.lit(0.0)) * GRID), F.lit(GRID)).cast("int")


def fit_cutoffs(measures: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per ``stratum`` and ``rule`` from ``labels`` (``doc_id``, ``quality`` 1 for good, 0 for bad).

    All rules together reject at most the share ``allowed`` of good documents in every
    stratum, but for a probability of ``error`` overall. Labels of unknown documents and
    null labels are ignored; a document labelled both ways counts as good.
    """
    names = list(RULES)
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # documents without a label set the order of steps, with a tenth of the good ones in case all have labels
    aside = F.col("quality").isNull() | (F.col("quality") > 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0)
    steps = (measures.join(known, "doc_id", "left")
             .select("stratum", F.array(*(_step(*share) for share in RULES.values())).alias("steps"),
                     F.when(aside, "other").when(F.col("quality") > 0, "good").otherwise("bad").alias("part")))
    counts = (steps.filter("part <> 'good'").select("stratum", "part", F.posexplode("steps").alias("rule", "step"))
              .groupBy("stratum", "rule", "step")
              .agg(F.count_if(F.col("part") == "bad").alias("bad"), F.count_if(F.col("part") == "other").alias("other")))

    def order(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bad, other = np.zeros((2, len(names), GRID + 1), np.int64)
        bad[rows["rule"], rows["step"]], other[rows["rule"], rows["step"]] = rows["bad"], rows["other"]
        return pd.DataFrame({"stratum": [key[0]], "turns": [order_steps(bad, other).ravel().tolist()]})

    turns = counts.groupBy("stratum").applyInPandas(order, "stratum string, turns array<long>").checkpoint()
    # a document is rejected from the turn on at which the first of its rules rejects it
    turn = F.array_max(F.transform("steps", lambda s, i: F.get("turns", i * (GRID + 1) + s)))
    tested = (steps.filter("part <> 'other'").join(turns, "stratum").groupBy("stratum", turn.alias("turn"))
              .agg(F.count_if(F.col("part") == "good").alias("good"), F.count_if(F.col("part") == "bad").alias("bad"))
              .join(turns, "stratum").checkpoint())
    tests = max(1, tested.filter("good > 0").select("stratum").distinct().count())

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = np.zeros((2, len(names) * GRID + 1), np.int64)
        good[rows["turn"]], bad[rows["turn"]] = rows["good"], rows["bad"]
        chosen = choose_cutoff(good, bad, allowed, error / tests)
        cutoffs = GRID + 1 - (np.reshape(rows["turns"].iloc[0], (len(names), GRID + 1)) >= chosen).sum(axis=1)
        return pd.DataFrame({"stratum": key[0], "rule": names, "cutoff": cutoffs})

    return tested.groupBy("stratum").applyInPandas(choose, "stratum string, rule string, cutoff int")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", allowed: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """One row per input row: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with under 20 words or with over 30 % of their words in
    repeated windows. ``kept`` is false for these and for texts above a cutoff.
    """
    checkpoint_dir(docs.sparkSession)
    measures = measure(docs, stratum).checkpoint()
    cutoffs = (fit_cutoffs(measures, labels, allowed, error).groupBy("stratum")
               .pivot("rule", list(RULES)).agg(F.first("cutoff")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    above = [F.coalesce(_step(*share) >= F.col(name), F.lit(False)) for name, share in RULES.items()]
    clean = ~above[0]
    for one in above[1:]:
        clean = clean & ~one
    return (measures.join(cutoffs, "stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & clean)
            .select("doc_id", "row_key", *MEASURES, "base_failed", "kept"))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    bad = (judge(docs, labels, stratum).filter(~F.col("kept"))
           .select(F.col("doc_id").alias("bad_doc"), F.col("row_key").alias("bad_key")))
    same = F.col("row.doc_id").eqNullSafe(F.col("bad_doc")) & (F.xxhash64("row.text") == F.col("bad_key"))
    return docs.select(F.struct("*").alias("row")).join(bad, same, "left_anti").select("row.*")
