"""Finds test items in training documents by BM25 retrieval and a check of their wording.

The test items are indexed, and every passage of every document is a query. Scores are
divided by the score of the item's own text, so one threshold suits all items. As in
block-max WAND, items lie in small blocks with the greatest score that each term can add
in the block. The most common terms of a block, which together stay below the threshold
by a margin, are not even looked up: a passage must earn the rest with the others, and only
the few blocks where it can are scored item by item. Nothing above the threshold is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.llm.text_arrays import Stretches, column_bytes, slices, words
from opsbeam.session import ship_package

K1, B = 1.2, 0.75
BLOCK = 4  # items
SKIPPED = 0.25  # what the terms that aren't looked up may add at most
GRAM = 3  # words of the runs that questions and answers are compared by

#: Items indexed at a time. A larger benchmark is searched in several passes.
SHARD = 5000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [c if chr(c).isalnum() else 32 for c in range(128)]


def _words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in lower case and without punctuation, and each row's first."""
    data, offsets = column_bytes(pc.utf8_lower(text))
    data = _PLAIN[data]
    starts, ends, first = words(data, offsets)
    return Stretches(data).hashes(starts, ends), first


def _runs(terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The distinct runs of GRAM words, or the only one if there are fewer, and their length."""
    size = min(GRAM, len(terms))
    return size, np.unique(Stretches(terms).grams(size)) if size else terms


@dataclass
class Index:
    """Test items as an inverted index. Terms are places in ``vocabulary``, which is sorted."""

    ids: list[int]
    vocabulary: np.ndarray
    first: np.ndarray  # for each term, where its postings begin
    blocks: np.ndarray  # postings: a block and the most that the term adds in it
    most: np.ndarray
    skipped: np.ndarray  # for each block, what the terms left out of the postings can add
    weights: list[dict[int, float]]  # for each item, what each term adds
    parts: list[tuple[tuple[int, np.ndarray], ...]]  # for each item, the runs of its question and answer
    longest: int

    @classmethod
    def of(cls, items: list[tuple[int, str, str]]) -> Index | None:
        """From id, question and answer. Items without words are left out."""
        questions, q = _words(pa.array([x[1] for x in items], pa.string()))
        answers, a = _words(pa.array([x[2] for x in items], pa.string()))
        texts = [(x[0], questions[q[i]:q[i + 1]], answers[a[i]:a[i + 1]]) for i, x in enumerate(items)]
        texts = [(i, one, two) for i, one, two in texts if len(one) + len(two)]
        if not texts:
            return None
        vocabulary = np.unique(np.concatenate([np.concatenate(t[1:]) for t in texts]))
        counts = [Counter(np.searchsorted(vocabulary, np.concatenate(t[1:])).tolist()) for t in texts]
        spread = Counter(t for c in counts for t in c)
        mean = sum(c.total() for c in counts) / len(counts)
        weights = []
        for c in counts:
            long = K1 * (1 - B + B * c.total() / mean)
            own = {t: np.log1p((len(counts) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (K1 + 1) / (n + long)
                   for t, n in c.items()}
            total = sum(own.values())
            weights.append({t: w / total for t, w in own.items()})
        postings, skipped = [], []
        for block in range(0, len(weights), BLOCK):
            most: dict[int, float] = {}
            for own in weights[block:block + BLOCK]:
                for t, w in own.items():
                    most[t] = max(w, most.get(t, 0))
            left = 0.0
            for t in sorted(most, key=lambda t: (-spread[t], t)):
                if left + most[t] <= SKIPPED:
                    left += most[t]
                else:
                    postings.append((t, block // BLOCK, most[t]))
            skipped.append(left)
        postings.sort()
        terms, blocks, most = (np.array(x) for x in zip(*postings))
        return cls([t[0] for t in texts], vocabulary, np.searchsorted(terms, np.arange(len(vocabulary) + 1)), blocks,
                   most, np.array(skipped), weights, [(_runs(t[1]), _runs(t[2])) for t in texts],
                   max(c.total() for c in counts))

    def candidates(self, terms: np.ndarray, cells: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Passages and blocks that may score the threshold. Passage p holds the words of cells p and p + 1."""
        count = self.first[terms + 1] - self.first[terms]
        at = np.repeat(self.first[terms] - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(cells, count)
        key = np.concatenate([cell, cell - 1]) * len(self.skipped) + np.tile(self.blocks[at], 2)
        keys, back = np.unique(key, return_inverse=True)
        total = np.bincount(back, np.tile(self.most[at], 2), len(keys))
        good = keys[total + self.skipped[keys % len(self.skipped)] >= threshold]
        yield from zip((good // len(self.skipped)).tolist(), (good % len(self.skipped)).tolist())

    def search(self, text: pa.Array, threshold: float, overlap: float) -> dict[tuple[int, int], tuple]:
        """For each row and item found: the best passage's score, and the overlaps of question and answer."""
        hashes, first = _words(text)
        row = np.repeat(np.arange(len(text)), np.diff(first))
        # cells as long as the longest item, numbered through, with an empty one after each row
        cells_before = np.append(0, np.cumsum(-(-np.diff(first) // self.longest) + 1))
        cell = (np.arange(len(hashes)) - first[row]) // self.longest + cells_before[row]
        term = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == hashes
        found: dict[tuple[int, int], tuple] = {}
        for passage, block in self.candidates(term[known], cell[known], threshold):
            start = np.searchsorted(cell, passage)
            end = np.searchsorted(cell, passage + 2)
            inside = set(term[start:end][known[start:end]].tolist())
            for item in range(block * BLOCK, min((block + 1) * BLOCK, len(self.ids))):
                score = sum(w for t, w in self.weights[item].items() if t in inside)
                if score < threshold:
                    continue
                passage_words = Stretches(hashes[start:end])
                shares = [np.isin(runs, passage_words.grams(size)).mean() if size else 1.0
                          for size, runs in self.parts[item]]
                if min(shares) >= overlap:
                    key = (int(row[start]), item)
                    found[key] = max(found.get(key, (0.0,)), (score, *map(float, shares)))
        return found


def find_test_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
                    shard: int = SHARD) -> DataFrame:
    """Test items whose wording stands in a document: ``doc_id``, ``item_id``, ``score`` and two overlaps.

    ``items`` has ``item_id`` and ``text``, and ``answer`` if answers are apart; otherwise the
    first half of a text counts as the question and the rest as the answer. An item is found
    if a passage of twice the longest item's length scores ``threshold`` of the item's own
    score or more, and if the share ``overlap`` of the runs of three words of the question,
    and as many of the answer, stand in it.

    One row for each document and item. Null texts hold nothing; items without words are
    never found. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    listed = items.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).distinct()
    shards = max(1, -(-listed.count() // shard))
    out = docs.sparkSession.createDataFrame([], FOUND)
    for number in range(shards):
        rows = listed.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == number).collect()
        index = Index.of([(r[0], *_halves(r[1], r[2])) for r in sorted(rows, key=str)])
        if index:
            out = out.unionByName(_search(docs, index, threshold, overlap))
    return out


FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, row_key long"


def _halves(text: str | None, answer: str | None) -> tuple[str, str]:
    if answer is not None:
        return text or "", answer
    parts = (text or "").split()
    half = (len(parts) + 1) // 2
    return " ".join(parts[:half]), " ".join(parts[half:])


def _search(docs: DataFrame, index: Index, threshold: float, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)  # at most a shard of items

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                found = shared.value.search(part["text"], threshold, overlap)
                rows, items = (list(x) for x in zip(*found)) if found else ([], [])
                scores = [pa.array([x[i] for x in found.values()], pa.float64()) for i in range(3)]
                own = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], pa.array([shared.value.ids[i] for i in items], pa.int64()), *scores, own["row_key"]],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "row_key"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("text").alias("row_key")).mapInArrow(search, FOUND)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no test item is found, unchanged."""
    leaks = find_test_items(docs, items).select(F.col("doc_id").alias("leak_doc"), F.col("row_key").alias("leak_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("leak_doc")) & (F.xxhash64("row.text") == F.col("leak_key"))
    return docs.select(F.struct("*").alias("row")).join(leaks, same, "left_anti").select("row.*")
