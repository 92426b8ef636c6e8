"""Repeated windows of a corpus: the shared part of the exact substring deduplicators.

A window is ``width`` consecutive symbols (bytes or words) of one document. Every
window holds an anchor, the ``gram`` consecutive symbols whose hash is least in it, and
equal windows hold equal anchors at equal places. So only the surroundings of anchors
that occur more than once have to be compared:

1. Documents are packed into blocks of about two megabytes, stored once.
2. Each block sends the hashes of its anchors and of their surroundings, once per
   distinct value, to the group that the anchor's hash names. The group answers which
   surroundings occur elsewhere as a whole and which ones share just the anchor.
3. Only the latter are sent as symbols, one copy of each, and a resolver (a suffix array
   or suffix trees) finds the windows that they have in common. Anchors with very many
   different surroundings would make a large group; their windows are compared by the
   hash of the whole window instead, which spreads them over all groups.
4. The answers return to the blocks, which mark what to remove.

No step gathers more than one block, or the share of one group, in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.llm.text_arrays import Stretches, column_bytes, covered, mixed, moving, slices, words
from opsbeam.session import checkpoint_dir, ship_package

#: Different surroundings of one anchor from which its windows are compared by their hashes.
WIDE = 2000

ALL_REPEATED, SEND, SEND_HASHES = 1, 2, 4


@dataclass(frozen=True)
class Search:
    """What to look for. ``first_stays``: the earliest of equal windows doesn't count as repeated."""

    width: int
    gram: int
    by_word: bool
    first_stays: bool
    groups: int
    resolve: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    wide: int


class Block:
    """The documents of a block with their symbols and anchors."""

    def __init__(self, body: bytes, search: Search):
        self.table = pa.ipc.open_stream(body).read_all()
        self.data, self.offsets = column_bytes(self.table["text"])
        ids = self.table["doc_id"]
        self.ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        if search.by_word:
            self.starts, self.ends, self.rows = words(self.data, self.offsets)
            self.symbols = Stretches(self.data).hashes(self.starts, self.ends)
        else:
            self.rows, self.symbols = self.offsets, self.data
        self.search = search
        self.stretches = Stretches(self.symbols)
        self._find_anchors()

    def row_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.rows, places, "right") - 1

    def _find_anchors(self) -> None:
        """low, high: the surroundings, all windows that hold the anchor. key: the anchor. whole: the surroundings."""
        width, gram = self.search.width, self.search.gram
        reach = width - gram
        hashes = self.stretches.grams(gram)
        least = moving(hashes, reach + 1)
        edge = np.zeros(reach, np.uint64)
        at = np.flatnonzero(moving(np.concatenate([edge, least, edge]), reach + 1, np.maximum) == hashes) if len(
            least) else np.zeros(0, np.int64)
        row = self.row_of(at)
        low = np.maximum(at - reach, self.rows[row])
        high = np.minimum(at + width, self.rows[row + 1])
        good = (at + gram <= self.rows[row + 1]) & (high - low >= width)
        at, row, self.low, self.high = at[good], row[good], low[good], high[good]
        whole = mixed(self.stretches.hashes(self.low, self.high) + (at - self.low).astype(np.uint64))
        # one entry for each distinct value, that of the first place
        self.whole, self.entry, self.back, copies = np.unique(whole, return_index=True, return_inverse=True,
                                                              return_counts=True)
        self.key, self.many = hashes[at][self.entry], copies > 1
        self.doc = self.ids[row][self.entry]

    def entry_answers(self, answers: list) -> np.ndarray:
        return self.gather(answers, (self.key % np.uint64(self.search.groups)).astype(np.int64), "codes")

    @staticmethod
    def gather(answers: list, group: np.ndarray, name: str) -> np.ndarray:
        """Answers of all groups, put back in the order of what was asked."""
        out = np.zeros(len(group), np.uint8)
        order = np.argsort(group, kind="stable")
        found = [np.frombuffer(a[name], np.uint8) for a in sorted(answers or [], key=lambda a: a["group"]) if a[name]]
        if found:
            out[order] = np.concatenate(found)
        return out

    def sent(self, codes: np.ndarray) -> np.ndarray:
        """Entries whose surroundings go to a resolver."""
        return np.flatnonzero((codes & SEND > 0) & (codes & SEND_HASHES == 0))

    def hashed(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows to compare by hash: places, and distinct hashes with their first place and way back."""
        entry = self.entry[codes & SEND_HASHES > 0]
        at = np.flatnonzero(covered(self.low[entry], self.high[entry] - self.search.width + 1, len(self.symbols)))
        values, first, back = np.unique(self.stretches.hashes(at, at + self.search.width), return_index=True,
                                        return_inverse=True)
        return at, values, first, back

    def repeated(self, first: list, second: list) -> np.ndarray:
        """For each symbol, whether a repeated window covers it."""
        search, codes = self.search, self.entry_answers(first)
        gone = codes & ALL_REPEATED > 0
        if not search.first_stays:
            every = (gone | self.many)[self.back]
        else:
            every = gone[self.back]
            later = np.ones(len(self.back), bool)
            later[self.entry] = False
            every |= later
        lows, highs = [self.low[every]], [self.high[every]]
        sent = self.sent(codes)
        if len(sent):
            group = (self.key[sent] % np.uint64(search.groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            entry = self.entry[sent[order]]
            found = [np.frombuffer(a["windows"], np.uint8)
                     for a in sorted(second or [], key=lambda a: a["group"]) if a["windows"]]
            counts = self.high[entry] - self.low[entry] - search.width + 1
            at = np.repeat(self.low[entry] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = at[np.concatenate(found) > 0]
            lows.append(at)
            highs.append(at + search.width)
        if (codes & SEND_HASHES).any():
            at, values, where, back = self.hashed(codes)
            gone = self.gather(second, (values % np.uint64(search.groups)).astype(np.int64), "codes") & 1 > 0
            gone = gone[back]
            if search.first_stays:
                later = np.ones(len(back), bool)
                later[where] = False
                gone |= later
            else:
                gone |= np.bincount(back, minlength=len(values))[back] > 1
            lows.append(at[gone])
            highs.append(at[gone] + search.width)
        return covered(np.concatenate(lows), np.concatenate(highs), len(self.symbols))


def pack(docs: DataFrame) -> DataFrame:
    """Documents as compressed blocks, spread over the shuffle partitions and checkpointed.

    A block's number is settled when it is stored, so later steps agree on it.
    """
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start).sort_by([("doc_id", "ascending"), ("text", "ascending")])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                    out.write(part)
                yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()),
                                                  "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                number += 1

    spark = docs.sparkSession
    checkpoint_dir(spark)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(packed, "block long, body binary").repartition(count, "block").checkpoint()


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group, kind="stable")
    ranks = group[order]
    cuts = np.flatnonzero(np.diff(ranks)) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(group[part[0]]), part


def _judge(blocks: np.ndarray, key: np.ndarray, whole: np.ndarray, doc: np.ndarray, many: np.ndarray,
           search: Search) -> np.ndarray:
    """For each entry, what becomes of its surroundings."""
    order = np.lexsort((blocks, doc, whole, key))
    k, w = key[order], whole[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new = new_key | np.concatenate([[True], w[1:] != w[:-1]])
    copies = np.diff(np.append(np.flatnonzero(new), len(new)))
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
    if search.first_stays:
        codes = np.where(new, 0, ALL_REPEATED)
    else:
        codes = np.where(copies[np.cumsum(new) - 1] > 1, ALL_REPEATED, 0)
        first = np.flatnonzero(new)
        alone = np.logical_or.reduceat(many[order], first)[np.cumsum(new) - 1]
        codes = np.where(alone, ALL_REPEATED, codes)
    codes = codes + np.where(new & (kinds > 1), np.where(kinds > search.wide, SEND_HASHES, SEND), 0)
    out = np.empty(len(order), np.uint8)
    out[order] = codes
    return out


ASK = "group int, block long, keys binary, wholes binary, docs binary, many binary"
ASK_TEXT = "group int, block long, keys binary, docs binary, many binary, text_docs binary, places binary, " \
           "sizes binary, symbols binary"
ANSWER = "group int, block long, codes binary"
ANSWER_TEXT = "group int, block long, codes binary, windows binary"


def _table(rows: list[dict], columns: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [pa.field(*(lambda n, k: (n, kinds[k]))(*c.split())) for c in columns.split(", ")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))


def _joined(table: pa.Table, name: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and how many each row has."""
    parts = [np.frombuffer(x or b"", dtype) for x in table[name].to_pylist()]
    return np.concatenate(parts), np.array([len(x) for x in parts])


def _asking(search: Search):
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, body in zip(batch["block"].to_pylist(), batch["body"]):
                b = Block(body.as_buffer(), search)
                group = (b.key % np.uint64(search.groups)).astype(np.int64)
                yield _table([{"group": g, "block": number, "keys": b.key[i].tobytes(), "wholes": b.whole[i].tobytes(),
                               "docs": b.doc[i].tobytes(), "many": b.many[i].tobytes()}
                              for g, i in _by_group(group)], ASK)
    return ask


def _answering(search: Search):
    def answer(table: pa.Table) -> pa.Table:
        key, counts = _joined(table, "keys", np.uint64)
        blocks = np.repeat(table["block"].to_numpy(), counts)
        codes = _judge(blocks, key, _joined(table, "wholes", np.uint64)[0], _joined(table, "docs", np.int64)[0],
                       _joined(table, "many", bool)[0], search)
        parts = np.split(codes, np.cumsum(counts)[:-1])
        return pa.Table.from_batches([_table(
            [{"group": g, "block": b, "codes": c.tobytes()}
             for g, b, c in zip(table["group"].to_pylist(), table["block"].to_pylist(), parts)], ANSWER)])
    return answer


def _sending(search: Search):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, body, first in zip(batch["block"].to_pylist(), batch["body"], batch["first"]):
                b = Block(body.as_buffer(), search)
                codes = b.entry_answers(first.as_py())
                rows: dict[int, dict] = {}
                sent = b.sent(codes)
                for g, i in _by_group((b.key[sent] % np.uint64(search.groups)).astype(np.int64)):
                    entry = b.entry[sent[i]]
                    low, sizes = b.low[entry], b.high[entry] - b.low[entry]
                    at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    rows[g] = {"text_docs": b.doc[sent[i]].tobytes(), "places": low.astype(np.int64).tobytes(),
                               "sizes": sizes.astype(np.int32).tobytes(), "symbols": b.symbols[at].tobytes()}
                if (codes & SEND_HASHES).any():
                    at, values, where, back = b.hashed(codes)
                    doc = b.ids[b.row_of(at[where])]
                    many = np.bincount(back, minlength=len(values)) > 1
                    for g, i in _by_group((values % np.uint64(search.groups)).astype(np.int64)):
                        rows.setdefault(g, {}).update(keys=values[i].tobytes(), docs=doc[i].tobytes(),
                                                      many=many[i].tobytes())
                yield _table([{"group": g, "block": number} | x for g, x in rows.items()], ASK_TEXT)
    return send


def _resolving(search: Search):
    def resolve(table: pa.Table) -> pa.Table:
        numbers = table["block"].to_numpy()
        key, counts = _joined(table, "keys", np.uint64)
        codes = np.zeros(0, np.uint8)
        if len(key):
            codes = _judge(np.repeat(numbers, counts), key, key, _joined(table, "docs", np.int64)[0],
                           _joined(table, "many", bool)[0], search) & ALL_REPEATED
        codes = np.split(codes.astype(np.uint8), np.cumsum(counts)[:-1])
        sizes, per_row = _joined(table, "sizes", np.int32)
        windows = [np.zeros(0, np.uint8)] * len(numbers)
        if len(sizes):
            doc, places = _joined(table, "text_docs", np.int64)[0], _joined(table, "places", np.int64)[0]
            symbols = _joined(table, "symbols", np.uint64 if search.by_word else np.uint8)[0]
            # the order of documents, as numbers that leave room for the place in a block
            block = np.repeat(numbers, per_row)
            order = np.lexsort((block, doc))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.append(True, (np.diff(doc[order]) != 0) | (np.diff(block[order]) != 0)))
            found = search.resolve(symbols, sizes.astype(np.int64), (rank << 32) + places, search.width)
            found = found.astype(np.uint8)
            ends = np.cumsum(np.bincount(np.repeat(np.arange(len(numbers)), per_row), sizes - search.width + 1,
                                         len(numbers)).astype(np.int64))
            windows = np.split(found, ends[:-1])
        return pa.Table.from_batches([_table(
            [{"group": g, "block": b, "codes": c.tobytes(), "windows": w.tobytes()}
             for g, b, c, w in zip(table["group"].to_pylist(), numbers.tolist(), codes, windows)], ANSWER_TEXT)])
    return resolve


def find_repeats(docs: DataFrame, search: Search, finish: Callable[[Block, np.ndarray], pa.RecordBatch],
                 schema: str) -> DataFrame:
    """Applies ``finish`` to each block and its repeated symbols; ``schema`` is what it returns."""
    ship_package(docs.sparkSession)
    blocks = pack(docs)

    def answers(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.groupBy("block").agg(F.collect_list(F.struct("group", *columns)).alias(name))

    asked = blocks.mapInArrow(_asking(search), ASK)
    first = answers(asked.groupBy("group").applyInArrow(_answering(search), ANSWER), "first", "codes").checkpoint()
    known = blocks.join(first, "block", "left")
    second = answers(known.mapInArrow(_sending(search), ASK_TEXT).groupBy("group")
                     .applyInArrow(_resolving(search), ANSWER_TEXT), "second", "codes", "windows")

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, one, two in zip(batch["body"], batch["first"], batch["second"]):
                block = Block(body.as_buffer(), search)
                yield finish(block, block.repeated(one.as_py(), two.as_py()))

    return known.join(second, "block", "left").select("body", "first", "second").mapInArrow(marked, schema)
