"""Removes repeated byte strings from documents, found with suffix arrays.

Each group of :mod:`opsbeam.llm.repeated_windows` sorts the suffixes of its stretches of
text by induction: suffixes are classified by whether they are smaller than the next
one, the leftmost smaller ones are sorted by naming the strings between them, and the
order of all others follows from theirs in two passes over the buckets of first symbols.
Common prefixes are computed in text order, where each is at most one shorter than the
one before.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opsbeam.llm.repeated_windows import WIDE, Block, Search, find_repeats
from opsbeam.llm.text_arrays import Stretches

#: Alphabets beyond this are sorted by doubling ranks: induction takes a step for each symbol.
WIDE_ALPHABET = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order. The last symbol must be 0 and occur nowhere else."""
    size, top = len(text), int(text.max()) + 1
    if top > WIDE_ALPHABET:
        return _by_doubling(text)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induced(text, smaller, leftmost, top)
    order = _induced(text, smaller, leftmost, top)
    is_leftmost = np.zeros(size, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    # name each string from one leftmost smaller suffix to the next
    ends = np.empty(size, np.int64)
    ends[leftmost] = np.minimum(np.append(leftmost[1:], size - 1) + 1, size)
    hashes = Stretches(text.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25) + np.uint64(1)).hashes(order, ends[order])
    names = np.zeros(size, np.int64)
    names[order] = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    if names[order[-1]] + 1 < len(order):
        order = leftmost[suffix_array(names[leftmost])]
    return _induced(text, smaller, order, top)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    steps = np.sign(np.diff(text.astype(np.int64)))
    differs = np.where(steps != 0, np.arange(len(steps)), len(steps))
    nearest = np.minimum.accumulate(differs[::-1])[::-1]
    return np.append(steps, 1)[np.append(nearest, len(steps))] > 0


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, top: int) -> np.ndarray:
    """The order of all suffixes from that of the leftmost smaller ones."""
    kind = np.uint8 if top <= 256 else np.uint16
    symbols = text.astype(kind)
    sizes = np.bincount(text, minlength=top)
    ends = np.cumsum(sizes)
    larger_sizes = np.bincount(text[~smaller], minlength=top)
    out = np.zeros(len(text), np.int64)
    seed_symbols = symbols[seeds]
    by_symbol = np.argsort(seed_symbols, kind="stable")
    seed_ends = np.cumsum(np.bincount(seed_symbols, minlength=top))
    seeds = seeds[by_symbol]

    def place(found: np.ndarray, heads: np.ndarray, step: int) -> None:
        """Puts suffixes into their buckets, in the order found, from the heads on in the direction of step."""
        own = symbols[found]
        order = np.argsort(own, kind="stable")
        own = own[order]
        counts = np.bincount(own, minlength=top)
        rank = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        out[heads[own] + step * rank] = found[order]
        heads += step * counts

    # left to right: suffixes larger than the next, behind which a smaller one stands
    heads = ends - sizes
    for c in range(top):
        done = ends[c] - sizes[c]
        while done < heads[c]:
            done, now = heads[c], out[done:heads[c]]
            now = now[now > 0] - 1
            place(now[~smaller[now]], heads, 1)
        now = seeds[seed_ends[c - 1] if c else 0:seed_ends[c]]
        now = now[now > 0] - 1
        if len(now):
            place(now, heads, 1)
    # right to left: suffixes smaller than the next
    heads = ends - 1
    for c in range(top - 1, -1, -1):
        done = ends[c] - 1
        while done > heads[c]:
            done, now = heads[c], out[heads[c] + 1:done + 1][::-1]
            now = now[now > 0] - 1
            place(now[smaller[now]], heads, -1)
        first = ends[c] - sizes[c]
        now = out[first:first + larger_sizes[c]][::-1]
        now = now[now > 0] - 1
        place(now[smaller[now]], heads, -1)
    out[0] = len(text) - 1
    return out


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Sorts by ever longer prefixes; only suffixes that still tie are sorted again."""
    order = np.argsort(text, kind="stable")
    keys, at, items = text[order], np.arange(len(text)), order.copy()
    rank, tied, reach = np.empty(len(text), np.int64), np.ones(len(text), bool), 1
    while True:
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(heads, len(keys)))
        rank[items] = np.repeat(at[heads], sizes)
        tied[at] = np.repeat(sizes > 1, sizes)
        at = at[tied[at]]
        if not len(at):
            return order
        keys = rank[order[at]] * len(text) + rank[np.minimum(order[at] + reach, len(text) - 1)]
        again = np.argsort(keys, kind="stable")
        order[at] = items = order[at][again]
        keys, reach = keys[again], 2 * reach


def common_prefixes(text: np.ndarray, order: np.ndarray, gap: int) -> np.ndarray:
    """For each place in the text, the common prefix of its suffix and the one before it in order.

    Prefixes end at the symbol ``gap``. Only places whose two suffixes are preceded by
    different symbols are compared; at any other, the prefix is one shorter than at the
    place before.
    """
    before = np.full(len(text), len(text) - 1)
    before[order[1:]] = order[:-1]
    left = np.append(gap, text[:-1])
    compared = np.flatnonzero((left != left[before]) | (left <= gap) | (before == 0))
    lengths = np.zeros(len(text), np.int64)
    a, b, which, reach = compared, before[compared], np.arange(len(compared)), 0
    found = np.zeros(len(compared), np.int64)
    while len(a):
        same = (text[a + reach] == text[b + reach]) & (text[a + reach] > gap)
        found[which[~same]] = reach
        a, b, which, reach = a[same], b[same], which[same], reach + 1
    lengths[compared] = found + compared
    return np.maximum.accumulate(lengths) - np.arange(len(text))


def later_windows(symbols: np.ndarray, sizes: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """For each window of each stretch, whether an equal one starts at an earlier place."""
    ends = np.cumsum(sizes + 1)
    text = np.ones(ends[-1] + 1, np.int64)  # stretches end with 1, the text with 0
    inside = np.ones(len(text), bool)
    inside[ends - 1] = inside[-1] = False
    used = np.zeros(256, bool)
    used[symbols] = True
    text[inside] = (np.cumsum(used) + 1)[symbols]
    text[-1] = 0
    order = suffix_array(text)
    same = common_prefixes(text, order, 1)[order] >= width
    place = np.full(len(text), np.iinfo(np.int64).max)
    place[inside] = np.repeat(places - np.cumsum(sizes) + sizes, sizes) + np.arange(len(symbols))
    runs = np.flatnonzero(~same)
    least = np.minimum.reduceat(place[order], runs)
    later = np.empty(len(text), bool)
    later[order] = place[order] > np.repeat(least, np.diff(np.append(runs, len(order))))
    counts = sizes - width + 1
    first = ends - sizes - 1
    return later[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def _kept(block: Block, gone: np.ndarray) -> pa.RecordBatch:
    offsets = block.offsets
    begins = gone & ~np.append(False, gone[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
    removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, begins))
    data, ends = block.data[~gone].tobytes(), offsets - removed
    kept = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return pa.RecordBatch.from_arrays([
        block.table["doc_id"].combine_chunks(), pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
        pa.array(np.diff(spans)), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
        pa.array([k.decode("utf-8", "replace") for k in kept])],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame, width: int = 100, groups: int | None = None,
                          wide: int = WIDE) -> DataFrame:
    """Removes each byte that lies in a ``width``-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.
    Strings never cross documents, and are judged on the input, not on what is left.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed), ``kept_sha256`` and ``kept`` (the bytes left as text; a character
    cut in two shows as a replacement character). Null text counts as empty. A null
    ``doc_id`` comes before all others. Of rows with the same ``doc_id`` one counts as
    the earlier, so of exact copies one stays. Other columns are ignored.
    """
    groups = groups or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = Search(width, max(1, width // 4), False, True, groups, later_windows, wide)
    return find_repeats(docs, search, _kept, RESULT)
