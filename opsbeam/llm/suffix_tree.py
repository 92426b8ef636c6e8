"""Removes repeated word sequences from documents, found with suffix trees.

Suffixes are dealt to groups by a prefix at an anchor. The prefix is as long as it takes
for a group to fit in memory: a quarter window for most, a whole window where very many
different suffixes share it (see :mod:`opsbeam.llm.repeated_windows`). Each group builds
its subtree from the root down. A node whose path is a window long and which still has
two suffixes or more is a repeat; the union of such windows is the maximal repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opsbeam.llm.repeated_windows import WIDE, Block, Search, find_repeats
from opsbeam.llm.text_arrays import Stretches, mixed

#: Words on an edge of the tree, at most.
EDGE = 7


def deep_suffixes(stretches: Stretches, starts: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes lie below a node of the suffix tree that is ``depth`` symbols deep and has two or more.

    The tree grows a level of edges at a time. Suffixes that are alone in their node are
    leaves and are left out from there on.
    """
    alive, node = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for top in range(0, depth, EDGE):
        begin = starts[alive]
        edge = stretches.hashes(begin + top, begin + min(top + EDGE, depth))
        _, child, leaves = np.unique(mixed(node * np.uint64(0x9E3779B97F4A7C15) + edge), return_inverse=True,
                                     return_counts=True)
        inner = leaves[child] > 1
        alive, node = alive[inner], child[inner].astype(np.uint64)
    found = np.zeros(len(starts), bool)
    found[alive] = True
    return found


def repeated_windows(symbols: np.ndarray, sizes: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """For each window of each stretch, whether an equal one starts at any other place."""
    counts = sizes - width + 1
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    # stretches of one document may overlap: each place is one suffix
    _, first, back = np.unique(np.repeat(places, counts) + inside, return_index=True, return_inverse=True)
    return deep_suffixes(Stretches(symbols), starts[first], width)[back]


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _kept(block: Block, gone: np.ndarray) -> pa.RecordBatch:
    """The words left, joined by one space."""
    starts, ends = block.starts[~gone], block.ends[~gone]
    removed = np.append(0, np.cumsum(gone))[block.rows]
    words = block.rows - removed  # kept words before each row
    sizes = ends - starts + 1  # a space after each word
    data = np.full(sizes.sum(), 32, np.uint8)
    at = np.cumsum(sizes) - sizes
    place = np.repeat(starts - at, sizes - 1) + (inside := np.repeat(at - np.cumsum(sizes - 1) + sizes - 1, sizes - 1)
                                                 + np.arange((sizes - 1).sum()))
    data[inside] = block.data[place]
    cuts = np.append(0, np.cumsum(sizes))[words]
    body = data.tobytes()
    kept = [body[a:max(a, b - 1)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    return pa.RecordBatch.from_arrays([
        block.table["doc_id"].combine_chunks(), pa.array(np.diff(block.rows)), pa.array(np.diff(removed)),
        pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array([k.decode() for k in kept])],
        ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def remove_repeated_words(docs: DataFrame, width: int = 35, groups: int | None = None,
                          wide: int = WIDE) -> DataFrame:
    """Removes each word that lies in a ``width``-word window whose words also start anywhere else.

    All copies go, the first included; a repeat within one document counts. Words are
    separated by ASCII white space and compared unchanged. Windows are judged on the
    input, not on what is left.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    and ``kept`` (the words left, joined by one space). Null text has no words. Repeated
    rows count as documents of their own, whatever their ``doc_id``, so their common
    windows go. Other columns are ignored.
    """
    groups = groups or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = Search(width, max(1, width // 4), True, False, groups, repeated_windows, wide)
    return find_repeats(docs, search, _kept, RESULT)
