"""Substring deduplication against versions that compare every window with every other."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from opsbeam.llm.suffix_array import common_prefixes, remove_repeated_bytes, suffix_array
from opsbeam.llm.suffix_tree import remove_repeated_words


def sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def made_up_docs(seed: int, letters: str) -> list[tuple]:
    """Invented texts with shared passages, exact copies, runs, nulls and repeated ids."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(0, 40)))
                 for _ in range(rng.randint(0, 6))]
        docs.append((i, rng.choice([" ", "\n", "\t ", " é "]).join(parts)))
    docs += [(100, docs[7][1]), (101, docs[7][1]), (102, None), (103, ""), (104, "a" * 300), (105, "ab " * 200),
             (None, docs[9][1]), (106, "é" * 90), (107, " x y")]
    return docs


def brute_bytes(docs, width):
    seen, out = {}, {}
    for i, text in sorted(docs, key=lambda d: -1 if d[0] is None else d[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - width + 1):
            if data[s:s + width] in seen:
                gone[s:s + width] = [True] * width
            seen.setdefault(data[s:s + width], (i, s))
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        out[i] = (len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def brute_words(docs, width):
    every = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    seen = Counter(tuple(w[s:s + width]) for w in every.values() for s in range(len(w) - width + 1))
    out = {}
    for i, w in every.items():
        gone = [False] * len(w)
        for s in range(len(w) - width + 1):
            if seen[tuple(w[s:s + width])] > 1:
                gone[s:s + width] = [True] * width
        out[i] = (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g).encode()))
    return out


@pytest.mark.parametrize("wide", [2000, 3])
@pytest.mark.parametrize("seed,letters", [(1, "ab"), (2, "abcdefghijklmnop")])
def test_same_as_comparing_every_window(spark, seed, letters, wide):
    docs = made_up_docs(seed, letters)
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id long, text string, group string, block int")
    df = df.repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeated_bytes(df, 40, wide=wide).collect()}
    assert got == brute_bytes(docs, 40)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_words(df, 12, wide=wide).collect()}
    assert got == brute_words(docs, 12)


def test_repeated_rows_and_empty_table(spark):
    text = "one two three four five six seven eight nine ten"
    df = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.n_removed) for r in remove_repeated_bytes(df, 20).collect())
    assert rows == [(1, 0), (1, len(text)), (2, 0)]
    rows = sorted((r.doc_id, r.n_removed) for r in remove_repeated_words(df, 5).collect())
    assert rows == [(1, 10), (1, 10), (2, 0)]
    assert remove_repeated_bytes(df.limit(0)).count() == 0 == remove_repeated_words(df.limit(0)).count()


@pytest.mark.parametrize("letters", [1, 2, 5, 200, 3000])
def test_suffix_array_and_prefixes(letters):
    rng = np.random.default_rng(letters)
    for size in (1, 2, 30, 700):
        text = np.append(rng.integers(1, letters + 1, size), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        found = common_prefixes(text, order, 0)
        for a, b in zip(order[:-1], order[1:]):
            same = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert found[b] == same
