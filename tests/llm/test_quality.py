import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from opsbeam.llm.quality import GRID, at_most, choose_cutoff, judge, keep_good


def plain(text: str | None) -> tuple:
    """The counts as worded, one word and one line at a time."""
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    w = word.findall(text)
    seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    repeated = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if word.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    parts = ["a", "bé", "漢", "🙂", " ", " ", "\n", "\n\n", "\t", "x y z\n", "#*", "one two three four five six seven eight nine ",
             "\r\n", " "]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 120))), "en") for i in range(300)]
    return docs + [(300, None, "en"), (301, "", None), (302, "\n", "en"), (303, "\n\n x\n x\n x", "en"), (None, "a b", "en")]


def test_counts(spark):
    docs = made_up(5)
    df = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    texts = {d[0]: d[1] for d in docs}
    rows = judge(df, labels).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) == (not r.kept)
    assert judge(df.limit(0), labels).count() == 0


def test_binomial_tail():
    for k, n, p in ((0, 5, 0.2), (3, 40, 0.05), (40, 40, 0.3)):
        assert at_most(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_guarantee_holds_on_new_documents():
    """Over many labelled samples, the true share of good documents rejected exceeds the limit rarely."""
    rng, true = np.random.default_rng(1), 0.97 ** np.arange(GRID + 1)
    true /= true.sum()
    late = 0
    for _ in range(300):
        good, bad = rng.multinomial(800, true), rng.multinomial(200, true[::-1])
        cutoff = choose_cutoff(good, bad, 0.1, 0.05)
        late += true[cutoff:].sum() > 0.1
    assert late <= 25
    assert choose_cutoff(np.zeros(GRID + 1), np.ones(GRID + 1), 0.1, 0.05) == GRID + 1


def test_held_out_accuracy(spark):
    """Cutoffs from half of the labels separate the other half; strata with few labels reject nothing."""
    rng = random.Random(2)
    words = lambda: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    docs = [(i, " ".join(w + "###" if i % 5 == 0 else w for w in words()), "en" if i % 50 else "xx")
            for i in range(6000)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 6000, 2)] + [(9999, 1), (1, None)],
                                   "doc_id long, quality int")
    kept = keep_good(df, labels)
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {i for i in range(6000) if i % 5 or i % 50 == 0}


def test_a_few_hundred_labels_are_enough(spark):
    """Four languages with 300 good documents each get cutoffs, which all rules share."""
    rng = random.Random(3)
    docs = []
    for i in range(2800):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
        bad = i % 7 == 0
        docs.append((i, " ".join(w + "##" if bad and i % 2 else w.upper() if bad else w for w in words), f"l{i // 7 % 4}"))
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    for labelled in (docs, [d for d in docs if d[0] // 28 % 2]):
        labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i, _, _ in labelled], "doc_id long, quality int")
        kept = {r.doc_id for r in keep_good(df, labels).collect()}
        assert kept == {i for i in range(2800) if i % 7}
