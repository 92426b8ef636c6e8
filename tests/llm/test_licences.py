"""Licence notices in invented texts, some with words changed on purpose."""

import random
import re
from collections import defaultdict

from opsbeam.llm.licences import NOTICES, find_licences


def words(text: str) -> list:
    return re.findall(r"[^\W_]+", text.lower())


def pairs(w: list) -> list:
    return list(zip(w, w[1:]))


def rare(notice: list, percent: int) -> set:
    """The longest pairs, so many that a match can't miss them all."""
    known = sorted(set(pairs(notice)), key=lambda p: (-len(" ".join(p)), " ".join(p)))
    return set(known[:len(known) + 1 - -(-len(known) * percent // (200 - percent))])


def plain(docs, percent):
    """Every window of every notice, word by word."""
    out = {}
    for i, text in docs:
        own = words(text or "")
        places = defaultdict(list)
        for at, q in enumerate(pairs(own)):
            places[q].append(at)
        windows = set()
        for name, versions in NOTICES.items():
            for notice in map(words, versions):
                b, looked_up = set(pairs(notice)), rare(notice, percent)
                for s in {at - place for place, p in enumerate(pairs(notice)) if p in looked_up for at in places.get(p, [])}:
                    start, end = max(s, 0), min(s + len(notice), len(own))
                    a = set(pairs(own[start:end]))
                    if 200 * len(a & b) >= percent * (len(a) + len(b)):
                        windows.add((-2 * len(a & b) / (len(a) + len(b)), start - end, name, start))
        best = [min((w for w in windows if w[3] <= k < w[3] - w[1]), default=None) for k in range(len(own))]
        for w in windows:
            inside = best[w[3]:w[3] - w[1]]
            if 2 * sum(x[2] == w[2] for x in inside) >= len(inside):
                dice, n = out.get((i, w[2]), (0, 0))
                out[i, w[2]] = (max(dice, -w[0]), n + inside.count(w))
    return out


def test_same_as_word_by_word(spark):
    rng = random.Random(4)
    texts = [t for versions in NOTICES.values() for t in versions]
    docs = []
    for i in range(200):
        parts = []
        for _ in range(rng.randint(0, 4)):
            w = rng.choice([*texts, "some other line of invented words"]).split()
            for _ in range(rng.choice([0, 0, 1, len(w) // 12])):
                w[rng.randrange(len(w))] = rng.choice(["the", "licensed", "4.0", "x"])
            parts.append(rng.choice([" ", "\n", ", "]).join(w).upper() if rng.random() < 0.3 else " ".join(w))
            parts.append(" ".join(rng.choice(["of", "the", "software", "blue", "ran"]) for _ in range(rng.randint(0, 9))))
        docs.append((i, rng.choice(["\n", " "]).join(parts)))
    docs += [(301, None), (302, ""), (None, NOTICES["MIT"][0]), (303, "MIT"), (304, "\n\n")]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs + docs[:50]], "doc_id long, text string, licence string, words int")
    for percent in (80, 90):
        rows = find_licences(df, percent=percent).collect()
        got = {(r.doc_id, r.licence): (round(r.dice, 9), r.n_words) for r in rows}
        assert len(got) == len(rows) > 100
        assert got == {k: (round(d, 9), n) for k, (d, n) in plain(docs, percent).items()}
    assert find_licences(df.limit(0)).count() == 0


def test_notices_inside_other_text(spark):
    filler = "plain words about rivers and boats " * 3000
    docs = {
        1: "Copyright 2020 Foo. All rights reserved.",
        2: f"{filler} This file is released under\n * the MIT\n * License. {filler}",
        3: f"# Copyright (c) Foo\n# {NOTICES['MIT'][-1]}\n{filler}",
        4: f"{filler}{NOTICES['BSD-2-Clause'][0]} {filler}",
        5: f"{filler}{NOTICES['BSD-3-Clause'][1]} {filler}",
        6: "This work is licensed under the GNU General Public License, version 2.",
        7: f"{filler} the rights of the software are reserved {filler}",
    }
    found = defaultdict(set)
    for r in find_licences(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.licence)
    assert found == {1: {"all rights reserved"}, 2: {"MIT"}, 3: {"MIT"}, 4: {"BSD-2-Clause"}, 5: {"BSD-3-Clause"},
                     6: {"GPL-2.0"}}
