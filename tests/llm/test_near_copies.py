import random
import re

import numpy as np
import pytest

from opsbeam.llm.components import components
from opsbeam.llm.near_copies import drop_near_copies, estimated, group_near_copies, registers


def plain_groups(docs: list[tuple], size: int, percent: int) -> dict:
    """Every pair compared."""
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[:x]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                one, other = sorted((find(i), find(j)))
                root[other] = one
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up(seed: int) -> list[tuple]:
    """Invented texts with exact copies, copies with some words changed, and unrelated ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["", "é"]) + "".join(rng.choice("abcdefgh") for _ in range(4))
    docs, texts = [], [[word() for _ in range(rng.choice([1, 2, 4, 40, 200, 400]))] for _ in range(30)]
    for i in range(400):
        w = list(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8, 16])):
            w[rng.randrange(len(w))] = word()
        docs.append((i, rng.choice([" ", "\n"]).join(w).title() if i % 7 else " ".join(w)))
    rng.shuffle(docs)
    return docs + [(500, None), (501, ""), (502, " \n"), (503, "a"), (504, "A")]


@pytest.mark.parametrize("chunk", [2_000_000, 3000])
@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_same_as_comparing_every_pair(spark, size, percent, chunk):
    docs = made_up(size)
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, id int, root string")
    got = group_near_copies(df, size, percent, chunk).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain_groups(docs, size, percent)


def test_a_single_link_between_chunks_is_found(spark):
    """Each text of a chain is linked with the next one only, and most such links run between chunks."""
    docs = [(i, " ".join(f"w{j}" for j in range(8 * i, 8 * i + 100))) for i in range(400)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = group_near_copies(df, 3, 80, 8000).collect()
    assert len(got) == 400
    assert {r.component_id for r in got} == {0}


def test_one_of_each_group_stays(spark):
    text = "some words that make up a short invented text"
    rows = [(None, text, 1), (7, text, 2), (7, text, 2), (8, text.upper(), 3), (None, "other", 4), (None, "other", 5),
            (None, "third", 6), (9, None, 7), (10, None, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long")
    left = drop_near_copies(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, "other"), (0, "third"), (7, text), (9, ""), (10, "")]
    assert drop_near_copies(df.limit(0)).count() == 0


def test_rows_of_one_id_have_the_links_of_all(spark):
    rows = [(1, "a b c"), (2, "A b c"), (2, "x y z"), (2, None), (3, "x y z"), (4, "x y"), (5, None)]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (1, 1, 1), (2, 0, 1), (2, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (5, 0, 5)]


def test_estimate():
    rng = np.random.default_rng(0)
    a, b = (rng.integers(0, 2**63, 900, dtype=np.uint64) for _ in range(2))
    b[:600] = a[:600]
    found = registers(np.concatenate([a, b]), np.array([0, 900, 1800]), 2000)
    assert abs(estimated((found[0] == found[1]).mean()) - 600 / 1200) < 0.06


def test_components_of_chains(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(300) if i % 50 != 49] + [(1000, i) for i in range(1001, 1100)] + [(5, 5)]
    rng.shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: i // 50 * 50 for i in range(301) if i != 300} | {i: 1000 for i in range(1000, 1100)}
