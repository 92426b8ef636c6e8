import random

from opsbeam.llm.decontamination import Index, _halves, drop_leaks, find_test_items


def made_up(seed: int):
    """Invented test items and documents, some with an item's text, its question alone, or its words shuffled."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéfghij") for _ in range(rng.choice([2, 2, 3, 4])))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.randint(12, 50))) for i in range(30)]
    docs, leaks = [], set()
    for i in range(300):
        parts = [text(rng.randint(0, 200)), text(rng.randint(0, 200))]
        item, kind = rng.choice(items), rng.choice(["none", "whole", "question", "shuffled"])
        middle = {"none": "", "whole": item[1].title(), "question": " ".join(item[1].split()[:len(item[1].split()) // 2]),
                  "shuffled": " ".join(rng.sample(item[1].split(), len(item[1].split())))}[kind]
        if kind == "whole":
            leaks.add((i, item[0]))
        docs.append((i, f"{parts[0]}. {middle}, {parts[1]}"))
    return items, docs, leaks


def test_finds_whole_items_only(spark):
    items, docs, leaks = made_up(1)
    docs += [(900, None), (901, ""), (None, items[3][1]), (902, items[4][1]), (902, items[4][1])]
    leaks |= {(None, 3), (902, 4)}
    df = spark.createDataFrame([(*d, 0.5, 1) for d in docs], "doc_id long, text string, score double, item_id int")
    tests = spark.createDataFrame(items + [(99, None), (98, " .")], "item_id long, text string")
    for shard in (5000, 7):
        got = find_test_items(df, tests, shard=shard).collect()
        assert {(r.doc_id, r.item_id) for r in got} == leaks and len(got) == len(leaks) + 1
    left = drop_leaks(df, tests)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {d[0] for d in docs} - {x[0] for x in leaks}
    assert find_test_items(df.limit(0), tests).count() == 0 == find_test_items(df, tests.limit(0)).count()


def test_no_passage_above_the_threshold_is_skipped():
    """Candidates against the full score of every passage and item."""
    import numpy as np
    import pyarrow as pa

    items, docs, _ = made_up(2)
    index = Index.of([(i, *_halves(t, None)) for i, t in items])
    found = index.search(pa.array([t for _, t in docs]), 0.35, 0)
    from opsbeam.llm.decontamination import _words
    for i, (_, text) in enumerate(docs):
        hashes, _ = _words(pa.array([text]))
        best = np.zeros(len(items))
        for start in range(-index.longest, len(hashes), index.longest):
            inside = set(np.flatnonzero(np.isin(index.vocabulary, hashes[max(0, start):start + 2 * index.longest])).tolist())
            best = np.maximum(best, [sum(w for t, w in own.items() if t in inside) for own in index.weights])
        assert {k[1] for k in found if k[0] == i} == set(np.flatnonzero(best >= 0.35).tolist())
