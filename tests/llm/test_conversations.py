"""All chat turns here are invented for the tests."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from opsbeam.llm.conversations import conversation_report, repair

SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Dijkstra over all edits, least audit first."""
    kinds, seen = [], set()
    for role, text in rows:
        kinds.append((not text.strip(SPACE) or (role, text) in seen, text.strip(SPACE)[-1:] not in (".", "!", "?")))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return cost, audit, "\n".join(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        want = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, want[0], (*out, f"{want}:")))
        if i < len(rows):
            (role, text), (gone, cut) = rows[i], kinds[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if not gone:
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, want[0], (*out, f"{want}:{text}")))
                if role[:1] == want[0] or role[:1] == "s" and state == "":
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))


def expected(rows: list[tuple]) -> dict:
    """What is wrong with the rows, which are given in order, and their repair."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, out = set(), dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        if not text.strip(SPACE):
            out["blank"] += 1
        elif (role, text) in seen:
            out["duplicate"] += 1
        elif text.strip(SPACE)[-1] not in ".!?":
            out["truncated"] += 1
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    out["gaps"] = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    out["illegal"] = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    out["cost"], out["audit"], text = cheapest([r[1:] for r in rows])
    return out | {"repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


def test_cheapest_repair_at_any_cut(spark):
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None, "", "u"], \
        ["a.", "b!", "c", "", " \n", None, "é?  ", " ", "d. e", "f.\n"]
    rows = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5
                 else f"{rng.random()}{rng.choice('.!x')}") for _ in range(rng.randint(1, 14))] for c in range(120)}
    rows[500] = [(t, "user", f"{t}.") for t in range(150)]  # conversations of many chunks
    rows[501] = [(t, "user" if t % 2 else "assistant", "same.") for t in range(150)]
    rows[502] = [(t, rng.choice(roles), f"{rng.random()}.") for t in range(200)]
    rows[None] = [(1, "user", "x.")]
    for part in rows.values():  # equal turns are taken by role, which leaves no ties but equal rows
        part[:] = {(t, " " if r is None else r): (t, r, x) for t, r, x in part}.values()
        part += rng.choices(part, k=len(part) // 4)
        part.sort(key=lambda r: (r[0] is not None, r[0] or 0, " " if r[1] is None else r[1]))
    flat = [(c, *r, "x") for c, part in rows.items() for r in part]
    rng.shuffle(flat)
    df = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, chunk string")
    ids = df.select("conv_id").union(spark.createDataFrame([(900,)], "conv_id long"))
    want = {c: expected(part) for c, part in rows.items()}
    empty = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    want[900] = empty | {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for n in (3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got = {r.conv_id: r.asDict() for r in conversation_report(df, ids).collect()}
            bad = {c: [(k, got[c][k], w[k]) for k in w if got[c][k] != w[k]] for c, w in want.items()}
            assert not {c: b for c, b in bad.items() if b} and len(got) == len(want)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", aqe)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_repaired_conversations_alternate(spark):
    df = spark.createDataFrame([(1, 0, "assistant", "Hi."), (1, 1, "user", "And?"), (2, 0, "system", "Be kind.")],
                               "conv_id int, turn int, role string, text string")
    report, messages = repair(df)
    roles = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "place", "line", "role"))))
    for r in roles.collect():
        assert re.fullmatch("s?(ua)+", "".join(x.role[0] for x in r[1]))
    assert {r.conv_id: r.audit for r in report.collect()} == {1: expected([(0, "assistant", "Hi."), (1, "user", "And?")])["audit"],
                                                              2: "D"}
    report, messages = repair(df.limit(0))
    assert report.count() == messages.count() == 0
