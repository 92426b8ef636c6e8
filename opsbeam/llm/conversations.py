"""Repairs the turn structure of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. The cheapest edits are a shortest path, found row by row
from the end (Viterbi). So that a conversation of any length can be spread over tasks,
all rows are sorted and cut into even chunks. A chunk that lies inside one conversation
starts from guessed costs and is run again only if the true costs after it turn out to
differ from the guess by more than a constant, which ends after a pass or two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir, ship_package

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # the costs of edits; keeping a row is free

# Where a repaired conversation can stand: at its start, after the system turn, a user's or an assistant's.
ROLE_NEXT, THEN = "uuau", (2, 2, 3, 2)
LAST = ("", "ua", "a", "")  # what each of these still needs at the end
AT_END = tuple(INSERT * len(roles) for roles in LAST)
MUST_GO = 8  # the kind of blank and repeated rows; others have 2 * (place of their role in ROLES) + truncated
ROLES = "sua"

KEY = ("key_0", "key_1")  # two hashes of a whole message

TRACE = ("key_0 long, key_1 long, chunk int, place long, role string, lines string, edits string, cost long, illegal long, new_turn int")


@lru_cache(maxsize=None)
def _step(kind: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple]:
    """The least costs from each state on before a row, less a constant, and the edits that reach them.

    ``after`` are the costs behind the row. Edits are the roles inserted before it, its
    letter (D, K or R), its new role and the next state; of equal costs the first letter wins.
    """
    role, truncated = ROLES[kind // 2: kind // 2 + 1] if kind < MUST_GO else "", kind % 2 if kind < MUST_GO else 0

    def direct(s: int) -> list[tuple[int, str, str, int]]:
        ways = [(DELETE + after[s], "D", "", s)]
        if kind != MUST_GO:
            if role == ROLE_NEXT[s]:
                ways.append((TRUNCATED * truncated + after[THEN[s]], "K", "", THEN[s]))
            elif role == "s" and s == 0:
                ways.append((TRUNCATED * truncated + after[1], "K", "", 1))
            ways.append((REROLE + TRUNCATED * truncated + after[THEN[s]], "R", ROLE_NEXT[s], THEN[s]))
        return ways

    least = [min(direct(s))[0] for s in range(4)]
    for _ in range(3):
        least = [min(least[s], INSERT + least[THEN[s]]) for s in range(4)]
    moves = []
    for start in range(4):
        s, inserted = start, ""
        while True:
            ways = [w for w in direct(s) if w[0] == least[s]]
            if INSERT + least[THEN[s]] == least[s]:
                ways.append((least[s], "I", "", THEN[s]))
            _, letter, new_role, then = min(ways, key=lambda w: w[1])
            if letter != "I":
                moves.append((inserted, letter, new_role, then))
                break
            inserted, s = inserted + ROLE_NEXT[s], then
    return tuple(c - min(least) for c in least), tuple(moves)


def _before(kinds: list[int], after: tuple[int, ...]) -> tuple[int, ...]:
    for kind in reversed(kinds):
        after = _step(kind, after)[0]
    return after


def _moves(kinds: list[int], after: tuple[int, ...]) -> list[tuple]:
    moves = []
    for kind in reversed(kinds):
        after, found = _step(kind, after)
        moves.append(found)
    return moves[::-1]


def _pieces(conversations: list) -> list[tuple[int, int]]:
    """Where each conversation of a chunk starts and ends."""
    cuts = [i for i in range(1, len(conversations)) if conversations[i] != conversations[i - 1]]
    return list(zip([0, *cuts], [*cuts, len(conversations)]))


def _chunk(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task, some dozen bytes each."""
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held) if held else None


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbours need to know of a chunk; the costs before its first rows are a guess if it is ``single``."""
    rows = _chunk(batches)
    if rows:
        conv, kinds = rows["conv_id"].to_pylist(), rows["kind"].to_pylist()
        pieces = _pieces(conv)
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([rows["chunk"][0].as_py()], pa.int32()), "first": rows["conv_id"].combine_chunks()[:1],
            "last": rows["conv_id"].combine_chunks()[-1:], "single": [len(pieces) == 1],
            "role": [rows["role"][-1].as_py()], "turn": pa.array([rows["turn"][-1].as_py()], pa.int64()),
            "costs": pa.array([_before(kinds[:pieces[0][1]], AT_END)], pa.list_(pa.int64()))})


def _again(costs: dict[int, tuple[int, ...]]):
    """Costs before chunks that lie in one conversation, from those after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _chunk(batches)
        if rows:
            chunk = rows["chunk"][0].as_py()
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk], pa.int32()),
                "costs": pa.array([_before(rows["kind"].to_pylist(), costs[chunk])], pa.list_(pa.int64()))})
    return run


def _exits(costs: dict[int, tuple[int, ...]]):
    """In which state a chunk's last conversation leaves it, for each state in which it can enter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _chunk(batches)
        if rows:
            chunk, start = rows["chunk"][0].as_py(), _pieces(rows["conv_id"].to_pylist())[-1][0]
            states = [0, 1, 2, 3]
            for moves in _moves(rows["kind"].to_pylist()[start:], costs[chunk]):
                states = [moves[s][3] for s in states]
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()),
                                              "states": pa.array([states], pa.list_(pa.int64()))})
    return run


def _trace(costs: dict[int, tuple[int, ...]], states: dict[int, int], previous: dict[int, tuple]):
    """The edits of every row. ``lines`` has the rows that it leaves: * itself, u and a inserted ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _chunk(batches)
        if not rows:
            return
        chunk = rows["chunk"][0].as_py()
        conv, kinds, roles, turns, copies = (rows[c].to_pylist() for c in ("conv_id", "kind", "role", "turn", "copies"))
        out: dict[str, list] = {c: [] for c in ("role", "lines", "edits", "cost", "illegal", "new_turn")}
        for start, end in _pieces(conv):
            goes_on = end == len(conv) and chunk in costs
            state = states.get(chunk, 0) if start == 0 else 0
            before_role, before_turn = previous.get(chunk, (None, None)) if start == 0 else (None, None)
            for i, moves in zip(range(start, end), _moves(kinds[start:end], costs[chunk] if goes_on else AT_END)):
                inserted, letter, new_role, state = moves[state]
                more = copies[i] - 1
                after = LAST[state] if i == end - 1 and not goes_on else ""
                out["role"].append({"u": "user", "a": "assistant"}.get(new_role, roles[i]))
                out["lines"].append(inserted + ("" if letter == "D" else "*") + after)
                out["edits"].append("I" * len(inserted) + letter + "D" * more + "I" * len(after))
                price = {"D": DELETE, "K": 0, "R": REROLE}[letter] + (TRUNCATED if letter != "D" and kinds[i] % 2 else 0)
                out["cost"].append(price + DELETE * more + INSERT * (len(inserted) + len(after)))
                pair = None if before_role is None else before_role[:1] + roles[i][:1]
                out["illegal"].append(more + (pair is not None and pair not in ("su", "ua", "au")))
                out["new_turn"].append(int(turns[i] is not None and turns[i] != before_turn))
                before_role, before_turn = roles[i], turns[i]
        types = {"role": pa.string(), "lines": pa.string(), "edits": pa.string(), "new_turn": pa.int32()}
        table = pa.table({c: rows[c] for c in ("conv_id", *KEY, "chunk")}
                         | {"place": pa.array(range(len(conv)), pa.int64())}
                         | {c: pa.array(v, types.get(c, pa.int64())) for c, v in out.items()})
        yield from table.to_batches(max_chunksize=10_000)
    return run


def _sorted_rows(messages: DataFrame) -> DataFrame:
    """One row per distinct message of a conversation in order, with its faults, in chunks that stay as they are."""
    blank, cut = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    said = [F.xxhash64(F.lit(n), "conv_id", "role", "text").alias(f"said_{n}") for n in (0, 1)]
    rows = (messages.select("conv_id", "turn", "role", *KEY, *said, blank.alias("blank"), cut.alias("cut"))
            .groupBy("conv_id", "turn", "role", *KEY, "said_0", "said_1", "blank", "cut").agg(F.count("*").alias("copies")))
    # of equal messages in several turns, the first is the one without a turn or with the smallest
    first = (rows.groupBy(F.col("said_0").alias("of_0"), F.col("said_1").alias("of_1"))
             .agg(F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("untimed"), F.count("*").alias("n"))
             .filter("n > 1"))
    later = F.col("turn").isNotNull() & (F.col("untimed") | (F.col("turn") > F.col("first")))
    rows = rows.join(first, (F.col("said_0") == F.col("of_0")) & (F.col("said_1") == F.col("of_1")), "left").withColumn(
        "again", F.coalesce(later, F.lit(False)))
    place = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (place == 0), 3).otherwise(place - 1)
    kind = F.when(F.col("blank") | F.col("again"), MUST_GO).otherwise(2 * role + F.col("cut").cast("int"))
    return (rows.select("conv_id", "turn", "role", *KEY, kind.alias("kind"), "copies", "blank", "again", "cut")
            .orderBy("conv_id", "turn", "role", *KEY).withColumn("chunk", F.spark_partition_id()).checkpoint())


def _edits(rows: DataFrame) -> DataFrame:
    """The edits of each row of ``_sorted_rows``. The driver holds a dozen numbers per chunk."""
    conv = rows.schema["conv_id"].dataType.simpleString()
    slim = rows.select("chunk", "conv_id", "turn", "role", "kind")
    ends = {r.chunk: r for r in slim.mapInArrow(_ends, f"chunk int, first {conv}, last {conv}, single boolean, "
                                                       "role string, turn long, costs array<long>").collect()}
    chunks = sorted(ends)
    follows: dict[int, Row] = {a: ends[b] for a, b in zip(chunks, chunks[1:]) if ends[a].last == ends[b].first}
    before = {c: tuple(ends[c].costs) for c in chunks}
    guessed = {c: _normal(AT_END) for c in follows if ends[c].single}
    while True:
        stale = {c: before[follows[c].chunk] for c in guessed if before[follows[c].chunk] != guessed[c]}
        if not stale:
            break
        guessed |= stale
        again = slim.filter(F.col("chunk").isin(*stale)).mapInArrow(_again(stale), "chunk int, costs array<long>")
        before |= {r.chunk: tuple(r.costs) for r in again.collect()}
    costs = {c: before[r.chunk] for c, r in follows.items()}
    left = {}
    if costs:
        cut = slim.filter(F.col("chunk").isin(*costs)).mapInArrow(_exits(costs), "chunk int, states array<long>")
        left = {r.chunk: r.states for r in cut.collect()}
    states: dict[int, int] = {}
    for c in sorted(costs):
        states[follows[c].chunk] = left[c][states.get(c, 0) if ends[c].single else 0]
    previous = {r.chunk: (ends[c].role, ends[c].turn) for c, r in follows.items()}
    return (rows.select("conv_id", *KEY, "turn", "role", "kind", "copies", "chunk")
            .mapInArrow(_trace(costs, states, previous), f"conv_id {conv}, {TRACE}").checkpoint())


def _normal(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.

    Rows are taken by turn, those without one first, and of equal turns by role and a hash
    of the text. Null roles and texts count as one space. Blank rows and those whose role
    and text came before are deleted (3), others may be kept, deleted or given the role
    user or assistant (2); empty user and assistant turns may be inserted (2). A row that
    ends without a full stop, question or exclamation mark adds 1 unless deleted.

    Returns (report, messages). The report has one row per conversation: ``gaps`` in the
    turn numbers, rows that are ``blank``, ``duplicate`` or ``truncated``, the first of these
    faults counting, ``illegal`` neighbours, the ``cost``, and the edits in order as ``audit``
    (D, I, K and R for delete, insert, keep and new role; the first by letter of equally
    cheap ones). ``messages`` are the repaired conversations, in the order of ``chunk``,
    ``place`` and ``line``. Empty input gives two empty tables.
    """
    ship_package(conversations.sparkSession)
    checkpoint_dir(conversations.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    messages = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    messages = messages.select("*", *(F.xxhash64(F.lit(n), *messages.columns).alias(k) for n, k in enumerate(KEY)))
    rows = _sorted_rows(messages)
    edits = _edits(rows)

    copies, fresh = F.col("copies"), ~F.col("again")
    faults = rows.groupBy("conv_id").agg(
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), copies - fresh.cast("long")).otherwise(0)).alias("duplicate"),
        F.count_if(~F.col("blank") & fresh & F.col("cut")).alias("truncated"),
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "edits")))
    costs = (edits.groupBy("conv_id", "chunk")
             .agg(F.array_join(F.transform(in_order, lambda x: x["edits"]), "").alias("edits"),
                  *(F.sum(c).alias(c) for c in ("cost", "illegal", "new_turn")))
             .groupBy(F.col("conv_id").alias("of"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "edits"))),
                                           lambda x: x["edits"]), "").alias("audit"),
                  *(F.sum(c).alias(c) for c in ("cost", "illegal", "new_turn"))))
    report = faults.join(costs, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", (F.col("span") - F.col("new_turn")).alias("gaps"), "blank", "duplicate", "truncated", "illegal",
        "cost", "audit")

    lines = edits.filter("lines <> ''").select(
        *KEY, "conv_id", "chunk", "place", "role", F.posexplode(F.split("lines", "")).alias("line", "what"))
    texts = messages.groupBy(*KEY).agg(F.first("text").alias("text"))
    kept = lines.filter("what = '*'").join(texts, list(KEY)).select("conv_id", "chunk", "place", "line", "role", "text")
    added = lines.filter("what in ('u', 'a')").select(
        "conv_id", "chunk", "place", "line", F.when(F.col("what") == "u", "user").otherwise("assistant").alias("role"),
        F.lit("").alias("text"))
    return report, kept.unionByName(added)


def digests(messages: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` rows joined by newlines; a task holds one batch at a time."""
    conv = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field("conv_id").type),
                                              pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type),
                                              pa.array([digest.hexdigest()], pa.string())], ["conv_id", "sha256"])

    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place", "line")
            .select("conv_id", "role", "text").mapInArrow(run, f"conv_id {conv}, sha256 string"))


def conversation_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` with ``repaired_sha256``, also for ``conversations`` without any row, whose counts are 0."""
    report, messages = repair(rows)
    found = report.join(digests(messages).withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")),
                        "left").drop("of").withColumnRenamed("conv_id", "of")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
