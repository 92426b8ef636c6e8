"""Database fleet health and queue capacity over snapshot history.

The one-host checks of a database monitor (active sessions, slow queries,
lock waits), an uptime watchdog, replication checks and a queue autoscaler,
re-aimed at tables that hold a whole fleet's history. All but the scaling
cooldown are plain relational plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.operators.scan import cooldown_filter

# MySQL session states that mean the query waits on a lock.
LOCK_STATES = ("Locked", "Updating", "Waiting for lock", "Waiting for table metadata lock", "System lock")
NULL_QUERY_TEXT = "—"  # em dash shown for a session without query text
TERMINAL_STATUSES = ("failed", "done")


def distinct_sessions(processes: DataFrame) -> DataFrame:
    """One row per (server, snapshot_ts, id): a snapshot captured twice counts once."""
    return processes.dropDuplicates(["server", "snapshot_ts", "id"])


def _is_active(command: Column) -> Column:
    return F.lower(command) != "sleep"


def _in_lock_state(state: Column) -> Column:
    return F.lower(state).isin([s.lower() for s in LOCK_STATES])


def active_query_counts(processes: DataFrame) -> DataFrame:
    s = distinct_sessions(processes.select("server", "snapshot_ts", "id", "command"))
    return (s.groupBy("server", "snapshot_ts")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.coalesce(_is_active(F.col("command")), F.lit(False))).alias("active")))


def _session_listing(processes: DataFrame, cond: Column, text_len: int, with_state: bool) -> DataFrame:
    cols = [F.col("server"), F.col("snapshot_ts"), F.col("id"),
            F.concat(F.col("db_user"), F.lit("@"), F.col("host")).alias("user_host"), F.col("time_s")]
    if with_state:
        cols.append(F.col("state"))
    cols.append(F.coalesce(F.substring(F.col("info"), 1, text_len), F.lit(NULL_QUERY_TEXT)).alias("query"))
    return (distinct_sessions(processes.filter(cond)).select(*cols)
            .orderBy("server", "snapshot_ts", F.desc("time_s"), "id"))


def _is_slow(threshold_s: int) -> Column:
    return (_is_active(F.col("command")) & (F.col("time_s") >= threshold_s)
            & F.col("state").isNotNull() & ~_in_lock_state(F.col("state")))


def _is_locked() -> Column:
    return _is_active(F.col("command")) & F.col("state").isNotNull() & _in_lock_state(F.col("state"))


def slow_queries(processes: DataFrame, threshold_s: int = 60) -> DataFrame:
    """Active sessions running at least ``threshold_s`` that are not lock-waiting."""
    return _session_listing(processes, _is_slow(threshold_s), 30, True)


def locked_queries(processes: DataFrame) -> DataFrame:
    """Active sessions in a lock state, at any age."""
    return _session_listing(processes, _is_locked(), 40, False)


def statement_shape(sql: Column) -> Column:
    """A statement without its values: texts, numbers and lists of them become one question mark.

    The list pattern never gives back what it took, so that lists of any length match without recursion.
    """
    for pattern, by in ((r"'[^']*'", "?"), (r"(?<![0-9A-Za-z_])[0-9]+(?![0-9A-Za-z_])", "?"), (r"[ \t\r\n]+", " "),
                        ("^ | $", ""), (r"\?(?: ?, ?\?)++", "?")):
        sql = F.regexp_replace(sql, pattern, by)
    return F.translate(sql, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def statement_load(processes: DataFrame, threshold_s: int = 60) -> DataFrame:
    """Sessions, slow and locked ones, servers and the longest time of each kind of statement."""
    active = distinct_sessions(processes.filter(_is_active(F.col("command")) & F.col("info").isNotNull()))
    return (active.select(statement_shape(F.col("info")).alias("statement"), "server", "time_s",
                          _is_slow(threshold_s).alias("is_slow"), _is_locked().alias("is_locked"))
            .groupBy("statement").agg(F.count("*").alias("sessions"), F.count_if("is_slow").alias("slow"),
                                      F.count_if("is_locked").alias("locked"), F.countDistinct("server").alias("servers"),
                                      F.max("time_s").alias("max_time_s")))


def lock_chains(lock_waits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Waiter, blocker (one hop), seconds waited and the command that ends the blocker."""
    waits = lock_waits.select("server", "snapshot_ts", "requesting_trx_id", "blocking_trx_id").distinct()
    trx = transactions.select("server", "snapshot_ts", "trx_id", "thread_id", "wait_started") \
        .dropDuplicates(["server", "snapshot_ts", "trx_id"])
    waiter = trx.select("server", "snapshot_ts", F.col("trx_id").alias("requesting_trx_id"),
                        F.col("thread_id").alias("waiting_thread"), "wait_started")
    blocker = trx.select("server", "snapshot_ts", F.col("trx_id").alias("blocking_trx_id"),
                         F.col("thread_id").alias("blocking_thread"))
    joined = (waits.join(waiter, ["server", "snapshot_ts", "requesting_trx_id"])
              .join(blocker, ["server", "snapshot_ts", "blocking_trx_id"]))
    wait_us = F.unix_micros(F.col("snapshot_ts")) - F.unix_micros(F.col("wait_started"))
    return joined.select(
        "server", "snapshot_ts", "requesting_trx_id", "blocking_trx_id", "waiting_thread", "blocking_thread",
        F.when(F.col("wait_started").isNotNull(), (wait_us / F.lit(1_000_000)).cast("long")).alias("wait_s"),
        F.concat(F.lit("KILL "), F.col("blocking_thread").cast("string"), F.lit(";")).alias("kill_command"))


def health_report(processes: DataFrame, slow: DataFrame, locked: DataFrame, chains: DataFrame) -> DataFrame:
    """Per snapshot: sessions, active, slow, locked and blocked-session figures."""
    counts = active_query_counts(processes)
    keys = ["server", "snapshot_ts"]
    slow_n = slow.groupBy(*keys).agg(F.count(F.lit(1)).alias("slow"))
    locked_n = locked.groupBy(*keys).agg(F.count(F.lit(1)).alias("locked"))
    waits = chains.groupBy(*keys).agg(F.count(F.lit(1)).alias("lock_waits"), F.max("wait_s").alias("max_wait_s"))
    out = counts.join(slow_n, keys, "left").join(locked_n, keys, "left").join(waits, keys, "left")
    return out.select("server", "snapshot_ts", "sessions", "active",
                      F.coalesce("slow", F.lit(0)).cast("long").alias("slow"),
                      F.coalesce("locked", F.lit(0)).cast("long").alias("locked"),
                      F.coalesce("lock_waits", F.lit(0)).cast("long").alias("lock_waits"),
                      F.col("max_wait_s").cast("long").alias("max_wait_s"))


def uptime_transitions(checks: DataFrame) -> DataFrame:
    """A 'down' row when a server stops answering and a 'recovered' row when it answers again.

    The state before a server's first probe counts as up.
    """
    from opsbeam.operators import chunked
    probes = (checks.select("server", "ts", "seq", "reachable").dropDuplicates(["seq"])
              .filter(F.col("reachable").isNotNull()))
    probes = chunked.previous_value(chunked.with_chunk(probes, F.unix_micros("ts")), ["server"], ["ts", "seq"],
                                    "reachable", "prev")
    return (probes.withColumn("prev", F.coalesce(F.col("prev"), F.lit(True)))
            .filter(F.col("reachable") != F.col("prev"))
            .select("server", "ts", "seq",
                    F.when(F.col("reachable"), F.lit("recovered")).otherwise(F.lit("down")).alias("event")))


def replication_health(checks: DataFrame) -> DataFrame:
    """Role, replay delay of a standby and link state of a primary, per reachable probe."""
    probes = (checks.dropDuplicates(["seq"])
              .filter((F.col("reachable") == F.lit(True)) & F.col("in_recovery").isNotNull()))
    delay = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("last_replay_ts"))) / F.lit(1e6)
    return probes.select(
        "server", "ts", "seq",
        F.when(F.col("in_recovery"), F.lit("standby")).otherwise(F.lit("primary")).alias("role"),
        F.when(F.col("in_recovery"), delay).alias("replay_delay_s"),
        F.when(~F.col("in_recovery"), F.col("link_state")).alias("link_state"))


def backlog_counts(work_items: DataFrame, terminal: tuple[str, ...] = TERMINAL_STATUSES) -> DataFrame:
    """Unfinished items per queue; a NULL status is not counted."""
    unfinished = F.col("status").isNotNull() & ~F.lower(F.col("status")).isin(list(terminal))
    return (work_items.select("queue", "status").groupBy("queue")
            .agg(F.count_if(unfinished).alias("backlog")))


def capacity_columns(ticks: DataFrame, per_unit: int = 50000, max_units: int = 25) -> DataFrame:
    """``ticks`` with the desired worker count and the direction of change (NULL without a backlog)."""
    t = ticks
    ceil_units = F.expr(f"(pending + {per_unit - 1}) div {per_unit}")
    desired = F.least(F.greatest(ceil_units, F.lit(1)), F.lit(max_units)).cast("int")
    t = t.withColumn("desired", desired)
    direction = (F.when(F.col("current_replicas").isNull(), F.lit(None).cast("string"))
                 .when(F.col("desired") > F.col("current_replicas"), F.lit("up"))
                 .when(F.col("desired") < F.col("current_replicas"), F.lit("down"))
                 .otherwise(F.lit("unchanged")))
    return t.withColumn("direction", F.when(F.col("pending").isNotNull(), direction))


def required_capacity(ticks: DataFrame, per_unit: int = 50000, max_units: int = 25) -> DataFrame:
    """Workers the backlog needs (ceiling division, clamped to [1, max_units]) and the direction."""
    t = capacity_columns(ticks.filter(F.col("pending").isNotNull()), per_unit, max_units)
    return t.select("queue", "ts", "seq", "pending", "current_replicas", "desired", "direction")


def scaling_decisions(capacity: DataFrame, cooldown_s: int = 60) -> DataFrame:
    """Scaling changes at least ``cooldown_s`` after the queue's last applied change."""
    changes = capacity.filter(F.col("direction").isin("up", "down")).select(
        "queue", "ts", "seq", F.col("current_replicas").alias("from_replicas"),
        F.col("desired").alias("to_replicas"), "direction")
    return cooldown_filter(changes, ["queue"], ["ts", "seq"], "ts", cooldown_s)


# DuckDB statements that state what the plain relational queries above return,
# over views named like the tables.
ACTIVE_QUERY_COUNTS_SQL = """
SELECT server, snapshot_ts, count(*)::BIGINT AS sessions,
       count_if(lower(command) <> 'sleep')::BIGINT AS active
FROM (SELECT DISTINCT ON (server, snapshot_ts, id) * FROM db_processes)
GROUP BY server, snapshot_ts
"""

SLOW_QUERIES_SQL = """
SELECT server, snapshot_ts, id, db_user || '@' || host AS user_host, time_s, state,
       coalesce(substring(info, 1, 30), '—') AS query
FROM (SELECT DISTINCT ON (server, snapshot_ts, id) * FROM db_processes)
WHERE lower(command) <> 'sleep' AND time_s >= 60 AND state IS NOT NULL
  AND lower(state) NOT IN ('locked', 'updating', 'waiting for lock', 'waiting for table metadata lock',
                           'system lock')
"""

LOCKED_QUERIES_SQL = """
SELECT server, snapshot_ts, id, db_user || '@' || host AS user_host, time_s,
       coalesce(substring(info, 1, 40), '—') AS query
FROM (SELECT DISTINCT ON (server, snapshot_ts, id) * FROM db_processes)
WHERE lower(command) <> 'sleep'
  AND lower(state) IN ('locked', 'updating', 'waiting for lock', 'waiting for table metadata lock',
                       'system lock')
"""

LOCK_CHAINS_SQL = """
WITH w AS (SELECT DISTINCT server, snapshot_ts, requesting_trx_id, blocking_trx_id FROM db_lock_waits),
     t AS (SELECT DISTINCT ON (server, snapshot_ts, trx_id) * FROM db_transactions)
SELECT w.server, w.snapshot_ts, w.requesting_trx_id, w.blocking_trx_id,
       r.thread_id AS waiting_thread, b.thread_id AS blocking_thread,
       CASE WHEN r.wait_started IS NULL THEN NULL
            ELSE trunc((epoch_us(w.snapshot_ts) - epoch_us(r.wait_started)) / 1000000.0)::BIGINT END AS wait_s,
       'KILL ' || b.thread_id || ';' AS kill_command
FROM w JOIN t r ON r.server = w.server AND r.snapshot_ts = w.snapshot_ts AND r.trx_id = w.requesting_trx_id
       JOIN t b ON b.server = w.server AND b.snapshot_ts = w.snapshot_ts AND b.trx_id = w.blocking_trx_id
"""

DB_HEALTH_REPORT_SQL = f"""
WITH c AS ({ACTIVE_QUERY_COUNTS_SQL}),
     s AS (SELECT server, snapshot_ts, count(*) AS n FROM ({SLOW_QUERIES_SQL}) GROUP BY ALL),
     l AS (SELECT server, snapshot_ts, count(*) AS n FROM ({LOCKED_QUERIES_SQL}) GROUP BY ALL),
     k AS (SELECT server, snapshot_ts, count(*) AS n, max(wait_s) AS mx FROM ({LOCK_CHAINS_SQL}) GROUP BY ALL)
SELECT c.server, c.snapshot_ts, c.sessions, c.active, coalesce(s.n, 0)::BIGINT AS slow,
       coalesce(l.n, 0)::BIGINT AS locked, coalesce(k.n, 0)::BIGINT AS lock_waits, k.mx::BIGINT AS max_wait_s
FROM c LEFT JOIN s USING (server, snapshot_ts) LEFT JOIN l USING (server, snapshot_ts)
       LEFT JOIN k USING (server, snapshot_ts)
"""

UPTIME_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) server, ts, seq, reachable FROM db_checks),
     q AS (SELECT *, lag(reachable, 1, true) OVER (PARTITION BY server ORDER BY ts, seq) AS prev
           FROM p WHERE reachable IS NOT NULL)
SELECT server, ts, seq, CASE WHEN reachable THEN 'recovered' ELSE 'down' END AS event
FROM q WHERE reachable <> prev
"""

REPLICATION_HEALTH_SQL = """
SELECT server, ts, seq,
       CASE WHEN in_recovery THEN 'standby' ELSE 'primary' END AS role,
       CASE WHEN in_recovery THEN (epoch_us(ts) - epoch_us(last_replay_ts)) / 1e6 END AS replay_delay_s,
       CASE WHEN NOT in_recovery THEN link_state END AS link_state
FROM (SELECT DISTINCT ON (seq) * FROM db_checks)
WHERE reachable AND in_recovery IS NOT NULL
"""

BACKLOG_COUNTS_SQL = """
SELECT queue, count_if(status IS NOT NULL AND lower(status) NOT IN ('failed', 'done'))::BIGINT AS backlog
FROM work_items GROUP BY queue
"""

REQUIRED_CAPACITY_SQL = """
SELECT queue, ts, seq, pending, current_replicas, desired,
       CASE WHEN current_replicas IS NULL THEN NULL WHEN desired > current_replicas THEN 'up'
            WHEN desired < current_replicas THEN 'down' ELSE 'unchanged' END AS direction
FROM (SELECT *, least(greatest(ceil(pending / 50000.0), 1), 25)::INTEGER AS desired
      FROM scaling_ticks WHERE pending IS NOT NULL)
"""

_LOCKED = "lower(state) IN (" + ", ".join(f"'{x.lower()}'" for x in LOCK_STATES) + ")"

# numbers are replaced twice, as neighbours may share what stands between them
STATEMENT_LOAD_SQL = rf"""
WITH s AS (SELECT DISTINCT ON (server, snapshot_ts, id) * FROM db_processes WHERE lower(command) <> 'sleep' AND info IS NOT NULL),
a AS (SELECT *, regexp_replace(info, '''[^'']*''', '?', 'g') AS t FROM s),
b AS (SELECT *, regexp_replace(regexp_replace(t, '(^|[^0-9A-Za-z_])[0-9]+($|[^0-9A-Za-z_])', '\1?\2', 'g'),
                               '(^|[^0-9A-Za-z_])[0-9]+($|[^0-9A-Za-z_])', '\1?\2', 'g') AS u FROM a),
c AS (SELECT *, trim(regexp_replace(u, '[ \t\r\n]+', ' ', 'g')) AS v FROM b)
SELECT lower(regexp_replace(v, '\?( ?, ?\?)+', '?', 'g')) AS statement, count(*) AS sessions,
       count(*) FILTER (time_s >= 60 AND state IS NOT NULL AND NOT {_LOCKED}) AS slow,
       count(*) FILTER (state IS NOT NULL AND {_LOCKED}) AS locked, count(DISTINCT server) AS servers, max(time_s) AS max_time_s
FROM c GROUP BY 1
"""
