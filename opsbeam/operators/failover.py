"""Blocking sessions, failovers of server pairs and what can be restored after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir

SEGMENT_BYTES = 16_777_216


def _pair(server: Column) -> tuple[Column, Column]:
    """The cluster and the side, a or b, of a server of a pair; both NULL for others."""
    paired = server.rlike("-[ab]\\z")
    return (F.when(paired, F.substring(server, F.lit(1), F.length(server) - 2)), F.when(paired, F.right(server, F.lit(1))))


def head_blockers(lock_waits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions that others wait for and that wait for none, with how many they hold up.

    Chains are followed one wait per round, for all snapshots at once, until no
    round finds another transaction.
    """
    checkpoint_dir(lock_waits.sparkSession)
    at = ["server", "snapshot_ts"]
    waits = lock_waits.select(*at, F.col("requesting_trx_id").alias("waiter"), F.col("blocking_trx_id").alias("blocker")) \
        .filter("waiter <> blocker").distinct().checkpoint()
    heads = waits.select(*at, F.col("blocker").alias("waiter")).distinct().join(waits, [*at, "waiter"], "left_anti")
    found = new = (waits.join(heads.withColumnRenamed("waiter", "blocker"), [*at, "blocker"])
                   .select(*at, F.col("blocker").alias("trx_id"), "waiter").checkpoint())
    while not new.isEmpty():
        step = new.withColumnRenamed("waiter", "blocker").join(waits, [*at, "blocker"]).select(*at, "trx_id", "waiter")
        new = step.distinct().join(found, [*at, "trx_id", "waiter"], "left_anti").checkpoint()
        found = found.unionByName(new)
    threads = transactions.select(*at, "trx_id", "thread_id").dropDuplicates([*at, "trx_id"])
    return (found.groupBy(*at, "trx_id").agg(F.count("*").alias("blocked")).join(threads, [*at, "trx_id"], "left")
            .withColumn("kill_command", F.concat(F.lit("KILL "), F.col("thread_id").cast("string"), F.lit(";"))))


def failover_report(checks: DataFrame) -> DataFrame:
    """When each pair had one primary, none or two, and the replay delay of each promoted standby."""
    cluster, side = _pair(F.col("server"))
    probes = (checks.filter("reachable is not null").select("server", "ts", "seq", "reachable", "in_recovery",
                                                            "last_replay_ts").distinct()
              .withColumn("cluster", cluster).withColumn("side", side).filter("cluster is not null"))
    order = ["ts", "seq"]
    so_far = Window.partitionBy("cluster").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("cluster", "side").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    primary = F.col("reachable") & F.coalesce(~F.col("in_recovery"), F.lit(False))
    seen = probes.withColumn("primary", primary).select(
        "*", *(F.last(F.when(F.col("side") == x, F.col("primary")), ignorenulls=True).over(so_far).alias(x) for x in "ab"),
        F.last(F.when(F.col("reachable"), F.struct("ts", "in_recovery", "last_replay_ts")), ignorenulls=True)
        .over(before).alias("earlier")).filter("a is not null and b is not null")
    w = Window.partitionBy("cluster").orderBy(*order)
    starts = seen.withColumn("before", F.lag(F.struct("a", "b")).over(w)).filter(
        F.col("before").isNull() | (F.col("before") != F.struct("a", "b")))
    delay = (F.unix_micros("earlier.ts") - F.unix_micros("earlier.last_replay_ts")) / 1e6
    names = F.filter(F.array(*(F.when(F.col(x), F.concat("cluster", F.lit(f"-{x}"))) for x in "ab")), lambda n: n.isNotNull())
    return starts.select(
        "cluster", F.col("ts").alias("started_at"), "seq", F.lead("ts").over(w).alias("ended_at"),
        F.when(F.col("a") & F.col("b"), "split_brain").when(F.col("a") | F.col("b"), "ok").otherwise("no_primary")
        .alias("state"), names.alias("primaries"),
        F.when(F.col("primary") & F.col("earlier.in_recovery"), delay).alias("replay_delay_s"))


def merge_split_brain(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One copy of each payment of a pair, and the copies that a person must choose between.

    The later change wins. Copies that differ though changed at the same time are
    conflicts; a copy without a time of change is older than any other.
    """
    cluster, side = _pair(F.col("server"))
    values = ["account", "amount_cents", "status", "updated_at"]
    copies = (payments.withColumn("cluster", cluster).withColumn("side", side).filter("cluster is not null")
              .groupBy("cluster", "payment_id")
              .agg(*(F.max(F.when(F.col("side") == x, F.struct(*values))).alias(x) for x in "ab")))
    a, b = F.col("a"), F.col("b")
    newer = F.coalesce(a["updated_at"] > b["updated_at"], b["updated_at"].isNull())
    origin = (F.when(a.isNull() | b.isNull(), "single").when(a.eqNullSafe(b), "same")
              .when(a["updated_at"].eqNullSafe(b["updated_at"]), "conflict").otherwise("newer"))
    judged = copies.withColumn("origin", origin)
    kept = F.when(F.col("origin") == "newer", F.when(newer, a).otherwise(b)).otherwise(F.coalesce(a, b))
    merged = judged.filter("origin <> 'conflict'").withColumn("kept", kept).select(
        "cluster", "payment_id", "kept.*", "origin")
    sides = F.explode(F.array(*(F.struct(F.concat("cluster", F.lit(f"-{x}")).alias("server"),
                                         *(F.col(x)[v].alias(v) for v in values)) for x in "ab")))
    conflicts = judged.filter("origin = 'conflict'").select("cluster", "payment_id", sides.alias("copy")).select(
        "cluster", "payment_id", "copy.*")
    return merged, conflicts


def restorable_ranges(files: DataFrame) -> DataFrame:
    """Runs of log segments without a gap in the remote archive, and what local files could fill after each."""
    name = F.col("file_name")
    low = F.conv(F.substring(name, 17, 8), 16, 10).cast("long")
    segments = (files.filter(name.rlike("\\A[0-9A-F]{24}\\z") & (F.col("size_bytes") == SEGMENT_BYTES))
                .select("server", F.substring(name, 1, 8).alias("timeline"), "file_name", low.alias("low"),
                        (F.conv(F.substring(name, 9, 8), 16, 10).cast("long") * 256 + low).alias("position"),
                        (F.col("location") == "remote").alias("remote")).filter("low <= 255")
                .groupBy("server", "timeline", "position", "file_name").agg(F.max("remote").alias("remote")))
    key = ["server", "timeline"]
    order = Window.partitionBy(*key).orderBy("position")
    before = F.last(F.when(F.col("remote"), F.col("position")), ignorenulls=True)
    placed = segments.withColumn("last", before.over(order.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.when(F.col("remote") & (F.col("last").isNull() | (F.col("last") < F.col("position") - 1)), 1).otherwise(0)
    # local segments belong to the run before them
    runs = (placed.withColumn("run", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0))).filter("run > 0")
            .groupBy(*key, "run").agg(
                F.min(F.when(F.col("remote"), F.col("file_name"))).alias("first_file"),
                F.max(F.when(F.col("remote"), F.col("file_name"))).alias("last_file"),
                F.count_if("remote").alias("segments"), F.count_if(~F.col("remote")).alias("local"),
                F.min(F.when(F.col("remote"), F.col("position"))).alias("first"),
                F.max(F.when(F.col("remote"), F.col("position"))).alias("end")))
    following = F.lead("first").over(Window.partitionBy(*key).orderBy("run"))
    return runs.withColumn("next", following).select(
        *key, "first_file", "last_file", "segments", (F.col("next") - F.col("end") - 1).alias("missing_after"),
        F.when(F.col("next").isNotNull(), F.col("local")).alias("fillable_after"))


def scaling_rollouts(decisions: DataFrame, pods: DataFrame, timeout_s: int = 60) -> DataFrame:
    """Whether each scaling change was followed by exactly that many running pods within the timeout."""
    p = pods.distinct().filter("ready_at is not null and (ended_at is null or ended_at > ready_at)")
    changes = (p.select("queue", F.explode(F.array(
        F.struct(F.col("ready_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .select("queue", "c.*").filter("at is not null").groupBy("queue", "at").agg(F.sum("change").alias("change")))
    running = changes.select("queue", "at", F.sum("change").over(
        Window.partitionBy("queue").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    # each count and each decision in order of time: a decision sees the last count at or before it
    both = running.select("queue", "at", "running", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq")).unionByName(
        decisions.select("queue", F.col("ts").alias("at"), F.lit(None).cast("long").alias("running"), F.lit(1).alias("kind"), "seq"))
    seen = both.select("queue", "seq", "kind", F.last("running", ignorenulls=True).over(
        Window.partitionBy("queue").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    slot = F.floor(F.unix_seconds("at") / timeout_s)
    later = running.select("queue", "at", F.col("running").alias("to_replicas"), slot.alias("slot"))
    wanted = decisions.withColumn("slot", F.explode(F.array(*(
        F.floor(F.unix_seconds("ts") / timeout_s) + i for i in (0, 1)))))
    reached = (wanted.join(later, ["queue", "to_replicas", "slot"])
               .filter((F.col("at") > F.col("ts")) & (F.unix_micros("at") <= F.unix_micros("ts") + timeout_s * 1_000_000))
               .groupBy("seq").agg(F.min("at").alias("reached")))
    out = decisions.join(seen.filter("kind = 1").select("seq", "now"), "seq").join(reached, "seq", "left")
    at = F.when(F.col("now") == F.col("to_replicas"), F.col("ts")).otherwise(F.col("reached"))
    return out.select("queue", "ts", "seq", "from_replicas", "to_replicas", at.alias("rolled_out_at"),
                      F.when(at.isNull(), "failed").otherwise("rolled_out").alias("status"))
