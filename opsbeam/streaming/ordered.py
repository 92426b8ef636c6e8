"""Ordered release of streamed rows into a per-key step function.

Rows wait in a table, cut by hour, until the input is known to be complete up
to their time. Then they are read back and each key's rows reach the step
function in order, so it sees exactly the order it would see in batch and its
results are final when emitted (never retracted). A micro-batch without a
heartbeat only stores its own rows, however many are waiting, and a release is
an ordered scan whose tasks hold one Arrow batch and the state of one key.

Only heartbeats say that the input is complete: rows without an id, whose time
is the bound below which every row has been delivered. Files and batches may
come in any order. Send heartbeats as often as results are wanted; each
release also writes the states of all keys. A finite input ends with one
far-future heartbeat to release everything still waiting.

A row from before the last such bound can only be a repeated delivery, since
the input was complete there, and is not counted again.

Spark runs a micro-batch again if it was stopped midway. Everything is written
under the number of its batch, as folders that appear only when they are whole,
so a repeated batch goes on from what is there and nothing is emitted twice.

With ``progress``, every output row carries ``emitted_us``, the bound up to
which the release went, and each release adds a row holding only
``emitted_us``. Every row of a release lies below its ``emitted_us``, and every
row below it has been released, so a downstream stream can take these rows as
heartbeats and release its own in exact order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsbeam.operators.scan import ordered_scan
from opsbeam.sources.store import path_exists, write_once

HEARTBEAT = "_heartbeat"
EMITTED = "emitted_us"
CLOCK = "complete_until"
SOURCE = "_source"  # tells the inputs apart whose heartbeats must all have passed a row
STATE = "_state"
HOUR_US = 3_600_000_000
NEVER = -(1 << 62)  # before any time


def mark_heartbeats(stream: DataFrame, event_col: str, id_col: str) -> DataFrame:
    """Flag rows without ``id_col`` as heartbeats and give them, alone, their time as ``CLOCK``."""
    beat = F.col(id_col).isNull()
    return stream.withColumn(HEARTBEAT, beat).withColumn(CLOCK, F.when(beat, F.col(event_col)))


def keep(cond: Column) -> Column:
    """A filter that also lets heartbeats through."""
    return F.col(HEARTBEAT) | F.coalesce(cond, F.lit(False))


# step(key, state, released_rows, complete_us) -> (state, output frame or None). A release calls it for
# each Arrow batch of the key's rows, complete up to its last row, and then without rows for the bound.
StreamStep = Callable[[tuple, Any, pd.DataFrame, int], tuple[Any, Any]]


@dataclass
class Release:
    """Rows of a stream, and how they reach the step function."""

    rows: DataFrame
    keys: list[str]
    order: list[str]
    schema: T.StructType
    step: StreamStep
    dedupe: str | None
    progress: bool
    sources: int
    context: DataFrame | None


@dataclass
class Released:
    """A result of a release, to be written by ``run_streams``. One release may have several."""

    release: Release
    build: Callable[[DataFrame], DataFrame]

    def then(self, more: Callable[[DataFrame], DataFrame]) -> Released:
        """What ``more`` makes of the rows of each release."""
        return replace(self, build=lambda rows: more(self.build(rows)))

    @property
    def schema(self) -> T.StructType:
        r = self.release
        fields = [*r.schema.fields, *[T.StructField(EMITTED, T.LongType())] * r.progress]
        return self.build(r.rows.sparkSession.createDataFrame([], T.StructType(fields))).schema


def ordered_release(stream: DataFrame, keys: list[str], order: list[str], schema: T.StructType | str, step: StreamStep,
                    dedupe: str | None = None, progress: bool = False, sources: int = 1,
                    context: DataFrame | None = None) -> Released:
    """Apply ``step`` to each key's rows in ``order`` as heartbeats release them.

    ``order`` starts with the event time in microseconds. With ``dedupe``, an id
    column, repeated deliveries are dropped. With several ``sources``, told apart
    by the column ``SOURCE``, a row waits for the heartbeats of all.

    ``context`` has some of the stream's columns, the keys among them. At each
    release a key's step takes its context rows before all others, so that what
    belongs to the key need not be repeated on every row.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return Released(Release(stream, keys, order, schema, step, dedupe, progress, sources, context), lambda rows: rows)


def _resumed(r: Release, end: int):
    """``r.step`` for an ordered scan in which a key's first row may hold its state; ends with the new state."""
    keys, time, advance = r.keys, r.order[0], r.step
    columns = [*r.schema.names, *(f"key_{k}" for k in keys), STATE]

    def framed(out) -> pd.DataFrame | None:
        # as objects, since whole numbers beside the empty places of state rows would become floats
        if out is None or not len(out):
            return None
        return out.astype(object).assign(**{c: None for c in columns if c not in out.columns})[columns]

    def step(key, state, rows: pd.DataFrame):
        inner = state[0] if state is not None else None
        stored = rows[STATE].iloc[0]
        rows = rows.drop(columns=STATE)
        if stored is not None:
            inner, rows = pickle.loads(stored), rows.iloc[1:].reset_index(drop=True)
        out = None
        if len(rows):
            inner, out = advance(key, inner, rows, int(rows[time].iloc[-1]))
        return (inner, rows.iloc[:0]), framed(out)

    def finish(key, state):
        inner, out = advance(key, *state, end)
        last = dict(zip(columns[-len(key) - 1:], (*key, pickle.dumps(inner))))
        parts = [framed(out), framed(pd.DataFrame([last], dtype=object))]
        return pd.concat([p for p in parts if p is not None], ignore_index=True)

    kinds = [T.StructField(f"key_{k}", r.rows.schema[k].dataType) for k in keys]
    return step, finish, T.StructType([*r.schema.fields, *kinds, T.StructField(STATE, T.BinaryType())])


def _leading_rows(df: DataFrame, r: Release, schema: T.StructType, time: int) -> DataFrame:
    """``df`` as rows that come first. Numbers are not NULL there, which would turn them into floats."""
    def filler(f: T.StructField) -> Column:
        if f.name in df.columns:
            return F.col(f.name)
        value = time if f.name == r.order[0] else 0 if isinstance(f.dataType, (T.IntegralType, T.BooleanType)) else None
        return F.lit(value).cast(f.dataType)
    return df.select(*[filler(f).alias(f.name) for f in [*schema.fields, T.StructField(STATE, T.BinaryType())]])


def _state_rows(released: DataFrame, r: Release, schema: T.StructType) -> DataFrame:
    """The stored state of each key as its first row."""
    states = released.filter(F.col(STATE).isNotNull()).select(*[F.col(f"key_{k}").alias(k) for k in r.keys], STATE)
    return _leading_rows(states, r, schema, NEVER)


class ReleaseJob:
    """The tables of one release under ``root``, and those of its results by their paths."""

    def __init__(self, release: Release, root: str, results: dict[str, Released]):
        self.release, self.root, self.results = release, root, results
        self.spark = release.rows.sparkSession

    def _latest(self, name: str, number: int) -> DataFrame | None:
        """The last version of a table from before this batch."""
        path = f"{self.root}/{name}"
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [x.getPath().getName() for x in fs.listStatus(jpath)] if fs.exists(jpath) else []
        numbers = [int(n[2:]) for n in found if n.startswith("v-") and int(n[2:]) < number]
        return self.spark.read.parquet(f"{path}/v-{max(numbers):08d}") if numbers else None

    def process(self, batch: DataFrame, number: int) -> None:
        """Store one micro-batch, and release what it completes."""
        version = f"v-{number:08d}"
        if path_exists(self.spark, f"{self.root}/clocks/{version}"):
            return
        stored = self._latest("clocks", number)
        clocks = {c.source: c.until for c in stored.collect()} if stored else {}
        start = self._complete(clocks)
        source = F.col(SOURCE) if SOURCE in batch.columns else F.lit("")
        beats = (batch.filter(F.col(HEARTBEAT) & F.col(CLOCK).isNotNull()).groupBy(source.alias("source"))
                 .agg(F.max(F.unix_micros(CLOCK)).alias("until")).collect())
        clocks |= {b.source: max(b.until, clocks.get(b.source, NEVER)) for b in beats}
        end = self._complete(clocks)
        time = F.col(self.release.order[0])
        rows = batch.filter(~F.col(HEARTBEAT) & (time >= start)).drop(HEARTBEAT, CLOCK, SOURCE)
        write_once(rows.withColumn("hour", F.floor(time / HOUR_US)), f"{self.root}/waiting/batch={number}", by="hour")
        if end > start:
            self._release(start, end, number, rows.schema)
        elif not number:  # so that there is something to read from the first batch on
            for path, result in self.results.items():
                write_once(self.spark.createDataFrame([], result.schema), f"{path}/{version}")
        if beats or not number:
            write_once(self.spark.createDataFrame(list(clocks.items()), "source string, until long").coalesce(1),
                       f"{self.root}/clocks/{version}")

    def _complete(self, clocks: dict[str, int]) -> int:
        return min(clocks.values()) if len(clocks) == self.release.sources else NEVER

    def _release(self, start: int, end: int, number: int, schema: T.StructType) -> None:
        r, time, version = self.release, F.col(self.release.order[0]), f"v-{number:08d}"
        kinds = [*schema.fields, T.StructField("hour", T.LongType()), T.StructField("batch", T.LongType())]
        rows = (self.spark.read.schema(T.StructType(kinds)).parquet(f"{self.root}/waiting")
                .filter((F.col("hour") >= start // HOUR_US) & (F.col("hour") <= end // HOUR_US) & (F.col("batch") <= number))
                .filter((time >= start) & (time < end)).drop("hour", "batch"))
        if r.dedupe:
            rows = rows.dropDuplicates([r.dedupe])
        step, finish, scanned = _resumed(r, end)
        before = self._latest("released", number)
        rows = rows.withColumn(STATE, F.lit(None).cast("binary"))
        if before is not None:
            rows = rows.unionByName(_state_rows(before, r, schema))
        if r.context is not None:
            rows = rows.unionByName(_leading_rows(r.context, r, schema, NEVER + 1))
        path = f"{self.root}/released/{version}"
        write_once(ordered_scan(rows, r.keys, r.order, scanned, step, finish), path)
        out = self.spark.read.schema(scanned).parquet(path).filter(F.col(STATE).isNull()).select(*r.schema.names)
        if r.progress:
            done = self.spark.range(1).select(F.lit(end).cast("long").alias(EMITTED))
            out = out.withColumn(EMITTED, F.lit(end).cast("long")).unionByName(done, allowMissingColumns=True)
        for path, result in self.results.items():
            write_once(result.build(out), f"{path}/{version}")


def read_progressive(spark, path: str, schema: T.StructType | str, source: str = "") -> DataFrame:
    """A stream of another stream's ``progress`` output, whose rows without ``seq`` are its heartbeats."""
    stream = spark.readStream.schema(schema).parquet(path)
    return (stream.withColumn(HEARTBEAT, F.col("seq").isNull()).withColumn(SOURCE, F.lit(source))
            .withColumn(CLOCK, F.when(F.col(HEARTBEAT), F.timestamp_micros(EMITTED))))


def batch_step(step) -> StreamStep:
    """Adapt a batch scan step (key, state, rows) to the streaming signature."""
    def adapted(key, state, rows, complete_us):
        if len(rows) == 0:
            return state, None
        return step(key, state, rows)
    return adapted
