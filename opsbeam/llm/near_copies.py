"""Groups near copies of documents by the words they share, found with HyperMinHash.

1. Each document becomes its set of shingles (runs of words), digested and compressed to
   registers: the least hash of the set under one of many hash functions, kept as its
   leading-zero count and a few mantissa bits. Every register has a function of its own,
   as one function dealt over all registers leaves those of short documents empty.
   Documents with equal sets are one class from here on.
2. Registers are joined into bands. Classes that agree in a band are tied to the first of
   them, never to each other, and the ties' connected components are the clusters. Enough
   bands are used that a pair at the threshold is missed once in 100,000.
3. The texts of a cluster meet in one task, which estimates the similarity from registers,
   corrected for equal registers of different hashes, and confirms it on the full sets.
   A cluster too large for a task is split into chunks that all hold the same few members.
   A link missed between chunks either joins two of the components found so far, or changes
   nothing. So all members but those of the largest are then compared with every chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.llm.components import components
from opsbeam.llm.text_arrays import Stretches, column_bytes, mixed, slices, words
from opsbeam.session import checkpoint_dir, ship_package

BAND = 7  # registers in a band
MISSED = 1e-5
MANTISSA = 10  # bits of a register beside its leading-zero count
#: Shingles compared in one task, and members that all chunks of a larger cluster hold.
CHUNK, SHARED = 2_000_000, 64

#: Ids from here on stand for rows without a doc_id.
NO_ID = 1 << 62

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def bands_for(percent: int) -> int:
    """Bands after which a pair just at the threshold has no band in common once in 1 / MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND))


def shingles(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's begin."""
    data, offsets = column_bytes(text)
    data = _LOWER[data]
    starts, ends, first = words(data, offsets)
    count = np.diff(first)
    many = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(text)), many)
    at = first[row] + np.arange(len(row)) - (np.cumsum(many) - many)[row]
    hashes = Stretches(Stretches(data).hashes(starts, ends)).hashes(at, np.minimum(at + size, first[row + 1]))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(text) + 1))


def registers(hashes: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """``count`` registers of each set that isn't empty, one row per set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors = np.random.default_rng(7).integers(1, 2**32, count, dtype=np.uint32) | np.uint32(1)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((count, len(starts)), np.uint16)
    for i, factor in enumerate(factors if len(starts) else []):
        least = np.minimum.reduceat(small * factor, starts)
        # a float holds just what is needed: its exponent is the place of the first one bit
        bits = (least.astype(np.float64) + 1).view(np.int64) >> (52 - MANTISSA)
        out[i] = bits - (1023 << MANTISSA)
    return out.T


def estimated(equal: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less those that are equal by chance."""
    chance = 1 / (3 << MANTISSA)
    return (equal - chance) / (1 - chance)


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2))


def _sketch(size: int, percent: int):
    bands = bands_for(percent)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                hashes, offsets = shingles(part["text"], size)
                count = np.diff(offsets)
                full = count > 0
                digests = np.zeros((2, len(part)), np.uint64)
                keys = np.zeros((0, bands), np.uint64)
                if full.any():
                    for i in range(2):
                        digests[i][full] = np.add.reduceat(mixed(hashes + np.uint64(i)), offsets[:-1][full])
                    keys = _band_keys(registers(hashes, offsets, bands * BAND), bands)
                ends = np.cumsum(full * bands)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(count.astype(np.int64)), pa.array(digests[0].view(np.int64)),
                     pa.array(digests[1].view(np.int64)),
                     pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), keys.ravel().view(np.int64))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(found), bands)).copy()
    for i in range(BAND):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, i::BAND].astype(np.uint64))
    return keys


def link_all(ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id that it reaches over links between the given sets.

    Sets are visited along links. Each is compared with those that no visited one has
    reached yet, so a group of near copies takes about one pass, not all pairs.
    """
    count, sizes = bands_for(percent) * BAND, np.diff(offsets)
    found = registers(hashes, offsets, count)
    share = percent / 100
    least = share - 5 * math.sqrt(share * (1 - share) / count)
    shingle = np.unique(hashes, return_inverse=True)[1]
    marked = np.zeros(len(shingle), bool)
    root, left = np.full(len(ids), -1, np.int64), np.arange(len(ids))
    while len(left):
        group, left = [left[0]], left[1:]
        for one in group:
            if not len(left):
                break
            small, large = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
            near = np.flatnonzero(100 * small >= percent * large)
            near = near[estimated((found[left[near]] == found[one]).mean(axis=1)) >= least]
            if not len(near):
                continue
            own = shingle[offsets[one]:offsets[one + 1]]
            marked[own] = True
            other = left[near]
            ends = np.cumsum(sizes[other])
            places = np.repeat(offsets[other] - ends + sizes[other], sizes[other]) + np.arange(ends[-1])
            common = np.add.reduceat(marked[shingle[places]].astype(np.int64), ends - sizes[other])
            marked[own] = False
            linked = 100 * common >= percent * (sizes[other] + sizes[one] - common)
            group += other[linked].tolist()
            left = np.delete(left, near[linked])
        root[group] = ids[group].min()
    return root


def _confirm(size: int, percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        hashes, offsets = shingles(table["text"], size)
        root = link_all(table["id"].to_numpy(), hashes, offsets, percent)
        return pa.table({"a": table["id"], "b": pa.array(root)})
    return confirm


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, chunk: int = CHUNK) -> DataFrame:
    """Documents linked by the words they share: ``id``, ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    A document's set holds its distinct runs of ``size`` words, A-Z in lower case, or all
    words as one run if there are fewer. Two documents are linked if the intersection of
    their sets is ``percent`` % of the union or more. ``component_id`` is the smallest
    ``doc_id`` reachable over links, ``kept`` marks the document that has it.

    One row per input row. Texts that are null or without words have no shingles and are
    linked with nothing. Rows that share a ``doc_id`` are one document with the links of
    all. Rows without one are told apart by their text; they come after all others, so
    ``component_id`` is null only if all of a component lack an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    keyed = docs.select(_id().alias("id"), "text")
    sets = keyed.mapInArrow(_sketch(size, percent), "id long, n_shingles long, set_a long, set_b long, "
                                                    "bands array<long>").checkpoint()
    full = sets.filter("n_shingles > 0")
    classes = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first")).checkpoint()
    own = full.select("id", "n_shingles", "bands", "set_a", "set_b").join(
        classes.select("set_a", "set_b", F.col("first").alias("id")), ["id", "set_a", "set_b"], "left_semi")
    banded = own.select("id", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    clusters = components(banded.join(firsts, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    sizes = own.groupBy("id").agg(F.sum("n_shingles").alias("n"))
    members = clusters.join(sizes.withColumnRenamed("id", "node"), "node")
    totals = members.groupBy("root").agg(F.count("*").alias("members"), F.ceil(F.sum("n") / chunk).alias("chunks"))
    members = members.join(totals, "root").select(
        F.col("node").alias("id"), "root", "chunks", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"),
        ((F.col("chunks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), "members") < SHARED)).alias("shared"))
    members = members.checkpoint()

    def confirmed(rows: DataFrame) -> DataFrame:
        texts = keyed.join(rows, "id")
        return texts.groupBy("root", "chunk", "block").applyInArrow(_confirm(size, percent), "a long, b long")

    everywhere = F.when(F.col("shared"), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    links = confirmed(members.select("id", "root", F.explode(everywhere).alias("chunk"), F.lit(0).alias("block"))).checkpoint()
    split = members.filter("chunks > 1")
    if not split.isEmpty():
        met = components(links.join(split.select(F.col("id").alias("a")), "a", "left_semi"))
        parts = (split.join(sizes, "id").join(met.select(F.col("node").alias("id"), F.col("root").alias("part")), "id", "left")
                 .withColumn("part", F.coalesce("part", "id")))
        largest = (parts.groupBy("root", "part").agg(F.sum("n").alias("n"))
                   .groupBy("root").agg(F.max(F.struct("n", "part")).alias("most")).select("root", "most.part"))
        # blocks of those outside the largest component, against every chunk of their cluster
        apart = parts.join(largest, ["root", "part"], "left_anti").checkpoint()
        counted = apart.groupBy("root").agg(F.ceil(F.sum("n") / chunk).alias("blocks"))
        everything = split.join(counted, "root").select(
            "id", "root", "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        asked = apart.join(counted, "root").select(
            "id", "root", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"),
            F.pmod(F.xxhash64("id", F.lit(2)), "blocks").alias("block"))
        links = links.unionByName(confirmed(everything.unionByName(asked).distinct()))
    # an id with several texts ties their classes together
    key = ["set_a", "set_b", "n_shingles"]
    several = full.groupBy("id").agg(F.min(F.struct(*key)).alias("one"), F.max(F.struct(*key)).alias("other"))
    tied = full.join(several.filter("one <> other"), "id", "left_semi").join(classes, key)
    found = components(links.select("a", "b").unionByName(tied.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    rooted = classes.join(found.withColumnRenamed("node", "first"), "first", "left")
    roots = full.join(rooted.select(*key, F.coalesce("root", "first").alias("root")), key).select("id", "root").distinct()
    out = sets.select("id", "n_shingles").join(roots, "id", "left")
    root = F.coalesce("root", "id")
    return out.select("id", F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id"), "n_shingles",
                      F.when(root < NO_ID, root).alias("component_id"), (F.col("id") == root).alias("kept"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies: that with the smallest ``doc_id``, unchanged.

    Of rows that repeat a ``doc_id`` one stays.
    """
    kept = group_near_copies(docs, size, percent).filter("kept").select("id").distinct()
    rows = docs.select(_id().alias("id"), F.struct("*").alias("row"))
    return rows.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")
