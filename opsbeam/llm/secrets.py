"""Finds credentials in texts and tells live ones from examples by who else has them.

A credential in a manual, a sample file or a template is copied by many owners. One that
a single owner holds, however often, is likely to be live. So candidate values are
counted over the whole corpus by distinct owners and repositories. A few others may have
quoted a live one, so only what many have stays readable.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir, ship_package

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Long runs that look random, wherever they stand: only reported if one owner alone has them.
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")

#: Distinct owners and repositories from which on a credential is an example, which needs no mask.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 5, 10

KINDS = ("assign", "access", "hex", "owned")
SPAN = "struct<kind:int,start:int,end:int,value:string>"


def find_spans(text: str) -> list[dict]:
    """Candidates of a text: kind (a place in KINDS), start, end (exclusive) and the credential itself."""
    found = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    base = [(start, end) for _, start, end, _ in found]
    for m in _RANDOM.finditer(text):
        digits = sum(c.isdigit() for c in m[0])
        if digits >= 4 and len(set(m[0])) >= 10 and digits < len(m[0]) - 4 and not any(
                start < m.end() and m.start() < end for start, end in base):
            found.append((3, m.start(), m.end(), m[0]))
    return [dict(zip(("kind", "start", "end", "value"), x)) for x in sorted(found, key=lambda x: (x[1], x[0]))]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                               ("value", pa.string())]))
    for batch in batches:
        spans = pa.array([find_spans(t.as_py() or "") for t in batch["text"]], kind)
        yield pa.RecordBatch.from_arrays([batch[c] for c in ("doc_id", "row_key", "owner", "repository")] + [spans],
                                         ["doc_id", "row_key", "owner", "repository", "spans"])


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The candidates of each text, each marked ``live`` if one owner alone has its value.

    Returns one row per input row: ``doc_id``, ``row_key`` (a hash of the text) and
    ``spans``, an array of kind, start, end, live, owners and repositories in order of
    start. Spans of the kind ``owned`` are there only if live. A null text has no spans;
    rows without an owner count as one owner together, as do rows without a repository.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row_key"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), "text")
    found = keyed.mapInArrow(_scan, "doc_id long, row_key long, owner string, repository string, "
                                    f"spans array<{SPAN}>").checkpoint()
    each = found.select("doc_id", "row_key", "owner", "repository", F.explode("spans").alias("span"))
    # first within an owner, then over owners, so that a value that all have is counted where it lies
    holders = (each.groupBy("span.value", "owner", "repository").agg(F.lit(1).alias("one"))
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.select("doc_id", "row_key", "span.*").distinct().join(holders, "value")
              .withColumn("live", F.col("owners") == 1)
              .filter((F.col("kind") != KINDS.index("owned")) | F.col("live"))
              .groupBy("doc_id", "row_key")
              .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live", "owners", "repositories")))
                   .alias("judged")))
    judged = judged.select(F.col("doc_id").alias("on_doc"), F.col("row_key").alias("on_key"), "judged")
    same = F.col("doc_id").eqNullSafe(F.col("on_doc")) & (F.col("row_key") == F.col("on_key"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.join(judged, same, "left").select("doc_id", "row_key", F.coalesce("judged", none).alias("spans"))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per input row: how many candidates of each kind, where they are, how many are live.

    ``n_assign``, ``n_access`` and ``n_hex`` count the plain patterns, ``base_sha256`` digests
    their spans, and ``spans`` lists these and the ``owned`` ones.
    """
    def of(*kinds: int):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return scan(docs, owner, repository).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(_written(of(0, 1, 2)), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def redact(docs: DataFrame, owner: str = "source", repository: str = "doc_id", mask: str = "[removed]") -> DataFrame:
    """The same rows and columns, with each credential in ``text`` replaced by ``mask``.

    Examples, which EXAMPLE_OWNERS and EXAMPLE_REPOSITORIES or more have, stay as they are.
    ``n_chars``, if there, follows.
    """
    def secret(span: Column) -> Column:
        return (span["owners"] < EXAMPLE_OWNERS) | (span["repositories"] < EXAMPLE_REPOSITORIES)

    found = (scan(docs, owner, repository)
             .select("doc_id", "row_key", F.filter("spans", secret).alias("spans"))
             .filter(F.size("spans") > 0).groupBy("doc_id", "row_key").agg(F.first("spans").alias("live_spans"))
             .select(F.col("doc_id").alias("live_doc"), F.col("row_key").alias("live_key"), "live_spans"))

    # the text between spans, which may overlap: each adds what lies between the last end and its start
    def step(done: Column, span: Column) -> Column:
        ahead = span["start"] >= done["at"]
        text = F.when(ahead, F.concat(done["text"], F.substring("row.text", done["at"] + 1, span["start"] - done["at"]),
                                      F.lit(mask))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    masked = F.aggregate("live_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                         lambda done: F.concat(done["text"], F.substring("row.text", done["at"] + 1, F.length("row.text"))))
    same = F.col("row.doc_id").eqNullSafe(F.col("live_doc")) & (F.xxhash64("row.text") == F.col("live_key"))
    none = F.col("live_spans").isNull()
    out = docs.select(F.struct("*").alias("row")).join(found, same, "left").withColumn(
        "row", F.col("row").withField("text", F.when(none, F.col("row.text")).otherwise(masked)))
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("row", F.col("row").withField("n_chars", F.when(none, F.col("row.n_chars")).otherwise(length)))
    return out.select("row.*")
