"""Log template mining: lines that differ in a few places share a template.

Lines are masked, split into tokens and placed in a bucket by (token count,
first token). Within a bucket, lines are taken in (ts, seq) order; each joins
the template that fits most of its places, if enough fit, and places that
differ become wildcards; else it starts a template of its own. Buckets never
interact.

Templates only ever get wider. So a line that comes again still fits the
template it joined in every place and changes nothing, and only the first
appearance of each distinct line has to be taken in order. All other lines look
up where theirs belongs at their time, as joins that spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.functions.text import WILDCARD, classify_severity, mask_variables, tokenize
from opsbeam.operators.chunked import row_numbers, with_chunk
from opsbeam.operators.scan import ordered_scan
from opsbeam.session import checkpoint_dir

TEMPLATE_SCHEMA = ("seq long, entity string, ts_us long, template_id long, template string, "
                   "occurrence_count long, is_new_template boolean, severity string")
ANY = 0  # the code of a wildcard
LINE = ("line_0", "line_1")  # two hashes of a line's tokens
NONE = np.iinfo(np.int64).max  # no template yet


def coded(tokens: Column) -> list[Column]:
    """What a ``Bucket`` takes of a line: a number for each token, a 64-bit hash but for wildcards, and the text."""
    code = F.transform(tokens, lambda t: F.when(t == WILDCARD, F.lit(ANY).cast("long")).otherwise(F.xxhash64(t)))
    return [code.alias("codes"), F.concat_ws(" ", tokens).alias("line")]


def _coded_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows with ``tokens`` as ``Bucket`` takes them, for callers that have no columns to code them with."""
    def code(token: str) -> int:
        return ANY if token == WILDCARD else int.from_bytes(blake2b(token.encode(), digest_size=8).digest(), "big", signed=True)
    return rows.assign(codes=[np.array([code(t) for t in line], np.int64) for line in rows["tokens"]],
                       line=[" ".join(line) for line in rows["tokens"]])


def _fit(lines: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Which lines a template fits in every place."""
    fixed = np.flatnonzero(template != ANY)
    return (lines[:, fixed] == template[fixed]).all(1)


@dataclass
class Change:
    """A template that is new or wider from a line on."""

    at: int
    home: int
    template: np.ndarray
    text: str


class Bucket:
    """The templates of a bucket, oldest first.

    After each line, its template is the oldest that fits it in every place. Lines that
    one fits already change nothing and are placed all at once; only others take a turn.
    """

    def __init__(self, width: int, threshold: float):
        self.threshold = threshold
        self.templates = np.empty((0, width), np.int64)
        self.ids: list[int] = []
        self.texts: list[str] = []

    def place(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[Change]]:
        """The coded lines, the number of each one's template as of that line, and how templates changed."""
        lines = np.concatenate(rows["codes"].tolist()).astype(np.int64).reshape(len(rows), self.templates.shape[1])
        homes, changes = np.full(len(lines), NONE), []
        for home, template in enumerate(self.templates):
            free = np.flatnonzero(homes == NONE)
            homes[free[_fit(lines[free], template)]] = home
        at = 0
        while (homes[at:] == NONE).any():
            at += int((homes[at:] == NONE).argmax())
            home = self._take(lines[at], rows["line"].iat[at], int(rows["seq"].iat[at]))
            later = at + np.flatnonzero(homes[at:] > home)
            homes[later[_fit(lines[later], self.templates[home])]] = home
            changes.append(Change(at, home, self.templates[home].copy(), self.texts[home]))
            at += 1
        return lines, homes, changes

    def _take(self, line: np.ndarray, text: str, ident: int) -> int:
        """Widen the template that fits most places of a line, or start one."""
        if self.ids:
            fits = ((self.templates == line) | (self.templates == ANY)).sum(1)
            home = int(fits.argmax())
            if fits[home] > 0 and fits[home] / len(line) >= self.threshold:
                kept = self.templates[home]
                kept[kept != line] = ANY
                self.texts[home] = " ".join(WILDCARD if k == ANY else t for k, t in zip(kept, self.texts[home].split(" ")))
                return home
        self.templates = np.vstack([self.templates, line])
        self.ids.append(ident)
        self.texts.append(text)
        return len(self.ids) - 1


def _mine_bucket(threshold: float):
    """Takes every line in order, as streams do. State: the bucket and how many lines each template has."""
    def step(key, state, rows: pd.DataFrame):
        rows = rows if "codes" in rows else _coded_words(rows)
        bucket, counts = state or (Bucket(int(key[0]), threshold), np.empty(0, np.int64))
        texts = list(bucket.texts)
        _, homes, changes = bucket.place(rows)
        shown, start = np.empty(len(rows), object), 0
        for at, change in [*((c.at, c) for c in changes), (len(rows), None)]:
            shown[start:at] = [texts[h] for h in homes[start:at]]
            start = at
            if change:
                texts[change.home:change.home + 1] = [change.text]
        counts = np.append(counts, np.zeros(len(bucket.ids) - len(counts), np.int64))
        numbers = counts[homes] + pd.Series(homes).groupby(homes).cumcount().to_numpy() + 1
        ids, seq = np.array(bucket.ids, np.int64)[homes], rows["seq"].to_numpy(dtype=np.int64)
        return (bucket, counts + np.bincount(homes, minlength=len(counts))), pd.DataFrame({
            "seq": seq, "entity": rows["entity"].to_numpy(), "ts_us": rows["ts_us"].to_numpy(),
            "template_id": ids, "template": shown, "occurrence_count": numbers, "is_new_template": ids == seq,
            "severity": rows["severity"].to_numpy()})
    return step


def _settle_lines(threshold: float):
    """Takes distinct lines in order. Says from when on a line has which template, and a template which text.

    An old line moves when an older template gets wide enough for it, so the codes of all lines are kept.
    """
    columns = [*LINE, "template_id", "ts_us", "seq", "text"]

    def step(key, state, rows: pd.DataFrame):
        bucket, blocks = state or (Bucket(int(key[0]), threshold), [])
        lines, homes, changes = bucket.place(rows)
        names, ids = rows[list(LINE)].to_numpy(dtype=np.int64), np.array(bucket.ids, np.int64)
        times = rows[["ts_us", "seq"]].to_numpy(dtype=np.int64)
        out = [pd.DataFrame({"line_0": names[:, 0], "line_1": names[:, 1], "template_id": ids[homes], "ts_us": times[:, 0],
                             "seq": times[:, 1], "text": None})]
        blocks.append((lines, names, homes))
        found = []
        for c in changes:
            when = (int(ids[c.home]), *times[c.at].tolist())
            found.append((0, 0, *when, c.text))
            younger = bucket.templates[c.home + 1:]
            meet = c.home + 1 + np.flatnonzero(((younger == c.template) | (younger == ANY) | (c.template == ANY)).all(1))
            for old, named, home in blocks if len(meet) else ():
                mine = np.flatnonzero(np.isin(home[:c.at] if home is homes else home, meet))
                moved = mine[_fit(old[mine], c.template)]
                home[moved] = c.home
                found += [(*name, *when, None) for name in named[moved].tolist()]
        if found:
            out.append(pd.DataFrame(found, columns=columns))
        return (bucket, blocks), pd.concat(out, ignore_index=True)
    return step


def template_step(threshold: float = 0.5):
    """The step of ``mine_templates`` for scans of their own; its rows name their bucket too."""
    mine = _mine_bucket(threshold)

    def step(key, state, rows: pd.DataFrame):
        state, found = mine(key, state, rows)
        return state, found.assign(n_tokens=key[0], first_token=key[1])
    return step


def bucket_input(valid_lines: DataFrame) -> DataFrame:
    """Lines as tokens, with the bucket in which they are compared."""
    prepared = valid_lines.select(
        "seq", "entity", F.unix_micros(F.col("ts")).alias("ts_us"),
        tokenize(mask_variables(F.col("message"))).alias("tokens"),
        classify_severity(F.col("message")).alias("severity"))
    return prepared.select("*", F.size("tokens").alias("n_tokens"),
                           F.coalesce(F.get(F.col("tokens"), 0), F.lit("")).alias("first_token"))


def scan_input(valid_lines: DataFrame) -> DataFrame:
    """``bucket_input`` as ``template_step`` takes it."""
    return bucket_input(valid_lines).select("*", *coded(F.col("tokens"))).drop("tokens")


def mine_templates(valid_lines: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each line's template, as of that line, mined fleet-wide in (ts, seq) order."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    checkpoint_dir(valid_lines.sparkSession)
    lines = bucket_input(valid_lines).withColumns({k: F.xxhash64(F.lit(n), "tokens") for n, k in enumerate(LINE)})
    bucket, at = ["n_tokens", "first_token"], F.struct("ts_us", "seq")
    distinct = lines.groupBy(*bucket, *LINE).agg(F.min(at).alias("at"), F.min_by("tokens", at).alias("tokens"))
    settled = ordered_scan(distinct.select(*bucket, *LINE, "at.*", *coded(F.col("tokens"))), bucket, ["ts_us", "seq"],
                           "line_0 long, line_1 long, template_id long, ts_us long, seq long, text string",
                           _settle_lines(threshold)).checkpoint()

    def history(rows: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
        """What each key had from when on; few changes, as a template can only get wider."""
        return rows.groupBy(*key).agg(F.collect_list(F.struct("ts_us", "seq", F.col(value).alias("value"))).alias(name))

    def current(name: str) -> Column:
        so_far = F.filter(name, lambda x: F.struct(x["ts_us"], x["seq"]) <= at)
        return F.array_max(so_far)["value"]

    homes = history(settled.filter("text is null"), list(LINE), "template_id", "homes")
    texts = history(settled.filter("text is not null"), ["template_id"], "text", "texts")
    placed = (lines.select("seq", "entity", "ts_us", "severity", *LINE).join(homes, list(LINE))
              .withColumn("template_id", current("homes")).drop("homes", *LINE)
              .checkpoint())  # read twice to number the lines
    counted = row_numbers(with_chunk(placed, F.col("ts_us")), ["template_id"], ["ts_us", "seq"], "occurrence_count")
    return counted.join(texts, "template_id").select(
        "seq", "entity", F.timestamp_micros("ts_us").alias("ts"), "template_id", current("texts").alias("template"),
        "occurrence_count", (F.col("seq") == F.col("template_id")).alias("is_new_template"), "severity")


def template_catalog(mined: DataFrame) -> DataFrame:
    """Final text and size of every template."""
    return mined.groupBy("template_id").agg(
        F.max_by("template", "occurrence_count").alias("template"),
        F.count(F.lit(1)).alias("occurrences"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))


def log_signals(mined: DataFrame, rare_max: int = 3, text_len: int = 160, carry: list[str] = (),
                keep_rows=None) -> DataFrame:
    """Signals for error and critical lines whose template is new or still rare fleet-wide.

    ``carry`` names further columns to pass through; ``keep_rows`` wraps the
    filter condition (a stream uses it to let its heartbeats through).
    """
    cond = (F.col("severity").isin("error", "critical")
            & (F.col("is_new_template") | (F.col("occurrence_count") <= rare_max)))
    notable = mined.filter(keep_rows(cond) if keep_rows is not None else cond)
    prefix = F.when(F.col("is_new_template"), F.lit("new log pattern: ")).otherwise(F.lit("rare log pattern: "))
    return notable.select(
        F.lit("log").alias("kind"), "seq", "entity",
        F.concat(prefix, F.substring(F.col("template"), 1, text_len)).alias("description"),
        "severity",
        F.when(F.col("severity") == "critical", F.lit(4.0)).otherwise(F.lit(3.0)).alias("score"),
        "ts",
        F.concat(F.lit("template-"), F.col("template_id").cast("string")).alias("source_id"), *carry)


def template_drift(mined: DataFrame, min_change: float = 0.05) -> DataFrame:
    """Templates whose share of all lines moves by at least ``min_change`` from one hour to the next.

    The share of a template in an hour is its lines over all mined lines of
    that hour, fleet-wide. Each hour is compared with the calendar hour
    before it when both hold lines; a template missing from one of the two
    has share 0 there, so new patterns show as ``appeared`` and patterns that
    stop as ``vanished``. Counts per (template, hour) are combined map-side
    before the shuffle, so a template holding most lines is no hot group.
    The template text is the template's final text over the whole input.
    """
    if not 0 < min_change <= 1:
        raise ValueError("min_change must be in (0, 1]")
    one_hour = F.expr("INTERVAL 1 HOUR")
    counts = mined.groupBy("template_id", F.date_trunc("hour", F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max_by("template", "occurrence_count").alias("text"),
        F.max("occurrence_count").alias("occurrences"))
    # Five branches read the counts; checkpointing them (templates x hours,
    # far fewer rows than lines) keeps the mining scan to one run.
    checkpoint_dir(mined.sparkSession)
    counts = counts.checkpoint()
    totals = counts.groupBy("hour_start").agg(F.sum("lines").alias("hour_lines"))
    # Hours that hold lines and follow an hour that holds lines.
    comparable = totals.join(totals.select((F.col("hour_start") + one_hour).alias("hour_start")), "hour_start",
                             "left_semi")
    shares = counts.join(totals, "hour_start").select(
        "template_id", "hour_start", "lines", (F.col("lines") / F.col("hour_lines")).alias("share"))
    # Every share stands for its own hour and, as the previous share, for the next one.
    both = shares.select("template_id", "hour_start", "lines", "share", F.lit(0.0).alias("prev_share")).unionByName(
        shares.select("template_id", (F.col("hour_start") + one_hour).alias("hour_start"),
                      F.lit(0).cast("long").alias("lines"), F.lit(0.0).alias("share"),
                      F.col("share").alias("prev_share")))
    paired = both.groupBy("template_id", "hour_start").agg(
        F.sum("lines").alias("lines"), F.sum("share").alias("share"), F.sum("prev_share").alias("prev_share"))
    change = F.col("share") - F.col("prev_share")
    drift = (paired.join(comparable, "hour_start")
             .withColumn("change", change)
             .filter(F.abs(F.col("change")) >= min_change))
    texts = counts.groupBy("template_id").agg(F.max_by("text", "occurrences").alias("template"))
    direction = (F.when(F.col("prev_share") == 0, F.lit("appeared"))
                 .when(F.col("share") == 0, F.lit("vanished"))
                 .when(F.col("change") > 0, F.lit("rose"))
                 .otherwise(F.lit("fell")))
    return drift.join(texts, "template_id").select(
        "template_id", "template", "hour_start", "lines", "hour_lines", "share", "prev_share", "change",
        direction.alias("direction"))
