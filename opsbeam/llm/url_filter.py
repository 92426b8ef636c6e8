"""Allows or blocks pages by their URL: listed rules first, then the record of similar paths.

The paths of a host form a tree. Below each branch, segments that hold digits or are rare
there become a wildcard, so ``/en/17.html`` and ``/en/18.html`` are one template. Pages that
a rule decides are labelled examples; others are labelled by tell-tale words in their URL or
by a text that keeps repeating itself. Templates of one branch are judged together if their
shares of blocked examples differ by no more than chance. A page without a rule is blocked
if the smoothed share of its template is high, and allowed where there is no example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir

#: A path segment with a smaller share of the pages of its branch is a wildcard.
FIXED_SHARE = 0.02
#: Segments below this depth are wildcards.
DEPTH = 6
#: Words of a URL, between other characters than letters, that mark a page as unwanted.
TELL_TALE = ("ads", "adult", "bet", "bets", "casino", "pills", "porn", "spam", "xxx")
#: A text of at least so many words of which so small a share is distinct keeps repeating itself.
LEAST_WORDS, DISTINCT_SHARE = 50, 0.3
#: The share of blocked pages where nothing is known, and how many pages' worth of it each template gets.
NEUTRAL, PRIOR = 0.49, 5.0
#: Standard errors by which the shares of two templates must differ to be judged apart.
DIFFERENT = 1.96

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the query; both are empty without one."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, with its verdict; null if none does."""
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def page_label() -> Column:
    """Whether a page of ``url`` and ``html`` is unwanted by its own words; null if it has none."""
    words = "(?i)(^|[^a-z])(" + "|".join(TELL_TALE) + ")([^a-z]|$)"
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    found = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    repeats = (F.size(found) >= LEAST_WORDS) & (F.size(F.array_distinct(found)) < DISTINCT_SHARE * F.size(found))
    return F.when(F.coalesce(F.col("url").rlike(words), F.lit(False)), True).when(F.size(found) > 0, repeats)


def _templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, n and others) with the ``branch`` and ``template`` of each path, level by level."""
    tree = paths.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumns(
        {"branch": F.lit(""), "template": F.lit("")}).checkpoint()
    for depth in range(DEPTH):
        tree = tree.withColumn("segment", F.get("segments", F.lit(depth)))
        each = tree.filter("segment is not null").groupBy("host", "template", "segment").agg(F.sum("n").alias("here"))
        total = each.groupBy("host", "template").agg(F.sum("here").alias("total"))
        # at most 1 / FIXED_SHARE segments of a branch stay
        fixed = (each.join(total, ["host", "template"])
                 .filter((F.col("here") >= FIXED_SHARE * F.col("total")) & ~F.col("segment").rlike("[0-9]"))
                 .select("host", "template", "segment", F.lit(True).alias("stays")))
        if each.isEmpty():
            break
        inside = F.col("segment").isNotNull()
        below = F.concat("template", F.lit("/"), F.when(F.col("stays"), F.col("segment")).otherwise("*"))
        tree = (tree.join(fixed, ["host", "template", "segment"], "left")
                .withColumns({"branch": F.when(inside, F.col("template")).otherwise(F.col("branch")),
                              "template": F.when(inside, below).otherwise(F.col("template"))})
                .drop("segment", "stays").checkpoint())
    rest = F.greatest(F.size("segments") - DEPTH, F.lit(0))
    return tree.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest))).withColumn(
        "template", F.when(F.col("template") == "", "/").otherwise(F.col("template"))).drop("segments", "segment")


def _alike(hits: Column, n: Column, other_hits: Column, other_n: Column) -> Column:
    """Whether two shares, ``hits`` of ``n`` each, differ by no more than chance."""
    both = (hits + other_hits) / (n + other_n)
    return F.abs(hits / n - other_hits / other_n) <= DIFFERENT * F.sqrt(both * (1 - both) * (1 / n + 1 / other_n))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], label: Column | None = None) -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with a path, like
    ``example.org/fr/``. A rule fits its host and all subdomains if the path starts with
    the rule's; the longest wins, and the first of equally long ones. ``rule`` is null for
    pages judged by their template. ``label`` says of pages without a rule whether they are
    unwanted, as ``page_label`` does; null ones are no examples. A null URL, or one without ``://``, has an empty host
    and path.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    label = F.lit(None).cast("boolean") if label is None else label
    ruled = (pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("unwanted"))
             .withColumn("by_rule", _rule(rules)))
    unwanted = F.when(F.col("by_rule").isNotNull(), F.col("by_rule.verdict") == "block").otherwise(F.col("unwanted"))
    paths = ruled.withColumn("unwanted", unwanted).groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("unwanted").alias("labelled"), F.count_if("unwanted").alias("blocked"))
    placed = _templates(paths).select("host", "path", "branch", "template", "labelled", "blocked")
    sums = F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    own = placed.groupBy("host", "branch", "template").agg(*sums).filter("labelled > 0")
    # a branch has few templates, as a host has few fixed segments at a depth
    siblings = own.groupBy("host", "branch").agg(F.collect_list(F.struct("labelled", "blocked")).alias("siblings"))
    pooled = F.filter("siblings", lambda s: _alike(F.col("blocked"), F.col("labelled"), s["blocked"], s["labelled"]))

    def total(column: str) -> Column:
        return F.aggregate(F.transform("pooled", lambda s: s[column]), F.lit(0).cast("long"), lambda a, b: a + b)

    share = (total("blocked") + PRIOR * NEUTRAL) / (total("labelled") + PRIOR)
    learned = (own.join(siblings, ["host", "branch"]).withColumn("pooled", pooled)
               .select("host", "template", share.alias("share")))
    known = placed.select("host", "path", "template").join(learned, ["host", "template"], "left").withColumn(
        "learned", F.when(F.coalesce("share", F.lit(NEUTRAL)) >= 0.5, "block").otherwise("allow"))
    return (ruled.join(known, ["host", "path"])
            .select("page_id", "host", "path", "by_rule.rule",
                    F.coalesce("by_rule.verdict", "learned").alias("verdict"), "template"))
