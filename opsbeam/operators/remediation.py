"""Remediation planning: rules matched after every signal, cooldowns, action messages.

Rules run against each incident as it stood after each of its signals. A rule's
text counts from the first signal of the incident that holds it, which is kept
instead of every description. The first rule by priority wins. Cooldowns are a per-key
recurrence and run as an ordered scan. Plans are data: no action is executed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsbeam.operators.scan import cooldown_filter
from opsbeam.session import checkpoint_dir

DEFAULT_COOLDOWN_S = 600
DRY_RUN_PREFIX = "[DRY RUN] would "

ActionBuilder = Callable[[Column, Column], Column]


def _restart(service: Column, params: Column) -> Column:
    return F.format_string("restart service '%s'", service)


def _scale(service: Column, params: Column) -> Column:
    replicas = F.coalesce(F.try_element_at(params, F.lit("replicas")), F.lit("+1"))
    return F.format_string("scale deployment '%s' by %s replicas", service, replicas)


def _flush(service: Column, params: Column) -> Column:
    return F.format_string("flush cache for '%s'", service)


def _notify(service: Column, params: Column) -> Column:
    return F.format_string("page on-call for '%s' (no automated action configured)", service)


# Built-in actions: name -> message builder over (service, params).
ACTIONS: dict[str, ActionBuilder] = {
    "restart_service": _restart,
    "scale_deployment": _scale,
    "clear_cache": _flush,
    "notify_only": _notify,
}


def register_action(name: str, builder: ActionBuilder) -> None:
    """Add an action; its builder renders the message from the service and params columns."""
    ACTIONS[name] = builder


def _text(column: str) -> Column:
    return F.lower(F.coalesce(F.col(column), F.lit("")))


def with_first_rule(timeline: DataFrame, rules: DataFrame) -> DataFrame:
    """``timeline`` with the first rule by priority that each row satisfies as the struct ``rule``, or NULL.

    The whole book is one row beside the timeline, and each row looks for its
    first fitting rule in it. ``timeline`` has ``seen_terms``, the lower-cased
    rule texts found so far in the incident's descriptions.
    """
    book = rules.select(F.struct(
        "priority", "name", "action", F.coalesce("cooldown_s", F.lit(DEFAULT_COOLDOWN_S)).alias("cooldown_s"),
        F.coalesce("severities", F.array().cast("array<string>")).alias("severities"),
        F.coalesce("entity_prefix", F.lit("")).alias("prefix"), _text("description_contains").alias("term"),
        F.sort_array(F.map_entries(F.coalesce("params", F.create_map().cast("map<string,string>")))).alias("params"))
        .alias("r")).agg(F.sort_array(F.collect_list("r")).alias("rule_book"))

    def fits(r: Column) -> Column:
        return (((F.size(r["severities"]) == 0) | F.array_contains(r["severities"], F.col("severity")))
                & ((r["prefix"] == "") | F.startswith("probable_root_cause", r["prefix"]))
                & ((r["term"] == "") | F.array_contains("seen_terms", r["term"])))

    first = F.get(F.filter("rule_book", fits), F.lit(0))
    chosen = F.when(first.isNotNull(), F.struct(
        first["name"].alias("rule_name"), first["action"].alias("action"),
        first["cooldown_s"].cast("int").alias("cooldown_s"), F.map_from_entries(first["params"]).alias("params")))
    return timeline.join(F.broadcast(book)).withColumn("rule", chosen).drop("rule_book")


def _with_seen_terms(timeline: DataFrame, rules: DataFrame) -> DataFrame:
    """``timeline`` with the rule texts found in its incident's descriptions up to each row.

    Only the first row of each text per incident is kept, not every description.
    """
    at = F.struct("ts_us", "seq", "kind_rank", "kind")
    terms = rules.select(_text("description_contains").alias("term")).filter("term <> ''").agg(
        F.collect_set("term").alias("terms"))
    found = (timeline.select("incident_id", at.alias("at"), F.lower("description").alias("text"))
             .join(F.broadcast(terms))
             .select("incident_id", "at", F.explode(F.filter("terms", lambda t: F.contains(F.col("text"), t))).alias("term"))
             .groupBy("incident_id", "term").agg(F.min("at").alias("at"))
             .groupBy("incident_id").agg(F.collect_list(F.struct("term", "at")).alias("found")))
    seen = F.transform(F.filter("found", lambda x: x["at"] <= at), lambda x: x["term"])
    return timeline.join(found, "incident_id", "left").withColumn(
        "seen_terms", F.coalesce(seen, F.array().cast("array<string>"))).drop("found")


def match_rules(timeline: DataFrame, rules: DataFrame) -> DataFrame:
    """The first rule (by priority) that each timeline row satisfies.

    ``timeline`` carries incident_id, the signal order columns, the signal's
    description and the incident state after the signal.
    """
    checkpoint_dir(timeline.sparkSession)
    # read twice below, and costly to derive
    timeline = timeline.select("incident_id", "kind", "seq", "last_seen_at", "probable_root_cause", "ts_us", "kind_rank",
                               "description", "severity").checkpoint()
    matched = with_first_rule(_with_seen_terms(timeline, rules), rules).filter(F.col("rule").isNotNull())
    return matched.select("incident_id", "kind", "seq", "last_seen_at", "probable_root_cause", "ts_us",
                          "kind_rank", "rule.rule_name", "rule.action", "rule.cooldown_s", "rule.params")


def rule_terms(rules: DataFrame) -> list[str]:
    """The lower-cased description texts the rule book searches for."""
    return sorted({r[0].lower() for r in rules.select("description_contains").collect() if r[0]})


MATCH_COLUMNS = ["incident_id", "kind", "seq", "last_seen_at", "probable_root_cause", "rule_name", "action",
                 "cooldown_s"]


def apply_cooldown(matches: DataFrame) -> DataFrame:
    """Firings at least the rule's cooldown after the last firing of (rule, root cause), across incidents."""
    fired = cooldown_filter(matches, ["rule_name", "probable_root_cause"], ["ts_us", "seq", "kind_rank", "kind"],
                            "last_seen_at", "cooldown_s")
    return fired.withColumn("executed_at", F.col("last_seen_at"))


COOLDOWN_COLUMNS = ["incident_id", "kind", "seq", "rule_name", "action", "probable_root_cause", "executed_at"]


def plan_actions(fired: DataFrame, dry_run: bool = True, actions: dict[str, ActionBuilder] | None = None,
                 carry: list[str] = ()) -> DataFrame:
    """One remediation record per firing; an unknown action fails the job. ``carry`` names further columns to keep."""
    actions = actions or ACTIONS
    service = F.col("probable_root_cause")
    params = F.col("params")
    text = None
    for name, build in actions.items():
        text = (F.when(F.col("action") == name, build(service, params)) if text is None
                else text.when(F.col("action") == name, build(service, params)))
    text = text.otherwise(F.raise_error(F.concat(F.lit("unknown remediation action: "),
                                                 F.coalesce(F.col("action"), F.lit("NULL")))).cast("string"))
    message = F.concat(F.lit(DRY_RUN_PREFIX), text) if dry_run else text
    return fired.select("incident_id", "rule_name", "action", F.lit(dry_run).alias("dry_run"),
                        F.lit(True).alias("success"), message.alias("message"), "executed_at", *carry)


def compare_plans(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """What another rule book would do at each signal, from the records of both with ``kind`` and ``seq``."""
    def of(plan: DataFrame, book: str) -> DataFrame:
        return plan.select("kind", "seq", F.struct("incident_id", "executed_at").alias(f"{book}_at"),
                           F.col("rule_name").alias(f"{book}_rule"), F.col("message").alias(f"{book}_message"))

    same = (F.col("current_rule") == F.col("proposed_rule")) & (F.col("current_message") == F.col("proposed_message"))
    change = (F.when(F.col("current_rule").isNull(), "added").when(F.col("proposed_rule").isNull(), "dropped")
              .when(same, "kept").otherwise("changed"))
    at = F.coalesce("current_at", "proposed_at")
    return of(current, "current").join(of(proposed, "proposed"), ["kind", "seq"], "full").select(
        "kind", "seq", at["incident_id"].alias("incident_id"), at["executed_at"].alias("executed_at"), change.alias("change"),
        "current_rule", "proposed_rule", "current_message", "proposed_message")
