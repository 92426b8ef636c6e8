"""Rule matching, action messages and stored versions on small invented rows."""

import datetime as dt
import random
from types import SimpleNamespace

import pytest

from opsbeam.operators import remediation
from opsbeam.session import checkpoint_dir
from opsbeam.sources.store import current_version, next_version, read_version, write_version

RULES = ("priority int, name string, action string, entity_prefix string, severities array<string>, "
         "description_contains string, params map<string,string>, cooldown_s int")
TIMELINE = ("incident_id string, kind string, seq long, last_seen_at timestamp, probable_root_cause string, ts_us long, "
            "kind_rank int, description string, severity string")


def test_large_rule_book_equals_trying_each_rule(spark):
    rng = random.Random(3)
    words = ["disk", "FULL", "timeout", "api", "é"]
    rules = [(rng.randrange(1000), f"r{i}", "notify_only", rng.choice([None, "", "db-", "api-x"]),
              rng.choice([None, [], ["error"], ["critical", "warning"]]),
              rng.choice([None, "", *(f"{w} {rng.randrange(40)}" for w in words)]), {"a": "1", "b": str(i)},
              rng.choice([None, 5])) for i in range(5000) if i % 9]
    rules = [r for r in rules if r[3] or r[4] or r[5]]
    rows = [(f"i{rng.randrange(5)}", "metric", i, dt.datetime(2026, 1, 1), rng.choice(["db-1", "web"]), i, 0,
             rng.choice([None, f"{rng.choice(words)} {rng.randrange(40)}"]), rng.choice(["error", "info", None]))
            for i in range(200)]
    got = {r.seq: (r.rule_name, r.cooldown_s, r.params) for r in remediation.match_rules(
        spark.createDataFrame(rows, TIMELINE), spark.createDataFrame(rules, RULES)).collect()}
    seen, want = {}, {}
    for incident, _, seq, _, root, *_, text, severity in rows:
        seen.setdefault(incident, []).append((text or "").lower())
        for r in sorted(rules, key=lambda r: r[:2]):
            if ((not r[3] or root.startswith(r[3])) and (not r[4] or severity in r[4])
                    and (not r[5] or any(r[5].lower() in t for t in seen[incident]))):
                want[seq] = (r[1], 600 if r[7] is None else r[7], r[6])
                break
    assert want and got == want
    assert remediation.match_rules(spark.createDataFrame(rows, TIMELINE), spark.createDataFrame([], RULES)).count() == 0


def _planned(spark, action, params, **options):
    fired = spark.createDataFrame([("i", "r", action, "db-1", params, dt.datetime(2026, 1, 1))],
                                  "incident_id string, rule_name string, action string, probable_root_cause string, "
                                  "params map<string,string>, executed_at timestamp")
    return remediation.plan_actions(fired, **options).first().message


def test_messages(spark):
    assert _planned(spark, "restart_service", {}) == "[DRY RUN] would restart service 'db-1'"
    assert _planned(spark, "scale_deployment", {"replicas": "4"}, dry_run=False) == "scale deployment 'db-1' by 4 replicas"
    assert _planned(spark, "scale_deployment", {}, dry_run=False) == "scale deployment 'db-1' by +1 replicas"
    assert _planned(spark, "clear_cache", {}, dry_run=False) == "flush cache for 'db-1'"
    with pytest.raises(Exception, match="unknown remediation action: reboot"):
        _planned(spark, "reboot", {})


def test_unfinished_version_is_not_current(spark, tmp_path):
    root = str(tmp_path)
    write_version(spark.range(1), root, "t")
    write_version(spark.range(2), root, "t")
    (tmp_path / "t" / "v-00000003").mkdir()
    assert (current_version(spark, root, "t"), next_version(spark, root, "t", "other")) == (2, 4)
    assert read_version(spark, root, "t").count() == 2
    with pytest.raises(ValueError):
        current_version(spark, root, "other")


def test_cluster_needs_a_shared_folder():
    unset = SimpleNamespace(get=lambda *a: None)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: unset, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context, conf=unset))
