import datetime as dt
import pickle
import random

import pandas as pd

from opsbeam.operators.templates import _mine_bucket, mine_templates

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def in_order(lines: list[tuple]) -> dict:
    """Each line compared with every template of its bucket, one after another."""
    buckets, out = {}, {}
    for _, seq, text in sorted(lines):
        tokens = text.split()
        known = buckets.setdefault((len(tokens), tokens[0] if tokens else ""), [])
        fit = [sum(t in (x, "<*>") for t, x in zip(k[1], tokens)) / len(tokens) if tokens else 1.0 for k in known]
        if known and max(fit) >= 0.5 and max(fit) > 0:
            home = known[fit.index(max(fit))]
            home[1] = [t if t == x else "<*>" for t, x in zip(home[1], tokens)]
        else:
            home = [seq, tokens, 0]
            known.append(home)
        home[2] += 1
        out[seq] = (home[0], " ".join(home[1]), home[2], home[0] == seq)
    return out


def test_repeats_and_widening_templates(spark):
    rng = random.Random(4)
    words = ["up", "down", "left", "<*>", "é"]
    pool = [" ".join(["go", *rng.choices(words, k=rng.choice([0, 1, 3, 4]))]) for _ in range(150)] + ["", "  "]
    lines = [(rng.randrange(600), seq, rng.choice(pool)) for seq in range(1500)]
    rows = [(seq, "api-a", text, DAY + dt.timedelta(minutes=t)) for t, seq, text in lines]
    got = mine_templates(spark.createDataFrame(rows, "seq long, entity string, message string, ts timestamp")).collect()
    want = in_order(lines)
    assert len(got) == len(want)
    assert {r.seq: (r.template_id, r.template, r.occurrence_count, r.is_new_template) for r in got} == want

    step, state, streamed = _mine_bucket(0.5), {}, {}
    for _, seq, text in sorted(lines):
        key = (len(text.split()), (text.split() or [""])[0])
        row = pd.DataFrame({"seq": [seq], "tokens": [text.split()], "entity": ["a"], "ts_us": [0], "severity": ["info"]})
        state[key], found = step(key, state.get(key), row)
        streamed[seq] = tuple(found[["template_id", "template", "occurrence_count", "is_new_template"]].iloc[0])
    assert streamed == want


def test_stored_state_holds_templates_and_not_lines():
    def rows(first: int) -> pd.DataFrame:
        ids = range(first, first + 1000)
        return pd.DataFrame({"seq": ids, "tokens": [["go", "to", f"place-{i}"] for i in ids], "entity": "a", "ts_us": ids,
                             "severity": "info"})

    step = _mine_bucket(0.5)
    early, _ = step((3, "go"), None, rows(0))
    before = len(pickle.dumps(early))
    late, found = step((3, "go"), early, rows(1000))
    assert found["occurrence_count"].tolist() == list(range(1001, 2001))
    assert len(pickle.dumps(late)) < before + 100
