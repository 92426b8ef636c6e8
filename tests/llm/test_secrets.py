"""All credentials here are invented for the tests."""

import hashlib
import random
import re

from opsbeam.llm.secrets import redact, secret_report

KEY = "4f9a0b1c2d3e4f5a6b7c8d9e0f1a2b3c"


def plain(text: str) -> str:
    """Spans by the patterns as worded: every match, then the check of its length."""
    a = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                   r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in a.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(x[2] for x in sorted(found))


def test_patterns_and_ownership(spark):
    rng = random.Random(3)
    parts = ["password", "SECRET", "ſecret", "toKen", "toKen", "api_key", "apikey", '"', "'", " ", " = ", ":", "=", "abc", "abcdef9",
             KEY, "AKIA" + "Q7" * 8, "AKIA", "é", "🙂", "\n", "deadbeef" * 3, "x" * 30]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25))), f"o{i % 3}") for i in range(400)]
    docs += [(400, None, None), (None, f"token={KEY}", None), (401, "", "o1"), (401, "", "o1")]
    own, shared = "Zx81Kq92Lm73Np64Rt55", "Aa11Bb22Cc33Dd44Ee55"
    docs += [(500, f"see {own} {shared}", "o1"), (501, f"see {own}", "o1"), (502, f"see {shared}", "o2")]
    df = spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, source string, spans string, kind int")
    got = secret_report(df).collect()
    assert len(got) == len(docs)
    texts = {d[0]: d[1] or "" for d in docs}
    for r in got:
        base = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(base.count(k) for k in ("assign:", "access:", "hex:"))
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("owned")) == base
    assert {r.doc_id: r.spans for r in got if r.doc_id and r.doc_id >= 500} == {
        500: "owned:4:24", 501: "owned:4:24", 502: ""}
    assert secret_report(df.limit(0)).count() == 0


def test_redaction_keeps_examples(spark):
    docs = [(1, f"a token={KEY} b 🙂 AKIA{'Q7' * 8}.", "o1", 0), (2, "x password=example1 y", "o1", 21),
            (3, "x password=example1 z", "o2", 21), (4, None, "o2", None), (2, "x password=example1 y", "o1", 21)]
    docs += [(i, "password=example1", f"o{i % 5}", 17) for i in range(10, 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long")
    got = redact(df)
    assert got.columns == df.columns
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [(1, "a [removed] b 🙂 [removed].", "o1", 26)] + docs[1:])


def test_a_quoted_credential_is_masked(spark):
    docs = [(1, f"key {KEY}", "o1"), (2, f"they leaked {KEY}!", "o2"), (3, f"again {KEY}", "o3")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    assert {r.text for r in redact(df).collect()} == {"key [removed]", "they leaked [removed]!", "again [removed]"}
