import math
import random
from collections import Counter, defaultdict

from opsbeam.llm.url_filter import judge_urls, page_label

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def plain(url: str | None) -> tuple:
    """Host, path, and the longest rule that fits with its verdict."""
    _, found, rest = (url or "").partition("://")
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c < "\x80" else c for c in rest[:end])
    path = rest[end:]
    path = path[:min((path.index(c) for c in "?#" if c in path), default=len(path))]
    fits = [(len(r), r, v) for v, r in RULES for h, p in [(r[:r.index("/")], r[r.index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme", "http://", "http://a.NET", "http://É.Net/", "x://example.net/en/?a://b", "http://fr.org/fr/#/x",
            "http://myexample.com/de/1", "http://example.com/de", "http://a.org//fr/", "http://net/\n/x"]
    urls += [f"http{rng.choice(['', 's'])}://{rng.choice(['a.', 'B.', ''])}example.{rng.choice(['net', 'com', 'org'])}"
             f"{rng.choice(['/en/', '/de/', '/fr/', '/', ''])}{rng.randrange(30)}{rng.choice(['?q=/de/', '#x', ''])}"
             for _ in range(400)]
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] + [(None, urls[20], "x", "y")],
                               "page_id long, url string, host string, rule string")
    rows = judge_urls(df, RULES).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        host, path, rule, verdict = plain(urls[20 if r.page_id is None else r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_templates_follow_their_examples(spark):
    """Pages under a mostly blocked branch are blocked; a branch that differs from its siblings stands alone."""
    rules = [("block", "a.com/ads/x"), ("allow", "a.com/news/x"), ("allow", "a.com/news/y")]
    urls = [f"http://a.com/{part}/{kind}{i}" for part in ("ads", "news") for kind in "xyz" for i in range(40)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: (r.template, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got["http://a.com/ads/z7"] == ("/ads/*", "block")
    assert got["http://a.com/news/z7"] == ("/news/*", "allow")


def test_templates_without_examples_are_allowed(spark):
    """A blocked path says nothing of the other paths of its host."""
    urls = [f"http://example.com/{part}/{i}" for part in ("de", "en", "fr") for i in range(40)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for n in (1, 120):
        got = judge_urls(df, RULES if n > 1 else [("block", "example.com/de/7")]).collect()
        assert {r.verdict for r in got if "/de/" not in r.path} == {"allow"}
        assert {r.verdict for r in got if "/de/" in r.path} == {"block"}


def test_only_alike_siblings_are_judged_together(spark):
    rules = [("block", "a.com/x/ads/1"), ("allow", "a.com/x/news/1"), ("allow", "a.com/x/blog/1")]
    urls = [f"http://a.com/x/{part}?{i}" for part in ("ads/1", "news/1", "blog/1", "ads/2", "news/2", "blog/2") for i in range(9)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.path: r.verdict for r in judge_urls(df, rules).collect()}
    assert got["/x/ads/2"] == "block" and got["/x/news/2"] == got["/x/blog/2"] == "allow"


def test_equals_a_tree_built_page_by_page(spark):
    """Invented pages, some with tell-tale words or texts of one word."""
    rng = random.Random(6)
    texts = ["<p>" + " ".join(f"word{i}" for i in range(60)), "<p>" + "buy " * 60, "<script>x</script>", None, "few words"]
    pages = []
    for i in range(900):
        host = rng.choice(["a.com", "b.com", "c.com", "free-bets.com", ""])
        parts = rng.choice([["blog", str(i)], ["blog", rng.choice("pq")], ["shop", "x", f"y{i}"], ["shop", "casino", str(i)], [],
                            ["better"], [f"u{i % 7}", "q", "r", "s", "t", "u", "v", "w"]])
        bad = host == "b.com" and parts[:1] == ["blog"] and rng.random() < 0.8
        pages.append((i, f"http://{host}/{'/'.join(parts)}" if host else None, texts[1] if bad else rng.choice(texts)))
    rules = [("block", "a.com/shop/x"), ("allow", "c.com/shop")]

    trees, keys = defaultdict(Counter), {}
    split = {i: ((u or "")[7:].partition("/")[0], [p for p in (u or "")[7:].partition("/")[2].split("/") if p]) for i, u, _ in pages}
    for depth in range(6):
        for i, (host, parts) in split.items():
            if depth < len(parts):
                trees[host, keys.get(i, "")][parts[depth]] += 1
        for i, (host, parts) in split.items():
            if depth < len(parts):
                here = trees[host, keys.get(i, "")]
                fixed = here[parts[depth]] >= 0.02 * here.total() and not any(c.isdigit() for c in parts[depth])
                keys[i] = f"{keys.get(i, '')}/{parts[depth] if fixed else '*'}"
    template = {i: (keys.get(i, "") + "/*" * (len(parts) - 6)) or "/" for i, (_, parts) in split.items()}

    seen = defaultdict(list)
    for i, url, html in pages:
        host, parts = split[i]
        path, label = "/" + "/".join(parts), None
        if host == "a.com" and path.startswith("/shop/x"):
            label = True
        elif host == "c.com" and path.startswith("/shop"):
            label = False
        elif "bets" in host or "casino" in parts:
            label = True
        elif html in (texts[0], texts[1], texts[4]):
            label = html == texts[1]
        if label is not None:
            seen[host, template[i]].append(label)

    def parent(t):
        return "/".join(t.split("/")[:min(len(t.split("/")) - 1, 6)]) if t != "/" else ""

    def share(key):
        (k, n), same = (sum(seen[key]), len(seen[key])), []
        for other, found in seen.items():
            if other[0] == key[0] and parent(other[1]) == parent(key[1]):
                j, m = sum(found), len(found)
                both = (k + j) / (n + m)
                if abs(k / n - j / m) <= 1.96 * math.sqrt(both * (1 - both) * (1 / n + 1 / m)):
                    same.append((j, m))
        return (sum(j for j, _ in same) + 5 * 0.49) / (sum(m for _, m in same) + 5)

    want = {i: "block" if (split[i][0], t) in seen and share((split[i][0], t)) >= 0.5 else "allow" for i, t in template.items()}
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = judge_urls(df, rules, page_label()).collect()
    assert {r.page_id: r.template for r in got} == template
    assert {r.page_id: r.verdict for r in got if r.rule is None} == {r.page_id: want[r.page_id] for r in got if r.rule is None}
    judged = {(split[i][0], template[i]): v for i, v in want.items()}
    assert judged["b.com", "/blog/*"] == judged["free-bets.com", "/better"] == "block" and judged["a.com", "/blog/*"] == "allow"
