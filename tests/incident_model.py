"""A direct sequential model of the incident chain, used to check the Spark plans."""

from collections import deque

RANK = {"info": 0, "warning": 1, "error": 2, "critical": 3}
KIND = {"metric": 0, "multivariate": 1, "log": 2}


def reach_table(edges, max_hops):
    adj = {}
    nodes = set()
    for u, d in edges:
        adj.setdefault(u, set()).add(d)
        nodes.update((u, d))
    out = {}
    for s in nodes:
        dist = {s: 0}
        q = deque([s])
        while q:
            x = q.popleft()
            if dist[x] == max_hops:
                continue
            for y in adj.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for t, h in dist.items():
            out[(s, t)] = h
    return out


def order_key(s):
    return (s["ts_us"], s["seq"], KIND.get(s["kind"], 3), s["kind"])


def assign(signals, edges, window_us=120_000_000, close_us=300_000_000):
    up2 = reach_table(edges, 2)

    def related(a, b):
        return a == b or (a, b) in up2 or (b, a) in up2

    open_ = []
    ids = {}
    for s in sorted(signals, key=order_key):
        t = s["ts_us"]
        open_ = [i for i in open_ if t - i["last"] <= close_us]
        chosen = None
        for i in open_:
            if t - i["last"] <= window_us and any(related(m, s["entity"]) for m in i["members"]):
                chosen = i
                break
        if chosen is None:
            chosen = {"id": f"{s['kind']}:{s['seq']}", "last": t, "members": {s["entity"]}}
            open_.append(chosen)
        else:
            chosen["last"] = t
            chosen["members"].add(s["entity"])
        ids[(s["kind"], s["seq"])] = chosen["id"]
    return ids


def root_cause(sigs, up3):
    """sigs: the incident's signals in order."""
    first = {}
    for s in sigs:
        first.setdefault(s["entity"], order_key(s))
    best = None
    for m in first:
        reach = sum(1 for x in first if x != m and (m, x) in up3)
        key = (-reach, first[m], m)
        if best is None or key < best[0]:
            best = (key, m, reach)
    return best[1], best[2]


def worst(sigs):
    best = None
    for s in sigs:
        key = (-RANK.get(s["severity"], 0), order_key(s))
        if best is None or key < best[0]:
            best = (key, s["severity"])
    return best[1]


def timeline(signals, ids, edges):
    up3 = reach_table(edges, 3)
    by_inc = {}
    for s in sorted(signals, key=order_key):
        by_inc.setdefault(ids[(s["kind"], s["seq"])], []).append(s)
    rows = {}
    for iid, sigs in by_inc.items():
        for n in range(1, len(sigs) + 1):
            part = sigs[:n]
            s = part[-1]
            rows[(s["kind"], s["seq"])] = dict(
                incident_id=iid, signal_count=n, severity=worst(part),
                entities=sorted({x["entity"] for x in part}), last_seen_us=max(x["ts_us"] for x in part),
                probable_root_cause=root_cause(part, up3)[0], part=part, sig=s)
    return rows


def plan(signals, ids, edges, rules):
    tl = timeline(signals, ids, edges)
    rules = sorted(rules, key=lambda r: (r["priority"], r["name"]))
    matches = []
    for key, row in tl.items():
        for r in rules:
            if r["severities"] and row["severity"] not in r["severities"]:
                continue
            if r["entity_prefix"] and not row["probable_root_cause"].startswith(r["entity_prefix"]):
                continue
            dc = r["description_contains"]
            if dc and not any(dc.lower() in (x["description"] or "").lower() for x in row["part"]):
                continue
            matches.append((order_key(row["sig"]), key, row, r))
            break
    matches.sort(key=lambda m: m[0])
    last = {}
    fired = []
    for _, key, row, r in matches:
        cd = (r["cooldown_s"] if r["cooldown_s"] is not None else 600) * 1_000_000
        k = (r["name"], row["probable_root_cause"])
        t = row["last_seen_us"]
        if k not in last or t - last[k] >= cd:
            last[k] = t
            fired.append((key, row, r))
    return matches, fired
