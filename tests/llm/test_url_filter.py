"""URL decisions against replaying the list up to each fetch time."""

import random
from datetime import datetime, timedelta

from vitalspark.llm.url_filter import filter_urls

START = datetime(2024, 1, 1)


def replay(captures, entries):
    """Apply all entries up to the fetch time in order; the longest listed domain decides."""
    out = []
    for key, host, at in captures:
        state = {}
        for domain, action, listed in sorted((e for e in entries if e[0] and e[2]), key=lambda e: (e[2], e[1] or "")):
            if at and listed <= at:
                state[domain.lower()] = action
        names = [] if not host else [host.split(".", i)[-1] for i in range(host.count(".") + 1)]
        hit = next((n for n in names if state.get(n)), None)
        out.append((key, hit, state.get(hit), state.get(hit) == "block"))
    return sorted(out, key=str)


def test_same_as_replaying(spark):
    rng = random.Random(2)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "other.test", "example"]
    when = lambda: START + timedelta(hours=rng.randrange(24 * 200))
    entries = [(rng.choice(hosts).upper(), rng.choice(["block", "allow", None]), when()) for _ in range(60)]
    entries += [(None, "block", START), ("a.example", "block", None), entries[0]]
    captures = [(i, rng.choice(hosts), when()) for i in range(400)] + [(9, None, START), (8, "a.example", None)]
    captures += [(7, "a.example", entries[5][2]), (7, "a.example", entries[5][2])]
    urls = [(k, h and f"HTTPS://me:x@{h.upper()}.:80/p?q=http://z", a, "d") for k, h, a in captures]
    df = spark.createDataFrame(urls, "page_id long, url string, fetched_at timestamp, domain string")
    lists = spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")
    # equal dates of one domain: the last action by name counts, null being the least
    got = sorted(((r.page_id, r.domain, r.action, r.blocked) for r in filter_urls(df, lists).collect()), key=str)
    assert got == replay(captures, entries)
    assert filter_urls(df.limit(0), lists).collect() == []
    assert {r.blocked for r in filter_urls(df, lists.limit(0)).collect()} == {False}
