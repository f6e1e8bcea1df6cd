"""Connected components against a search from every id."""

import random

from vitalspark.llm import components


def reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            if (at := stack.pop()) not in least:
                least[at] = start
                stack += near[at]
    return least


def test_chains_stars_and_pairs_over_many_tasks(spark, tmp_path):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(-300, 0)] + [(1000, i) for i in range(1001, 1400)]
    links += [(rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(450)]
    links = [link[:: rng.choice((1, -1))] for link in links + links[:50]]
    rng.shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = components.connected(df, f"{tmp_path}/rounds").collect()
    apart = [(a, b) for a, b in links if a != b]
    assert {r.id: r.component for r in got} == reachable(apart)
    assert len(got) == len({r.id for r in got})


def test_no_links(spark, tmp_path):
    df = spark.createDataFrame([(5, 5)], "a long, b long")
    assert components.connected(df, f"{tmp_path}/rounds").collect() == []
