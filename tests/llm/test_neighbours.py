"""Neighbours found against an exact search: distances, order, ties and recall."""

import numpy as np

from vitalspark.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def exact(rows, query, limit=10):
    ids = np.array([i for i in rows if i != query])
    far = np.sqrt(((np.array([rows[i] for i in ids], float) - np.array(rows[query], float)) ** 2).sum(1))
    best = np.lexsort((ids, far))[:limit]
    return list(zip(ids[best].tolist(), far[best].tolist(), strict=True))


def search(spark, rows, extra=()):
    df = spark.createDataFrame([(i, v, 1) for i, v in rows.items()] + list(extra), SCHEMA)
    got = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_recall_and_distances(spark):
    rng = np.random.default_rng(7)
    rows = {i: v.tolist() for i, v in enumerate((rng.normal(size=(4000, 24)) + 2 * rng.integers(0, 2, (4000, 1))).astype(np.float32))}
    got = search(spark, rows)
    assert len(got) == 200
    hits = 0
    for query, found in got.items():
        want = exact(rows, query)
        hits += len({i for i, _ in found} & {i for i, _ in want})
        for number, score in found:
            assert abs(score - np.linalg.norm(np.array(rows[number], float) - np.array(rows[query], float))) < 1e-12
    assert hits >= 0.9 * 2000


def test_recall_without_clusters(spark):
    rng = np.random.default_rng(8)
    rows = {i: v.tolist() for i, v in enumerate(rng.normal(size=(10_000, 64)).astype(np.float32))}
    got = search(spark, rows)
    hits = sum(len({i for i, _ in found} & {i for i, _ in exact(rows, query)}) for query, found in got.items())
    assert len(got) == 500 and hits >= 0.9 * 5000


def test_few_rows_ties_and_odd_vectors(spark):
    rows = {i: [1.0, 2.0] for i in range(0, 60)} | {100: [5.0, 5.0]}
    odd = [(200, None, 1), (220, [0.0, 0.0], 1), (240, [1.0, None], 1), (260, [float("nan"), 1.0], 1), (280, [float("inf"), 1.0], 1), (300, [1.0], 1), (320, [], 1)]
    got = search(spark, rows, odd)
    assert got == {q: exact(rows, q) for q in (0, 20, 40, 100)}
    few = {0: [1.0, 0.0], 20: [0.0, 1.0], 3: [2.0, 0.0]}
    assert search(spark, few) == {q: exact(few, q) for q in (0, 20)}
    assert search(spark, {}) == {} and search(spark, {}, odd[:2]) == {}
