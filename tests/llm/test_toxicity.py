"""Toxicity scores on labelled texts that were held out."""

import random

from pyspark.sql import functions as F

from vitalspark.llm.toxicity import score_toxicity


def invented(count):
    """Made-up texts; toxic ones hold invented slurs in several endings, or known mild insults."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeioumnrst", k=rng.randrange(2, 8)))
    rows = []
    for doc in range(count):
        toxic, words = int(doc % 5 == 0), [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "zugwo" + word() if doc % 2 else "idiot")
        rows.append((doc, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = invented(1500)
    odd = [(9000, None), (9001, ""), (9002, "!" * 100_000), (9003, "idiot")]
    docs = spark.createDataFrame([(d, t, 0.5) for d, t, _ in rows] + [(d, t, 0.5) for d, t in odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(d, y, "x") for d, _, y in rows if d % 4] + [(9001, None, "x")], "doc_id long, toxic int, text string")
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for s in got.values())
    held = [(got[d] >= 0.3, y == 1) for d, _, y in rows if d % 4 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, labels).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), labels.limit(0)).collect() == []


def test_only_texts_go_to_python(spark):
    docs = spark.createDataFrame([(d, t) for d, t, _ in invented(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(d, y) for d, _, y in invented(300)], "doc_id long, toxic int")
    # Arrow has no type for an interval of months and days, so such a column cannot leave Spark
    dated = docs.withColumn("age", F.expr("make_interval(1, doc_id % 12)"))
    rows = score_toxicity(dated, labels, whole=True).selectExpr("row.doc_id", "row.text", "string(row.age) age", "score").collect()
    alone = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert {r.doc_id: r.score for r in rows} == alone
    given = dated.selectExpr("doc_id", "text", "string(age) age").collect()
    assert sorted((r.doc_id, r.text, r.age) for r in rows) == sorted(map(tuple, given))
