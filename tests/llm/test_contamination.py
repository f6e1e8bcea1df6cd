"""Benchmark items found in texts against a plain search for their words."""

import random
import re

from vitalspark.llm import contamination
from vitalspark.llm.contamination import find_items


def brute(text, item):
    """Largest share of the item's five-word shingles within its own length of the text, twice."""
    words = lambda t: re.findall(r"[a-zA-Z0-9\x80-\U0010ffff]+", (t or ""))
    words = lambda t, w=words: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in w(t)]
    own, there = words(item), words(text)
    size = min(5, len(own))
    if not size:
        return False
    grams = lambda w: {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}
    return len(grams(own) & grams(there)) >= 0.8 * len(grams(own))


def test_same_as_searching_words(spark, monkeypatch):
    monkeypatch.setattr(contamination, "INDEX_BYTES", 6000)
    rng = random.Random(9)
    common = ["the", "of", "and", "to"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefghié", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 60))) + ". Answer " + word() + "?", "x") for i in range(150)]
    items += [(900, "", "x"), (901, None, "x"), (902, "?!", "x"), (903, items[3][1], "x")]
    texts = []
    for n in range(300):
        body = [word() for _ in range(rng.randrange(0, 400))]
        if n % 3 == 0:
            leak = rng.choice(items)[1] or ""
            leak = leak.upper().replace("É", "é") if n % 2 else leak.replace(" ", "  ")
            body.insert(rng.randrange(len(body) + 1), leak)
        texts.append((n, " ".join(body), 1.0))
    texts += [(1000, None, 1.0), (1001, "", 1.0), (1002, items[5][1], 1.0), (1002, items[5][1], 1.0)]
    df = spark.createDataFrame(texts, "doc_id long, text string, score double")
    got = sorted((r.doc_id, r.item_id) for r in find_items(df, spark.createDataFrame(items, "item_id long, text string, doc_id string")).collect())
    want = sorted((d, i) for d, t, _ in texts for i, x, _ in items if brute(t, x))
    assert got == want and len(want) > 90


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_items(docs.limit(0), items).collect() == [] and find_items(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:2] for r in find_items(docs, items).collect()] == [(1, 1)]


def test_found_without_its_heaviest_words(spark):
    """Words that no other item has are missing, but five of six shingles are there."""
    common = [f"w{i}" for i in range(40)]
    item = ["rare1", "rare2", "rare3", "rare4", "rare5", *common]
    others = [(i, " ".join(common[i:] + common[:i])) for i in range(1, 30)]
    items = spark.createDataFrame([(0, " ".join(item)), *others], "item_id long, text string")
    texts = spark.createDataFrame([(1, "so it says " + " ".join(common))], "doc_id long, text string")
    assert 0 in {r.item_id for r in find_items(texts, items).collect()}


def test_no_leak_without_the_answer(spark):
    question = " ".join(f"word{i}" for i in range(40))
    items = spark.createDataFrame([(1, question + "? Seventeen.")], "item_id long, text string")
    texts = spark.createDataFrame([(1, question + "? Nobody knows."), (2, question + "? Seventeen.")], "doc_id long, text string")
    assert [r.doc_id for r in find_items(texts, items).collect()] == [2]
