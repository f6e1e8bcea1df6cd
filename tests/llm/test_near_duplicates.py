"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from vitalspark.llm import near_duplicates
from vitalspark.llm.near_duplicates import group_near_duplicates, sketch


def brute(texts, words):
    """Shingle count and smallest reachable id, by comparing every pair of texts."""
    sets = {}
    for doc, text in texts.items():
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        size = min(words, len(found))
        sets[doc] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
    group = {d: d for d in texts}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    docs = sorted(texts)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in docs}


def invented_texts():
    """Made-up texts: copies, chains of small edits, groups that only meet through one member."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts, doc = {}, 0
    for size in (3, 8, 40, 120):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 4, 6, 8, 8, 8):
                copy = list(base)
                for _ in range(edits * size // 80):
                    copy[rng.randrange(size)] = word()
                texts[(doc * 7919) % 100_003 - 500] = " ".join(copy)
                doc += 1
    texts |= {200_000: None, 200_001: "", 200_002: " \n\t", 200_003: "One", 200_004: "one", 200_005: "one one one one", 200_006: "a\xa0b É", 200_007: "a\xa0b é"}
    texts[200_008] = "long text " * 20_000
    return texts


@pytest.mark.parametrize("words", [2, 5])
def test_same_as_all_pairs(spark, words):
    texts = invented_texts()
    df = spark.createDataFrame([(d, t, 5) for d, t in texts.items()], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(df, words=words).collect()}
    want = brute(texts, words)
    assert got == {d: (n, c, c == d) for d, (n, c) in want.items()}


def test_no_rows(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(0)
    agree = []
    for _ in range(60):
        items = rng.integers(0, 2**63, 120).astype(np.uint64)
        a, b = sketch(items[:110]), sketch(items[10:])
        assert len(set(a.tolist())) >= 100
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 100 / 120) < 0.02
    assert (sketch(items[:1]) != np.uint64(2**64 - 1)).all()


def test_texts_that_only_meet_beside_the_first_of_their_band(spark, monkeypatch):
    """One bin a band makes unlike texts meet, so many links are found after the first groups."""
    monkeypatch.setattr(near_duplicates, "BANDS", 60)
    monkeypatch.setattr(near_duplicates, "ROWS", 1)
    rng = random.Random(9)
    common, texts = [f"c{i}" for i in range(60)], {}
    for doc in range(40):
        if doc % 2 == 0:
            own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        texts[doc] = " ".join(common + own + [f"end{doc}"])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == brute(texts, 5)


def test_half_similar_texts_are_not_compared_with_a_whole_group(spark, monkeypatch):
    """Made-up copies of one text: 90 with few edits, and 60 with too many to be linked to most others."""
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(150)], {}
    for doc in range(150):
        copy = list(base)
        for place in rng.sample(range(150), rng.randint(1, 3) if doc % 5 < 3 else rng.randint(9, 12)):
            copy[place] = f"new{rng.randrange(5000)}"
        texts[doc] = " ".join(copy)
    compared, confirm = [], near_duplicates.confirm
    monkeypatch.setattr(near_duplicates, "confirm", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(df, words=2).collect()}
    assert got == brute(texts, 2)
    assert sum(compared) < 15 * len(texts), compared
