"""Removed repeats against a direct search for every window of every text."""

import random

import numpy as np
import pytest

from vitalspark.llm import repeats


def brute(texts, length):
    """Kept bytes and number of removed runs, by looking up each window among earlier ones."""
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = 1
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out[doc] = len(data), kept, int((np.diff(gone, prepend=0) == 1).sum())
    return out


def invented_texts():
    """Made-up texts with shared passages, copies, edits, periodic stretches and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randrange(1, 8)))
    passage = [" ".join(word() for _ in range(n)) for n in (12, 18, 25, 40, 90)]
    texts = {}
    for doc in range(120):
        parts = [" ".join(word() for _ in range(rng.randrange(0, 40))) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passage))
        parts.insert(rng.randrange(4), rng.choice(passage)[rng.randrange(30) :])
        texts[doc * 3 - 50] = "".join(parts)
    texts |= {1000: None, 1001: "", 1002: "a" * 350, 1003: "ab" * 200, 1004: texts[10], 1005: texts[10] + "x"}
    texts[1006] = "a" * 99
    texts[1007] = "zero\0byte " * 30
    for doc in range(2000, 2060):
        texts[doc] = word() + " " + passage[3][:110] + " " + word()
    return texts


def test_windows_of_one_name_hold_all_equal_windows():
    data = np.frombuffer(b"".join((t or "").encode() for t in invented_texts().values()), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len((t or "").encode()) for t in invented_texts().values()])])
    text, name, first, last, at = repeats.window_runs(data, offsets, 100, 32)
    names, windows = {}, 0
    for t, n, a, b, p in zip(text, name, first, last, at, strict=True):
        assert a <= p <= a + 68 and b <= p
        for i in range(a, b + 1):
            window = data[offsets[t] + i : offsets[t] + i + 100].tobytes()
            assert names.setdefault(window, n) == n
            windows += 1
    assert windows == sum(max(0, n - 99) for n in np.diff(offsets))


@pytest.mark.parametrize("merge_bytes", [1 << 20, 4000])
def test_same_as_direct_search(spark, monkeypatch, merge_bytes):
    monkeypatch.setattr(repeats, "MERGE_BYTES", merge_bytes)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    texts = invented_texts()
    df = spark.createDataFrame([(d, t, 1, "n") for d, t in texts.items()], "doc_id long, text string, doc int, name string")
    want = brute(texts, repeats.LENGTH)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in repeats.remove_repeats(df).collect()}
    assert got == want
    assert sum(n for _, _, n in want.values()) > 60


def test_lone_stretches_need_no_join(spark, capsys):
    rows = [(1, 5, 70), (2, 9, 10), (2, 3, 80), (3, -4, 0), (4, 7, 1), (4, 7, 2)]
    lone = repeats.lone_stretches(spark.createDataFrame(rows, "name long, doc long, run long"))
    assert sorted(map(tuple, lone.collect())) == [(-4, 0), (5, 70)]
    lone.explain()
    assert "Join" not in capsys.readouterr().out


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(df).collect() == []


def test_windows_of_a_text_are_hashed_once(spark, monkeypatch):
    """Naming windows reads and hashes every text, so one pass must do."""
    passes, named_runs = [], repeats.named_runs
    monkeypatch.setattr(repeats, "named_runs", lambda *args, **kwargs: passes.append(1) or named_runs(*args, **kwargs))
    texts = {1: "made-up text " * 3 + "x" * 120, 2: "other " + "x" * 120, 3: None}
    found = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in found.collect()} == brute(texts, 100)
    assert len(passes) == 1
