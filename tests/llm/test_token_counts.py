"""Unigram token counts against every possible split of each word."""

import math
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from vitalspark.llm import token_counts
from vitalspark.llm.token_counts import SPACE, UnigramCounter, count_tokens

SCORES = {SPACE: -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -4.0, "aba": -5.0, SPACE + "a": -3.5, "bab": -4.9}


def brute(counter, word):
    """Best (log probability, fewest pieces) over all splits."""
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    score, used = brute(counter, word[1:])
    best = (score + size * counter.byte_score, used - size)
    for n in range(1, len(word) + 1):
        if word[:n] in counter.scores:
            score, used = brute(counter, word[n:])
            best = max(best, (round(score + counter.scores[word[:n]], 9), used - 1))
    return best


def test_counts_match_all_splits():
    rng = random.Random(3)
    words = {rng.choice(["", " ", "  "]) + "".join(rng.choices("aabbé", k=rng.randrange(1, 9))) for _ in range(300)}
    counter = UnigramCounter(SCORES)
    counter.learn(words)
    assert {w: counter.known[w] for w in words} == {w: -brute(counter, w.replace(" ", SPACE))[1] for w in words}


def test_order_and_repeats_do_not_matter():
    one, many = UnigramCounter(SCORES), UnigramCounter(SCORES)
    texts = ["ab aba", "ba ab ab", None, "", " \n", "bab"]
    assert [one.count([t]) for t in texts] == [([w], [n]) for w, n in zip(*many.count(texts), strict=True)]


def test_frame(spark):
    df = spark.createDataFrame(
        [(1, "the cat sat", 7), (2, None, None), (3, "", 7), (4, "the " * 50_000, 7), (None, "the", 7)],
        "doc_id long, text string, n_tokens long",
    )
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(df).collect()}
    assert got[2] == got[3] == (0, 0)
    assert got[4][0] == 50_000 and got[4][1] == 50_000 * got[None][1] + 1  # the space at its end
    assert got[1][0] == 3 and got[1][1] >= 3
    assert count_tokens(df.limit(0)).collect() == []


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_piece_scores_are_probabilities(spark, model):
    texts = spark.createDataFrame([("the cat and the dog",), (None,), ("",)], "text string")
    for df in (texts, texts.limit(0)):
        scores = token_counts.piece_scores(df, model)
        assert abs(sum(map(math.exp, scores.values())) - 1) < 1e-6
    scores = token_counts.piece_scores(texts, model)
    assert max(scores, key=scores.get) == SPACE + "the"


def test_close_to_the_vocabulary_itself(spark, sf001, model):
    """White space counts, and the most probable split mostly has as many pieces as the merges give."""
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r.n_tokens for r in count_tokens(documents).collect()}
    own = SentencePieceProcessor(model_proto=model)
    want = {i: len(own.encode(t or "")) for i, t in documents.collect()}
    assert found.keys() == want.keys()
    off = sorted(abs(found[i] - n) / max(n, 1) for i, n in want.items())
    assert off[len(off) // 2] < 0.01 and abs(sum(found.values()) / sum(want.values()) - 1) < 0.01
