"""Benchmark items found in training texts: ranked retrieval first, then a check of the words.

Items form an inverted index with BM25 weights, each item's divided by the score it gives
itself. Every text is cut into overlapping passages, each long enough to hold a whole item, and
every passage is a query. Upper bounds, first of terms over all items and then of terms over
blocks of items, rule out what can't reach the threshold; the rest is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import PUNCTUATION, RollingHash, mix, slices, text_bytes, word_spans

#: BM25: how fast repeats of a term saturate, and how much long items are damped.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Share of an item's shingles that a passage must hold, and of those that reach into its answer.
OVERLAP, ANSWER = 0.8, 0.01
#: Items in one block, and bytes of items in one index; more items make more indexes.
BLOCK, INDEX_BYTES = 64, 8 << 20
SHINGLE = 5


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, without case and punctuation."""
    data, offsets = text_bytes(texts)
    starts, ends, text = word_spans(data, offsets, PUNCTUATION)
    return RollingHash(data, fold_case=True)(starts, ends), text


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        joined = mix(joined + words[i : i + len(joined)])
    return joined


def expand(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of ``keys``, and which key each belongs to."""
    counts = starts[keys + 1] - starts[keys]
    owner = np.repeat(np.arange(len(keys)), counts)
    return np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] + starts[keys][owner], owner


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, weights, len(found))


def least_score(weights: np.ndarray, lacking: int) -> float:
    """Least sum of weights over the words of an item of which ``lacking`` shingles are missing.

    A word is missing only with every shingle that covers it: one more for each further word
    from either end, and ``SHINGLE`` for the first one inside. The weight of a repeated word
    stands at one of its places.
    """
    lacking = min(lacking, len(weights))
    lost = lambda w: np.concatenate([[0.0], np.cumsum(w[:lacking])])
    head, tail, inside = lost(weights), lost(weights[::-1]), lost(np.sort(weights)[::-1])
    rest = lacking - np.add.outer(np.arange(lacking + 1), np.arange(lacking + 1))
    most = np.add.outer(head, tail) + inside[np.maximum(rest - SHINGLE + 1, 0)]
    return float(weights.sum() - most[rest >= 0].max())


class ItemIndex:
    """Inverted index of benchmark items with upper bounds per term and per block.

    Weights are such that every passage with the share ``overlap`` of an item's shingles scores 1
    or more for it.
    """

    def __init__(self, texts: list[str], overlap: float = OVERLAP):
        words, item = hashed_words(pa.array(texts, pa.string()))
        self.items = len(texts)
        length = np.bincount(item, minlength=self.items)
        self.longest = max(int(length.max(initial=0)), SHINGLE)
        self.terms, term_of_word = np.unique(words, return_inverse=True)
        pair, count = np.unique(term_of_word * self.items + item, return_counts=True)
        term, self.item = pair // self.items, pair % self.items
        holding = np.bincount(term, minlength=len(self.terms))[term]
        rarity = np.log1p((self.items - holding + 0.5) / (holding + 0.5))
        damped = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length[self.item] / max(len(words) / max(self.items, 1), 1))
        weight = rarity * count * (SATURATION + 1) / (count + damped)
        weight = weight / np.bincount(self.item, weight, self.items)[self.item]
        self.sizes = np.minimum(length, SHINGLE)
        ends = np.cumsum(length)
        first = np.unique(term_of_word * self.items + item, return_index=True)[1]
        placed = np.zeros(len(words))
        placed[first] = weight
        self.least = np.array([
            max(least_score(placed[e - n : e], int((1 - overlap) * (n - s + 1) + 1e-9)), 1e-6) for e, n, s in zip(ends, length, self.sizes, strict=True)
        ])
        self.weight = weight / self.least[self.item]
        bounds = np.arange(len(self.terms) + 1)
        self.starts = np.searchsorted(term, bounds)
        blocks = -(-self.items // BLOCK)
        key = term * blocks + self.item // BLOCK
        heads = np.flatnonzero(np.diff(key, prepend=-1))
        self.block = key[heads] % blocks
        self.block_most = np.maximum.reduceat(self.weight, heads) if len(heads) else self.weight
        self.block_starts = np.searchsorted(key[heads] // blocks, bounds)
        self.most = np.maximum.reduceat(self.weight, self.starts[:-1]) if len(self.terms) else self.weight

        self.shingles = [shingles(words[e - n : e], s) for e, n, s in zip(ends, length, self.sizes, strict=True)]
        # the answer is the last sentence; a shingle that reaches into it counts as its
        tails = pa.array([t.rstrip(" .!?\n").replace("\n", ". ").replace("? ", ". ").rpartition(". ")[2] for t in texts])
        self.answers = np.bincount(hashed_words(tails)[1], minlength=self.items)

    def candidates(self, words: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All passages and items whose score reaches the threshold: passage, item, score."""
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[place] == words
        pair = np.unique(passage[known] * len(self.terms) + place[known])
        passage, term = pair // len(self.terms), pair % len(self.terms)
        least = 1 - 1e-9
        near = np.bincount(passage, self.most[term])[passage] >= least if len(passage) else passage == 0
        passage, term = passage[near], term[near]

        blocks = -(-self.items // BLOCK)
        posting, owner = expand(term, self.block_starts)
        block, bound = summed(passage[owner] * blocks + self.block[posting], self.block_most[posting])
        block = block[bound >= least]
        near = np.isin(passage, block // blocks)
        passage, term = passage[near], term[near]
        posting, owner = expand(term, self.starts)
        near = np.isin(passage[owner] * blocks + self.item[posting] // BLOCK, block)
        posting, owner = posting[near], owner[near]
        found, score = summed(passage[owner] * self.items + self.item[posting], self.weight[posting])
        found, score = found[score >= least], score[score >= least]
        return found // self.items, found % self.items, score * self.least[found % self.items]

    def search(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float, float, float]]:
        """Best score and shares of words found, by text and item."""
        words, text = hashed_words(texts)
        if not len(words) or not len(self.terms):
            return {}
        first = np.searchsorted(text, np.arange(len(texts) + 1))
        step = (np.arange(len(words)) - first[text]) // self.longest
        base = np.concatenate([[0], np.cumsum(-(-np.diff(first) // self.longest))])
        number = base[text] + step
        # a passage holds two steps, so each word is in the one that begins with its step and the one before
        again = step > 0
        passages, items, scores = self.candidates(
            np.concatenate([words, words[again]]), np.concatenate([number, number[again] - 1])
        )
        out: dict[tuple[int, int], tuple[float, float, float, float]] = {}
        for passage, item, score in zip(passages.tolist(), items.tolist(), scores.tolist(), strict=True):
            doc = int(np.searchsorted(base, passage, "right")) - 1
            start = first[doc] + (passage - base[doc]) * self.longest
            near = words[start : min(start + 2 * self.longest, first[doc + 1])]
            there = np.isin(self.shingles[item], shingles(near, self.sizes[item]))
            answer = min(self.answers[item], len(there))
            parts = there[: len(there) - answer], there[len(there) - answer :]
            question, reply = (float(p.mean()) if len(p) else 1.0 for p in parts)
            out[doc, item] = max(out.get((doc, item), (0.0,)), (float(there.mean()), score, question, reply))
        return out


def find_items(
    df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", least: float = OVERLAP
) -> DataFrame:
    """Benchmark items contained in whole texts.

    Returns a row for each text and item found: ``key``, ``item``, ``overlap`` (share of the item's
    five-word shingles in one passage, at least ``least``), ``score`` (share of the item's own BM25
    score), and the overlap of its ``question`` and ``answer``, the last sentence. An item of whose
    answer nothing is there is no leak. Every other one with that overlap is found. Items without words
    and null texts match nothing; repeated items are reported each.

    Items are read in portions of ``INDEX_BYTES``, so what tasks get stays small for any number.
    """
    parts, ids, texts, size = [], [], [], 0
    kind = items.schema[item].dataType.simpleString()
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, `{item}` {kind}, overlap double, score double, question double, answer double"
    table = df.select(key, text)

    def portion() -> DataFrame:
        index = df.sparkSession.sparkContext.broadcast((ItemIndex(texts, least), ids))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search, names = index.value
            for batch in slices(batches, text):
                found = {k: v for k, v in search.search(batch.column(text)).items() if v[0] >= least and v[3] >= ANSWER}
                docs = batch.column(key).take(pa.array([d for d, _ in found], pa.int64()))
                values = np.array(list(found.values()), float).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array([names[i] for _, i in found], pa.int64()), *map(pa.array, values)],
                    [key, item, "overlap", "score", "question", "answer"],
                )

        return table.mapInArrow(run, schema)

    for row in items.filter(F.col(text).isNotNull()).select(item, text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= INDEX_BYTES:
            parts.append(portion())
            ids, texts, size = [], [], 0
    if texts or not parts:
        parts.append(portion())
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
