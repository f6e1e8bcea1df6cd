"""Token counts under a unigram vocabulary, computed once per shared word prefix.

Distinct words, with the spaces before them, are visited in sorted order, which walks their trie
depth first. The forward scores of a prefix (best log probability of any split into pieces, and
the pieces used) are kept while its words last, so a shared prefix is scored once.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitalspark.llm.batches import slices

#: Stands for a space in piece vocabularies.
SPACE = "▁"
#: Parts of a text that no piece crosses: words with the spaces before them, line breaks, other spaces.
PARTS = re.compile(r" *[^ \n]+|\n| +")
#: Parts whose counts a worker keeps; beyond it the memory is emptied and filled anew.
KEPT_PARTS = 400_000
#: Text bytes whose parts are put in one trie.
TRIE_BYTES = 8 << 20


def piece_counts(texts: DataFrame, model: bytes) -> dict[int, int]:
    """How often a piece model's own splits of a column of texts use each piece.

    Every task splits each distinct part of a slice once, and the sum has at most one row for each piece.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=shared.value)
        counts = np.zeros(processor.get_piece_size(), np.int64)
        for batch in slices(batches, "text", TRIE_BYTES):
            texts = batch.column("text").drop_null().to_pylist()
            parts = Counter(chain.from_iterable(PARTS.findall(" " + t) for t in texts if t))
            # the model puts a space first by itself; behind a line break a part stays as it is
            own = [len(p) > 1 and p[0] == " " for p in parts]
            ids = processor.encode([p[1:] if o else "\n" + p for p, o in zip(parts, own)], num_threads=1)
            ids = [i if o else i[2:] for i, o in zip(ids, own)]
            times = np.repeat(np.fromiter(parts.values(), np.int64, len(parts)), [len(i) for i in ids])
            counts += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), times, len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "times"])

    found = texts.toDF("text").mapInArrow(run, "piece bigint, times bigint")
    return dict(map(tuple, found.groupBy("piece").agg(F.sum("times")).collect()))


def piece_scores(texts: DataFrame, model: bytes) -> dict[str, float]:
    """Log probability of each piece of a sentencepiece model.

    Byte-pair models hold merge orders instead of probabilities. There a piece is as probable as
    it is frequent in ``texts``, a column of all texts; one never used counts as half a use.
    """
    processor = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    scores = {i: processor.get_score(i) for i in ids}
    if all(score == int(score) for score in scores.values()):
        times = piece_counts(texts, model)
        total = math.log(sum(times.get(i, 0.5) for i in ids))
        scores = {i: math.log(times.get(i, 0.5)) - total for i in ids}
    return {processor.id_to_piece(i): score for i, score in scores.items()}


class UnigramCounter:
    """Counts the pieces in the most probable split of parts of texts.

    Among splits of equal probability the one with fewer pieces counts. A character outside the
    vocabulary counts as its UTF-8 bytes, each less probable than any piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}

    def learn(self, parts: Iterable[str]) -> None:
        """Store the counts of new parts."""
        scores, longest = self.scores, self.longest
        previous = ""
        forward: list[tuple[float, int]] = [(0.0, 0)]
        for part in sorted(parts):
            marked = part.replace(" ", SPACE)
            shared, most = 0, min(len(previous), len(marked))
            while shared < most and previous[shared] == marked[shared]:
                shared += 1
            del forward[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                score, used = forward[end - 1]
                best = (score + size * self.byte_score, used - size)
                for start in range(max(0, end - longest), end):
                    piece = scores.get(marked[start:end])
                    if piece is not None:
                        score, used = forward[start]
                        best = max(best, (score + piece, used - 1))
                forward.append(best)
            self.known[part] = -forward[-1][1]
            previous = marked

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        split = [PARTS.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        return [len(t.split()) if t else 0 for t in texts], [sum(map(self.known.__getitem__, w)) for w in split]


@lru_cache(1)
def load(scores: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """The counter of a vocabulary, built once in each worker process."""
    return UnigramCounter(dict(scores))


def count_tokens(
    df: DataFrame, model_path: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Words and tokens of every whole text: ``key``, ``n_words``, ``n_tokens``.

    Words are separated by white space, which has tokens too. Null and empty texts count 0.
    ``model_path`` is a sentencepiece file on the driver, by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names; tasks get its pieces. If it has no probabilities, they are
    taken from all texts first.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        scores = df.sparkSession.sparkContext.broadcast(tuple(piece_scores(df.select(text), file.read()).items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(scores.value)
        for batch in slices(batches, text, TRIE_BYTES):
            words, tokens = counter.count(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                [key, "n_words", "n_tokens"],
            )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words bigint, n_tokens bigint")
