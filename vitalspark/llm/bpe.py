"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one possible last token. The table of last tokens is
filled from left to right: an automaton reports all vocabulary entries that end at a
position, and the one that may follow the prefix before it is the right one. Following the
table back from the end gives the ids, the same as applying all merges in order.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from vitalspark.llm.batches import slices

#: Marks the end of a word inside the tables; no mapped byte uses this character.
END = "\0"
#: Words, and stretches without white space, whose ids a worker keeps; beyond it the memory is
#: emptied and filled anew.
KEPT_WORDS = 400_000
#: Characters at which Python splits texts although they are not white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
FIELDS = "ids array<int>, decoded string"


def byte_letters() -> list[str]:
    """A visible character for each byte: its own where printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder for a vocabulary file whose words end in a suffix such as ``</w>``."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.added.items()}
        self.names = pa.array([self.tokens.get(i, "") for i in range(max(self.tokens) + 1)])
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.pairs: dict[tuple[int, int], int] = {}
        self.rank = dict.fromkeys(model["vocab"].values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = model["vocab"][left], model["vocab"][right]
            token = model["vocab"][left + right]
            self.pairs[pair], self.rank[token], self.parts[token] = rank, rank, pair
        self.endings = ahocorasick.Automaton()
        for text, token in model["vocab"].items():
            text = text.removesuffix(suffix) + END if text.endswith(suffix) else text
            self.endings.add_word(text, (len(text), token))
        self.endings.make_automaton()
        self.adjacent = lru_cache(1 << 18)(self._adjacent)
        self.reachable = lru_cache(None)(self._reachable)
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _adjacent(self, left: int, right: int, joined: int | None = None) -> bool:
        """Whether the merges leave ``left`` and ``right`` side by side.

        The merges that made both are undone, latest first. They stay apart unless at some
        moment the two pieces at the border could merge before either was absorbed.
        ``joined`` is the rank of their own merge when testing a token against its parts.
        """
        left_until = right_until = len(self.pairs) if joined is None else joined
        while True:
            rank = self.pairs.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank != joined:
                return False
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.parts[left][1]
            elif right in self.parts:
                right_until, right = self.rank[right], self.parts[right][0]
            else:
                return True

    def _reachable(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return (
            self.reachable(left)
            and self.reachable(right)
            and self._adjacent(left, right, self.rank[token])
        )

    def word(self, text: str) -> list[int]:
        """Ids of one word, given in mapped bytes."""
        last: list[int | None] = [None] * (len(text) + 2)
        size = [0] * (len(text) + 2)
        adjacent, reachable = self.adjacent, self.reachable
        for end, (length, token) in self.endings.iter(text + END):
            before = end + 1 - length
            if before == 0:
                fits = reachable(token)
            else:
                fits = (left := last[before]) is not None and adjacent(left, token)
            if fits:
                last[end + 1], size[end + 1] = token, length
        ids, at = [], len(text) + 1
        while at:
            ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def piece(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a stretch without white space.

        Its words are kept too: they return with other case and other marks around them.
        """
        folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words, out = self.words, []
        if len(words) > KEPT_WORDS:
            words.clear()
        for word in self.pattern.findall(folded):
            ids = words.get(word)
            if ids is None:
                mapped = "".join(map(self.letters.__getitem__, word.encode()))
                ids = words[word] = array("i", self.word(mapped)).tobytes()
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a whole text."""
        known, out = self.known, []
        if len(known) > KEPT_WORDS:
            known.clear()
        for stretch in self.added_pattern.split(text) if "<" in text else [text]:
            if stretch in self.added:
                out.append(np.int32(self.added[stretch]).tobytes())
                continue
            split = regex.split(r"\p{White_Space}+", stretch) if SEPARATORS.search(stretch) else stretch.split()
            for piece in split:
                ids = known.get(piece)
                if ids is None:
                    ids = known[piece] = self.piece(piece)
                out.append(ids)
        return b"".join(out)


@lru_cache(1)
def load(spec: str) -> WordBpe:
    """The encoder of a vocabulary, built once in each worker process."""
    return WordBpe(spec)


def encode_batch(bpe: WordBpe, texts: pa.Array) -> pa.ListArray:
    rows = [bpe.encode(t) if t else b"" for t in texts.to_pylist()]
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), np.int32)))


def decode_batch(bpe: WordBpe, ids: pa.ListArray) -> pa.Array:
    """Token texts joined by one space, special tokens included."""
    parts = pa.ListArray.from_arrays(ids.offsets, bpe.names.take(ids.flatten()))
    return pc.binary_join(parts, " ")


def encode_texts(df: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Adds ``ids`` (array of int) and ``decoded`` (string) to the columns of ``df``; columns of
    these names are replaced. A null or empty text has no ids and decodes to the empty string.
    ``vocabulary`` is the path of a tokenizer file on the driver, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; tasks get its content.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    df = df.select([df[c] for c in df.columns if c not in ("ids", "decoded") or c == text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec.value)
        for batch in slices(batches, text):
            ids = encode_batch(bpe, batch.column(text))
            kept = [c for c in batch.schema.names if c not in ("ids", "decoded")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), ids, decode_batch(bpe, ids)],
                [*kept, "ids", "decoded"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in ("ids", "decoded")]
    return df.mapInArrow(run, ", ".join([*fields, FIELDS]))
