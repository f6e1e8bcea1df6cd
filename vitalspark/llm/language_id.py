"""Language of whole texts by prediction by partial matching over bytes.

Each language has a tree of byte contexts, up to ``ORDER`` bytes deep, with how often each byte
followed each context in texts of that language. A text costs a language as many bits as an
ideal coder with these fixed counts would write for it; the language with the fewest bits wins.
A byte that never followed a context costs an escape there, then its bits in the context one
byte shorter, down to 8 bits without any (escape method C, no exclusions).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import slices, text_bytes
from vitalspark.llm.steps import written
from vitalspark.session import job_folder

#: Longest context in bytes; a context and the byte after it must fit into 7 bytes.
ORDER = 4
#: A byte string stays in the tree of a language if it makes up at least one part in so many of
#: the language's bytes. No more than this many of one length can do so, which bounds the tree.
PARTS = 1_000_000
#: Bytes whose costs are added up at once, also within one long text.
BLOCK = 1 << 18
#: Counted strings that a task holds before it passes them on.
HELD = 2_000_000
#: Result for texts without letters.
UNDETERMINED = "und"


def last_bytes(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def windows(data: np.ndarray, offsets: np.ndarray, start: int, end: int) -> np.ndarray:
    """Every byte from ``start`` to ``end`` with the ``ORDER`` bytes before it, as one number.

    Bytes before the beginning of a text count as zero.
    """
    before = min(start, ORDER)
    part = np.concatenate([np.zeros(ORDER - before, np.uint8), data[start - before : end]]).astype(np.uint64)
    size = end - start
    found = np.zeros(size, np.uint64)
    for i in range(ORDER + 1):
        found = found << np.uint64(8) | part[i : i + size]
    for i in range(ORDER):
        place = offsets[:-1][offsets[:-1] + i < offsets[1:]] + i
        place = place[(place >= start) & (place < end)] - start
        found[place] &= last_bytes(i + 1)
    return found


class Places:
    """Finds the places of many numbers in a fixed array by hashing."""

    def __init__(self, values: np.ndarray):
        self.values, self.tables = values, []
        self.shift = np.uint64(64 - max(4, int(2 * len(values)).bit_length()))
        left = np.arange(len(values), dtype=np.int32)
        while len(left):
            slots = self.slots(values[left], len(self.tables))
            table = np.full(1 << 64 - int(self.shift), -1, np.int32)
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def slots(self, values: np.ndarray, table: int) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15 + 2 * table * 0x2545F4914F6CDD1D & (1 << 64) - 1)) >> self.shift

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, -1 for those that are not there."""
        found = np.full(len(values), -1, np.int32)
        left = np.arange(len(values))
        for number, table in enumerate(self.tables):
            place = table[self.slots(values[left], number)]
            right = (place >= 0) & (self.values[place] == values[left])
            found[left[right]] = place[right]
            left = left[~right & (place >= 0)]
        return found


class ContextTrees:
    """Bits that each language needs for each byte.

    ``counts`` holds, for each context length from 0, the strings of context and next byte in
    ascending order, and how often each stands in each language (one column per language).
    """

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages, self.levels = languages, []
        shorter = None
        for strings, seen in counts:
            contexts, first, of = np.unique(strings >> np.uint64(8), return_index=True, return_inverse=True)
            total = np.add.reduceat(seen, first)
            kinds = np.add.reduceat((seen > 0).astype(float), first)
            escape = np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1))
            if shorter is None:
                below = np.full(seen.shape, 8.0)
            else:
                size = len(self.levels)
                below = shorter[1][np.searchsorted(shorter[0], strings & last_bytes(size))]
            bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1)[of] / np.maximum(seen, 1)), escape[of] + below)
            self.levels.append((Places(strings), bits.astype(np.float32), Places(contexts), escape.astype(np.float32)))
            shorter = strings, bits

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each window, one column per language."""
        out = np.zeros((len(found), len(self.languages)), np.float32)
        left = np.arange(len(found))
        for size in range(len(self.levels), 0, -1):
            strings, bits, contexts, escape = self.levels[size - 1]
            wanted = found[left] & last_bytes(size)
            place = strings(wanted)
            known = place >= 0
            out[left[known]] += bits[place[known]]
            left = left[~known]
            place = contexts(wanted[~known] >> np.uint64(8))
            out[left[place >= 0]] += escape[place[place >= 0]]
        out[left] += 8
        return out

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Bits of each whole text, one column per language."""
        data, offsets = text_bytes(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(data), BLOCK):
            end = min(start + BLOCK, len(data))
            bits = self.bits(windows(data, offsets, start, end))
            text = np.searchsorted(offsets, np.arange(start, end), "right") - 1
            first = text[0]
            for i in range(len(self.languages)):
                found = np.bincount(text - first, bits[:, i])
                sums[first : first + len(found), i] += found
        return sums


def count_strings(labelled: DataFrame) -> DataFrame:
    """How often each string of ``ORDER`` + 1 bytes stands in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        held = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def batch() -> pa.RecordBatch:
            names = pa.array(list(numbers), pa.string())
            which = pa.array((held[0] >> np.uint64(8 * ORDER + 8)).astype(np.int64))
            strings = pa.array((held[0] & last_bytes(ORDER + 1)).astype(np.int64))
            return pa.RecordBatch.from_arrays([names.take(which), strings, pa.array(held[1])], ["lang", "string", "n"])

        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            number = np.array([numbers.setdefault(x, len(numbers)) for x in part.column("lang").to_pylist()], np.uint64)
            for start in range(0, len(data), 8 * BLOCK):
                end = min(start + 8 * BLOCK, len(data))
                text = np.repeat(number, np.diff(np.clip(offsets, start, end)))
                string, n = np.unique(windows(data, offsets, start, end) | text << np.uint64(8 * ORDER + 8), return_counts=True)
                both, place = np.unique(np.concatenate([held[0], string]), return_inverse=True)
                held = both, np.bincount(place, np.concatenate([held[1], n]), len(both)).astype(np.int64)
                if len(both) > HELD:
                    yield batch()
                    held = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(held[0]):
            yield batch()

    counted = labelled.mapInArrow(run, "lang string, string bigint, n bigint")
    return counted.groupBy("lang", "string").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame) -> ContextTrees:
    """Context trees of all languages, from all rows with ``text`` and ``lang``.

    What reaches the driver is bounded by ``PARTS`` for each language, whatever the size of
    the table. ``lang`` should name languages: the trees of all of them are held at once.
    """
    texts = labelled.filter("lang is not null and text <> ''").select(F.lower("text").alias("text"), "lang")
    folder = job_folder(labelled.sparkSession, "languages")
    counted = written(count_strings(texts), folder)
    ends = F.array(*(F.struct(F.lit(i).alias("size"), F.col("string").bitwiseAND((1 << 8 * i) - 1).alias("string")) for i in range(1, ORDER + 2)))
    by_size = counted.select("lang", "n", F.inline(ends)).groupBy("lang", "size", "string").agg(F.sum("n").alias("n"))
    # one row for each language
    total = F.broadcast(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    kept = by_size.join(total, "lang").filter(F.col("n") * PARTS >= F.col("total")).drop("total").toArrow()
    languages = sorted(set(kept["lang"].to_pylist()))
    language = np.searchsorted(languages, kept["lang"].to_pylist()) if languages else np.zeros(0, int)
    size, string, n = (kept[c].to_numpy() for c in ("size", "string", "n"))
    counts = []
    for i in range(1, ORDER + 2) if languages else ():
        of_size = size == i
        strings, place = np.unique(string[of_size].astype(np.uint64), return_inverse=True)
        seen = np.zeros((len(strings), len(languages)))
        seen[place, language[of_size]] = n[of_size]
        counts.append((strings, seen))
    return ContextTrees(languages, counts)


def identify_languages(df: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``key``, ``lang_pred``, ``score``.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are left out. ``lang_pred``
    is one of its languages, on equal bits the first in alphabetical order, and ``score`` its
    share among all languages by the probability of the text. Null and empty texts and those
    without a letter, and all texts if nothing was learned, are ``und`` with a score of 0.
    """
    trees = df.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trees.value
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in slices(batches, "text"):
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            if model.languages:
                bits = model.text_bits(batch.column("text"))
                least = bits.min(axis=1)
                best = np.where(lettered, bits.argmin(axis=1), best)
                score = np.where(lettered, 1 / np.exp2(least[:, None] - bits).sum(axis=1), score)
            yield pa.RecordBatch.from_arrays([batch.column("id"), names.take(pa.array(best)), pa.array(score)], [key, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    texts = df.select(F.col(key).alias("id"), F.lower(text).alias("text"), lettered.alias("lettered"))
    return texts.mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, lang_pred string, score double")
