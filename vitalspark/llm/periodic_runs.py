"""Stretches of words that repeat with a fixed period, and texts without the repetitions.

A run is a stretch of consecutive words in which words one period apart are equal, as long as
it can be. Only runs of at least ``TURNS`` periods and ``SHORTEST`` words count. Every word of
such a run occurs at least ``TURNS`` times in it, so a word that is rarer in its segment lies in
no run and splits the segment. Splitting goes on until no segment holds a rare word; in prose
almost nothing is left then. What is left is compared with itself at each lag that can be a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalspark.llm.batches import slices

TURNS = 4
SHORTEST = 6
Run = tuple[int, int, int]


def long_segments(place: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Number anew the stretches of neighbouring places within old segments; -1 if too short."""
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(segment) != 0)
    number = np.cumsum(new) - 1
    return np.where(np.bincount(number)[number] >= SHORTEST, number, -1) if len(place) else number


def split_at_rare(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the segments of ``words`` that are left when no more can be split.

    ``text`` is the text number of each word, ascending.
    """
    place = np.arange(len(words))
    segment = long_segments(place, text)
    kinds = int(words.max(initial=0)) + 1
    while len(place := place[segment >= 0]):
        segment = segment[segment >= 0]
        _, which, count = np.unique(segment * kinds + words[place], return_inverse=True, return_counts=True)
        common = count[which] >= TURNS
        split = np.zeros(segment[-1] + 1, bool)
        split[segment[~common]] = True
        whole = place[~split[segment]]
        edges = np.flatnonzero(np.diff(segment[~split[segment]])) + 1
        for part in np.split(whole, edges) if len(whole) else ():
            yield int(part[0]), int(part[-1]) + 1
        again = common & split[segment]
        place = place[again]
        segment = long_segments(place, segment[again])


def stretches(flags: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the longest stretches of true flags with at least ``least`` of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    yield from zip(starts[long].tolist(), ends[long].tolist())


def runs_in(words: np.ndarray) -> list[Run]:
    """All runs of a segment as (start, length, period).

    Lags are tried in groups from ``size`` to twice that. In a run with such a period, some block of
    ``size`` words that starts at a multiple of ``size`` is equal to the block one lag later, so
    other lags are skipped. So are blocks inside a run of a shorter period, which say nothing new.
    """
    found: dict[tuple[int, int], int] = {}
    names, size, count = words, 1, len(words)
    while TURNS * size <= count:
        starts = np.arange(0, len(names), size)
        lags = np.arange(size, min(2 * size, count // TURNS + 1))
        reach = np.zeros(count, np.int64)
        for start, end in found:
            reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)[starts]
        later = starts[:, None] + lags
        inside = later < len(names)
        same = inside & (names[starts][:, None] == names[np.where(inside, later, 0)])
        same &= later + size > reach[:, None]
        for lag in lags[same.any(axis=0)].tolist():
            for start, end in stretches(words[:-lag] == words[lag:], max(SHORTEST, TURNS * lag) - lag):
                found.setdefault((start, end + lag), lag)
        if len(names) <= size:
            break
        _, names = np.unique(names[:-size] * (int(names.max()) + 1) + names[size:], return_inverse=True)
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse_texts(texts: list[bytes]) -> tuple[list[list[Run]], list[bytes]]:
    """Runs of each text, and its words without those that repeat earlier ones of their run."""
    split = [t.split() for t in texts]  # at the six ASCII characters of white space
    sizes = np.array([len(s) for s in split], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    words = pa.array([w for s in split for w in s], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs: list[list[Run]] = [[] for _ in texts]
    for start, end in split_at_rare(words, np.repeat(np.arange(len(texts)), sizes)):
        text = int(np.searchsorted(first, start, "right")) - 1
        runs[text] += [(start - int(first[text]) + s, length, period) for s, length, period in runs_in(words[start:end])]
    collapsed = []
    for kept, found in zip(split, runs):
        found.sort()
        if found:
            dropped = np.zeros(len(kept), bool)
            for start, length, period in found:
                dropped[start + period : start + length] = True
            kept = [kept[i] for i in np.flatnonzero(~dropped).tolist()]
        collapsed.append(b" ".join(kept))
    return runs, collapsed


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of every whole text: ``key``, ``runs``, ``collapsed``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists all runs with
    ``start``, ``length`` and ``period``, by start and then period. ``collapsed`` holds the words
    joined by single spaces, without those after the first period of any run. Null and empty
    texts have no runs and collapse to the empty string.
    """
    numbers = ("start", "length", "period")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            runs, collapsed = collapse_texts([t or b"" for t in batch.column(text).cast(pa.large_binary()).to_pylist()])
            flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
            offsets = np.concatenate([[0], np.cumsum([len(found) for found in runs])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], list(numbers)))
            yield pa.RecordBatch.from_arrays([batch.column(key), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])

    fields = ", ".join(f"{n}: bigint" for n in numbers)
    return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, runs array<struct<{fields}>>, collapsed string")
