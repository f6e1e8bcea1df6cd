"""Repeated passages removed from texts, found by merging Burrows-Wheeler transforms.

A window is a string of ``length`` bytes. The work goes in four steps:

1. Each window is named by its smallest hashed gram. Neighbouring windows mostly share it, so a
   text falls into runs of windows, and equal windows lie in runs of the same name.
2. Only runs whose name occurs more than once can repeat. Equal stretches of text under a name
   are found by 128-bit hashes and count once, at their first place. A stretch that is then alone
   under its name has only new windows. Text is sent only for the others.
3. The stretches of some names form shards. Each shard is sorted and transformed by itself; the
   transforms are then merged by refining their interleaving a few bytes at a time. When all
   ``length`` bytes are used, the borders that are left enclose equal windows, and the first of
   each is new.
4. In every text, the bytes covered by windows of repeated runs go, except new ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from vitalspark.llm.batches import RollingHash, slices, text_bytes
from vitalspark.llm.steps import written
from vitalspark.session import job_folder

LENGTH = 100
#: Bytes of the grams that name runs.
GRAM = 32
#: Bytes of text in one shard, and in all shards that are merged together.
SHARD_BYTES = 256 << 10
MERGE_BYTES = 1 << 20
POSITION_BITS = 26


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name: text number, name, first and last window, place of the gram.

    Places count from the start of the text.
    """
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 5
    starts = np.arange(len(data) - gram + 1)
    hashed = RollingHash(data)(starts, starts + gram)
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least = (hashed & ~mask) | (starts.astype(np.uint64) & mask)
    width, span = length - gram + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # places repeat every 2^26 bytes, which a window never spans
    windows = np.arange(count)
    low = (least & mask).astype(np.int64)
    place = windows + ((low - windows) & int(mask))
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    inside = np.cumsum(crossing)[:count] == 0
    change = np.flatnonzero((place[1:] != place[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [count]]) - 1
    first, last = first[inside[first]], last[inside[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    at = place[first]
    return text, hashed[at].view(np.int64), first - offsets[text], last - offsets[text], at - offsets[text]


def sort_shard(text: np.ndarray, length: int) -> np.ndarray:
    """Rotations of a shard in the order of their first ``length`` bytes."""
    rank = np.zeros(len(text), np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | np.roll(text, -i).astype(np.uint64)
    order, known = np.argsort(rank), 8
    while True:
        ordered = rank[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64)
        if known >= length or new[-1] == len(text) - 1:
            return order
        rank = np.empty_like(new)
        rank[order] = new
        rank = (rank << np.uint64(32)) | np.roll(rank, -known)
        order, known = np.argsort(rank), 2 * known


def preceding(shards: list[np.ndarray]) -> tuple[int, list[np.ndarray]]:
    """The few bytes before each place of the shards, as numbers in the order of the bytes.

    Takes as many bytes (4, 2 or 1) as give numbers of 16 bits.
    """
    for size in (4, 2, 1):
        joined = np.zeros(sum(len(s) for s in shards), np.uint32)
        for i in range(size, 0, -1):
            joined = (joined << np.uint32(8)) | np.concatenate([np.roll(s, i) for s in shards])
        kinds, number = np.unique(joined, return_inverse=True)
        if len(kinds) <= 1 << 16:
            break
    return size, np.split(number.astype(np.uint16), np.cumsum([len(s) for s in shards])[:-1])


def merge_transforms(transforms: list[np.ndarray], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards: the shard of each merged rotation, and a number that rotations
    share if the bytes of all steps are equal.

    A transform lists what precedes each rotation of a shard. Each step has all rotations in the
    order of some first bytes. What precedes them gives the order by more, as a stable sort by it
    keeps the order of what follows.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.int16), [len(t) for t in transforms])
    group = np.zeros(len(shard), np.int32)
    letters = np.concatenate(transforms)
    ordered = np.sort(letters)
    unlike = ordered[1:] != ordered[:-1]
    before = np.empty_like(letters)
    fresh = np.zeros(len(shard), bool)
    for _ in range(steps):
        before[np.argsort(shard, kind="stable")] = letters
        order = np.argsort(before, kind="stable")
        shard, group = shard[order], group[order]
        fresh[1:] = (group[1:] != group[:-1]) | unlike
        group = np.cumsum(fresh, dtype=np.int32)
    return shard, group


def first_windows(stretches: list[bytes], docs: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the stretches are new: text id, first and last place of each run.

    ``docs`` and ``firsts`` say where each stretch begins.
    """
    sizes = np.array([len(s) + 1 for s in stretches])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8)
    part = begins // SHARD_BYTES
    cuts = [*begins[np.flatnonzero(np.diff(part, prepend=-1))], len(data)]
    shards = [data[a:b] for a, b in zip(cuts, cuts[1:])]
    orders = [sort_shard(s, length) for s in shards]
    size, letters = preceding(shards)
    shard, group = merge_transforms([s[order] for s, order in zip(letters, orders)], length // size)
    place = np.empty(len(data), np.int64)
    for k, order in enumerate(orders):
        place[shard == k] = order + cuts[k]

    owner = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(data)) - begins[owner]
    whole = offset <= sizes[owner] - 1 - length
    keep = whole[place]
    place, group = place[keep], group[keep]
    rank = np.unique(docs, return_inverse=True)[1].reshape(-1)
    age = (rank[owner[place]].astype(np.int64) << 40) | (firsts[owner[place]] + offset[place])
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    oldest = np.repeat(np.minimum.reduceat(age, heads), np.diff(np.append(heads, len(group))))
    new = np.sort(place[age == oldest])
    breaks = np.flatnonzero((np.diff(new, prepend=-2) != 1) | (np.diff(owner[new], prepend=-1) != 0))
    ends = np.append(breaks[1:], len(new)) - 1
    stretch = owner[new[breaks]]
    return np.stack([docs[stretch], firsts[stretch] + offset[new[breaks]], firsts[stretch] + offset[new[ends]]])


def named_runs(texts: DataFrame) -> DataFrame:
    """Runs of windows of each text (``doc``, ``text``): ``doc``, ``name`` and ``run``, which packs the
    first window, the number of further ones and the distance to the gram.

    ``low`` and ``high`` are hashes of the stretch of text that a run covers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            number, name, first, last, at = window_runs(data, offsets, LENGTH, GRAM)
            begin, end = offsets[number] + first, offsets[number] + last + LENGTH
            found = {
                "doc": batch.column("doc").take(pa.array(number)), "name": name,
                "run": (first << 16) | ((last - first) << 8) | (at - first),
                # inverted bytes stand for other random numbers, so the second hash is independent
                "low": RollingHash(data)(begin, end).view(np.int64), "high": RollingHash(~data)(begin, end).view(np.int64),
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.values()], list(found))

    return texts.mapInArrow(run, "doc bigint, name bigint, run bigint, low bigint, high bigint")


def distinct_stretches(runs: DataFrame) -> DataFrame:
    """Equal stretches of one name once, at their first place: ``name``, ``doc``, ``run``."""
    place = F.expr("cast(doc as decimal(38, 0)) * 1099511627776 + (run >> 16)")
    first = runs.groupBy("name", "low", "high", F.expr("run & 65535").alias("shape")).agg(F.min(place).alias("place"))
    return first.selectExpr("name", "shape", "place", "cast(pmod(place, 1099511627776) as bigint) first").selectExpr(
        "name", "cast((place - first) div 1099511627776 as bigint) doc", "(first << 16) | shape run"
    )


def lone_stretches(distinct: DataFrame) -> DataFrame:
    """The stretch of each name that has only one: ``doc``, ``run``, which then are the least of the name."""
    names = distinct.groupBy("name").agg(F.count("*").alias("stretches"), F.min("doc").alias("doc"), F.min("run").alias("run"))
    return names.filter("stretches = 1").select("doc", "run")


def narrow(stretches: DataFrame, width: int) -> DataFrame:
    """Split stretches by the distance from window to gram, into classes of ``width`` distances.

    All windows of a class share more text around the gram, which gives the class its name. Equal
    windows stay together, and other stretches of a frequent gram part.
    """
    low = F.expr(f"(at - (length(stretch) - {LENGTH})) div {width}")
    classes = stretches.withColumn("class", F.explode(F.sequence(F.greatest(low, F.lit(0)), F.expr(f"at div {width}"))))
    begin = F.expr(f"greatest(0, at - (class * {width} + {width - 1}))")
    end = F.expr(f"least(length(stretch) - {LENGTH}, at - class * {width})")
    cut = classes.withColumns({"begin": begin.cast("int"), "end": end.cast("int")})
    common = F.expr(f"substring(stretch, at - class * {width} + 1, {LENGTH - width + 1})")
    return cut.select(
        F.xxhash64("name", "class", common).alias("name"),
        F.expr(f"substring(stretch, begin + 1, end - begin + {LENGTH})").alias("stretch"),
        F.expr("at - begin").cast("int").alias("at"),
        "doc",
        (F.col("first") + F.col("begin")).alias("first"),
    )


def earliest(stretches: DataFrame) -> DataFrame:
    """Equal stretches of one name once, at their first place."""
    place = F.expr("cast(doc as decimal(38, 0)) * 1099511627776 + first")
    return (
        stretches.groupBy("name", "stretch", "at")
        .agg(F.min(place).alias("place"))
        .selectExpr("name", "stretch", "at", "place", "cast(pmod(place, 1099511627776) as bigint) first")
        .selectExpr("name", "stretch", "at", "cast((place - first) div 1099511627776 as bigint) doc", "first")
    )


def find_new_windows(stretches: DataFrame, folder: str) -> DataFrame:
    """New windows among distinct stretches of text: ``doc``, ``first``, ``last``.

    Names with more text than one merge takes are split until their stretches are equal or few.
    """
    width, ready = LENGTH - GRAM + 1, []
    while True:
        stretches = written(stretches, f"{folder}/stretches-{width}")
        large = (
            stretches.groupBy("name").agg(F.sum(F.octet_length("stretch")).alias("size"))
            .filter(F.col("size") > MERGE_BYTES // 4)
        )
        if width == 1 or large.isEmpty():
            ready.append(stretches)
            break
        ready.append(stretches.join(large, "name", "left_anti"))
        width = (width + 1) // 2
        stretches = earliest(narrow(stretches.join(large, "name", "left_semi"), width))
    found = ready[0]
    for more in ready[1:]:
        found = found.unionByName(more)
    size = found.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
    merges = 1 + 2 * size // MERGE_BYTES

    def merge(group: pa.Table) -> pa.Table:
        _, number, count = np.unique(group.column("name").to_numpy(), return_inverse=True, return_counts=True)
        alone = count[number] == 1
        docs, firsts = (group.column(c).to_numpy() for c in ("doc", "first"))
        lasts = firsts + pc.binary_length(group.column("stretch")).to_numpy() - LENGTH
        found = np.stack([docs[alone], firsts[alone], lasts[alone]])
        if not alone.all():
            rows = group.column("stretch").filter(pa.array(~alone)).to_pylist()
            found = np.concatenate([found, first_windows(rows, docs[~alone], firsts[~alone], LENGTH)], axis=1)
        return pa.table([pa.array(c) for c in found], ["doc", "first", "last"])

    grouped = found.withColumn("merge", F.pmod("name", F.lit(merges))).select("merge", "name", "stretch", "doc", "first")
    return grouped.groupBy("merge").applyInArrow(merge, "doc bigint, first bigint, last bigint")


def removed_spans(size: int, runs: np.ndarray, new: np.ndarray, length: int) -> np.ndarray:
    """Start and end of the bytes that repeated windows cover.

    ``runs`` and ``new`` hold first and last windows; a window of a run goes unless it is new.
    """
    change = np.zeros(size + 2, np.int64)
    np.add.at(change, runs[:, 0], 1)
    np.add.at(change, runs[:, 1] + 1, -1)
    np.add.at(change, new[:, 0], -1)
    np.add.at(change, new[:, 1] + 1, 1)
    repeated = np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(repeated == 1), np.flatnonzero(repeated == -1) - 1 + length
    apart = starts[1:] > ends[:-1]
    return np.stack([starts[np.append(True, apart)], ends[np.append(apart, True)]], 1) if len(starts) else np.zeros((0, 2), int)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts earlier.

    Earlier is in a text of smaller ``key`` or nearer the start of the same one. Matches never
    cross texts. Returns ``key``, ``n_bytes``, ``kept`` (binary, the other bytes) and ``removed``
    (array of maximal runs with ``start`` and ``end``). Null counts as empty; texts shorter than
    ``LENGTH`` stay whole. Keys are distinct integers.

    With ``whole`` there are two more columns: ``row``, a struct of all columns of ``df`` but the
    text, and ``rest``, the text left. A character of which a part is removed goes whole from it.
    """
    folder = job_folder(df.sparkSession, "repeats")
    texts = df.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))

    same_name = F.count("*").over(Window.partitionBy("name"))
    runs = written(named_runs(texts).withColumn("runs", same_name).filter("runs > 1").drop("runs"), f"{folder}/runs")
    distinct = written(distinct_stretches(runs), f"{folder}/distinct")
    unlike = distinct.groupBy("name").count().filter("count > 1").select("name")
    settled = lone_stretches(distinct).selectExpr("doc", "run >> 16 first", "(run >> 16) + ((run >> 8) & 255) last")
    open_runs = distinct.join(unlike, "name", "left_semi").groupBy("doc").agg(F.collect_list("run").alias("runs"), F.collect_list("name").alias("names"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc, value, packed, names in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value = value.encode()
                for run, name in zip(packed, names, strict=True):
                    first, more, at = run >> 16, (run >> 8) & 255, run & 255
                    rows.append((name, value[first : first + more + LENGTH], at, doc, first))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64()))],
                    ["name", "stretch", "at", "doc", "first"],
                )

    stretches = texts.join(open_runs, "doc").select("doc", "text", "runs", "names").mapInArrow(
        cut, "name bigint, stretch binary, at int, doc bigint, first bigint"
    )
    new = written(find_new_windows(stretches, folder), f"{folder}/new").unionByName(settled)
    marks = runs.groupBy("doc").agg(F.collect_list("run").alias("runs")).join(
        new.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("new")), "doc", "left"
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, spans, sizes, rest = [], [], [], []
            for value, packed, fresh in zip(*(c.to_pylist() for c in batch.columns[1:4]), strict=True):
                value = (value or "").encode()
                packed = np.array(packed or [], np.int64)
                windows = np.stack([packed >> 16, (packed >> 16) + ((packed >> 8) & 255)], 1)
                fresh = np.array([(n["first"], n["last"]) for n in fresh or []], np.int64).reshape(-1, 2)
                gone = removed_spans(len(value), windows, fresh, LENGTH).tolist()
                edges = [0, *(x for span in gone for x in span), len(value)]
                parts = [value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept.append(b"".join(parts))
                rest.append("".join(p.decode(errors="ignore") for p in parts))
                spans.append([{"start": a, "end": b} for a, b in gone])
                sizes.append(len(value))
            struct = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            found = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, struct)]
            more = [batch.column("row"), pa.array(rest, pa.string())] if whole else []
            yield pa.RecordBatch.from_arrays([*found, *more], schema.names)

    schema = StructType().add("doc", LongType()).add("n_bytes", LongType()).add("kept", BinaryType())
    schema.add("removed", ArrayType(StructType().add("start", LongType()).add("end", LongType())))
    if whole:
        texts = df.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"), F.struct(*(c for c in df.columns if c != text)).alias("row"))
        schema.add(texts.schema["row"]).add("rest", StringType())
    given = ["doc", "text", "runs", "new", *(["row"] if whole else [])]
    return texts.join(marks, "doc", "left").select(given).mapInArrow(strip, schema).withColumnRenamed("doc", key)
