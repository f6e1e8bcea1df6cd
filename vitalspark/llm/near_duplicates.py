"""Groups of near-duplicate texts by fast similarity sketching, banding and exact checks.

A sketch has a fixed number of bins. In each round every shingle is hashed to one bin and a bin
keeps the smallest value of the first round that reaches it; late rounds send all shingles to
one bin each, so every bin fills. Two sketches agree in a bin as often as the sets are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import RollingHash, mix, slices, text_bytes, word_spans
from vitalspark.llm.components import connected
from vitalspark.session import job_folder

#: Bands of equal bins that make two texts candidates. At a similarity of 0.8 one pair in
#: 150,000 shares no band.
BANDS, ROWS = 30, 5
#: Bins of a sketch. The first ones make the bands; all of them estimate similarities, for which
#: a few bits of each are kept.
BINS, BITS = 512, 4
SKETCH = (
    "doc bigint, n_shingles bigint, set_low bigint, set_high bigint, bands array<bigint>, bits array<bigint>"
)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Distinct hashed shingles of each text, sorted; a text of fewer words is one shingle."""
    starts, ends, text = word_spans(data, offsets)
    hashed = RollingHash(data, fold_case=True)(starts, ends)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    for a, b in zip(bounds, bounds[1:]):
        size = max(min(words, b - a), 1)
        joined = np.full(max(b - a - size + 1, 0), size, np.uint64)
        for i in range(size):
            joined = mix(joined + hashed[a + i : a + i + len(joined)])
        yield np.unique(joined)


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Value of every bin for a set with at least one shingle.

    A value begins with its round, so several rounds can be thrown at once.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    values = np.full(bins, empty)

    def throw(rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rounds = rounds.astype(np.uint64)[:, None]
        hashed = mix(shingles + np.uint64(0x9E3779B97F4A7C15) * (rounds + np.uint64(1)))
        return hashed % np.uint64(bins), (rounds << np.uint64(54)) | (hashed >> np.uint64(10))

    done, step = 0, 1 + 8 * bins // len(shingles)
    while done < bins and values.max() == empty:
        places, thrown = throw(np.arange(done, min(done + step, bins)))
        np.minimum.at(values, places.astype(np.intp).ravel(), thrown.ravel())
        done += step
    left = np.flatnonzero(values == empty)
    if len(left):
        values[left] = throw(bins + left)[1].min(1)
    return values


def sketch_texts(texts: DataFrame, words: int) -> DataFrame:
    """Size, identity, bands and bits of the shingle set of each text (``doc``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in slices(batches, "text"):
            rows = []
            for shingles in shingle_sets(*text_bytes(batch.column("text")), words):
                if not len(shingles):
                    rows.append((0, 0, 0, [], []))
                    continue
                values = sketch(shingles)
                bands = band
                for row in values[: BANDS * ROWS].reshape(BANDS, ROWS).T:
                    bands = mix(bands + row)
                planes = (mix(values) >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
                bits = np.packbits(planes.astype(np.uint8))
                same = shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)
                rows.append((len(shingles), *(int(s.view(np.int64)) for s in same), bands.view(np.int64), bits.view(np.int64)))
            size, low, high, bands, bits = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(c, pa.int64()) for c in (size, low, high)),
                 *(pa.array(c, pa.list_(pa.int64())) for c in (bands, bits))],
                ["doc", "n_shingles", "set_low", "set_high", "bands", "bits"],
            )

    return texts.mapInArrow(run, SKETCH)


def alike(x: str, y: str, percent: int) -> Column:
    """Whether the bits of two sketches leave a similarity of ``percent`` possible.

    Bins of such a pair differ at most as often as its sets do. The limit lies 5.3 standard
    deviations above that, which one pair in ten million exceeds.
    """
    words, share = BINS // 64, (1 - percent / 100) * (1 - 0.5**BITS)
    differ = F.lit(0)
    for i in range(words):
        planes = (F.get(x, F.lit(i + p * words)).bitwiseXOR(F.get(y, F.lit(i + p * words))) for p in range(BITS))
        differ += F.bit_count(reduce(Column.bitwiseOR, planes))
    return differ <= int(BINS * share + 5.3 * (BINS * share * (1 - share)) ** 0.5)


def full_sets(texts: DataFrame, words: int) -> DataFrame:
    """All hashed shingles of each text: ``doc``, ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(*text_bytes(batch.column("text")), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])

    return texts.mapInArrow(run, "doc bigint, shingles array<bigint>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    compared = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return compared.filter(F.col("shared") * 100 >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def around_cores(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the texts of each area (``area``, ``doc``, ``component``) relate to its core.

    The core holds the shingles of more than half of an area's texts. ``inner`` counts those that a
    text has. ``lacking`` is how many others it must share with any text that it is linked to, as the
    core alone gives them at most ``inner`` common ones. ``outer`` lists others, rarest first, of which
    two linked texts have one in common if they share any.
    """
    held = members.join(sets, "doc").withColumn("n", F.size("shingles"))
    entries = held.select("area", "doc", F.explode("shingles").alias("shingle"))
    areas = held.groupBy("area").agg(F.count("*").alias("members"), F.min("n").alias("least"))
    frequent = entries.groupBy("area", "shingle").agg(F.count("*").alias("texts")).join(areas, "area").select(
        "area", "shingle", "texts", (F.col("texts") * 2 > F.col("members")).alias("core")
    )
    counted = entries.join(frequent, ["area", "shingle"]).groupBy("doc").agg(
        F.count("*").alias("n"), F.count_if("core").alias("inner"),
        F.sort_array(F.collect_list(F.when(~F.col("core"), F.struct("texts", "shingle")))).alias("outer"),
    )
    smallest = F.greatest("least", F.ceil(F.col("n") * percent / 100))
    lacking = F.ceil((F.col("n") + smallest) * percent / (100 + percent)) - F.col("inner")
    taken = F.greatest(F.size("outer") + 1 - F.greatest("lacking", F.lit(1)), F.lit(0)).cast("int")
    return counted.join(members, "doc").join(areas, "area").withColumn("lacking", lacking).select(
        "area", "doc", "component", "n", "inner", "lacking",
        F.filter(F.slice("outer", F.lit(1), taken), lambda s: s.texts > 1).shingle.alias("outer"),
    )


def links_across(members: DataFrame, sets: DataFrame, compared: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) that join the components of each area, without comparing all its texts.

    Every text of another component is compared with the one nearest to the core. Two texts that are
    then still apart can only be linked if both hold most of the core or if they share a shingle
    outside it. ``compared`` has pairs that need no second look.
    """
    spark = members.sparkSession
    around_cores(members, sets, percent).write.parquet(f"{folder}/cores")
    texts = spark.read.parquet(f"{folder}/cores")
    nearest = F.max_by(F.struct("doc", "component"), F.struct(F.col("inner") * 2 - F.col("n"), "doc"))
    texts = texts.join(texts.groupBy("area").agg(nearest.alias("hub")), "area")
    apart = F.col("component") != F.col("hub.component")
    spokes = texts.filter(apart).select(F.least("hub.doc", "doc").alias("a"), F.greatest("hub.doc", "doc").alias("b"))
    confirm(spokes.join(compared, ["a", "b"], "left_anti"), sets, percent).write.parquet(f"{folder}/spokes")
    spokes = spark.read.parquet(f"{folder}/spokes")

    ends = spokes.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    reached = texts.join(ends, "doc").select("area", "component").distinct().withColumn("reached", F.lit(True))
    texts = texts.join(reached, ["area", "component"], "left").withColumn(
        "component", F.when(F.col("reached"), F.col("hub.component")).otherwise(F.col("component"))
    )
    central = texts.filter("lacking <= 0").select("area", "doc", "component", "n", "inner", apart.alias("apart"))
    x, y = central.filter("apart").alias("x"), central.alias("y")
    enough = F.least("x.inner", "y.inner") * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    by_core = x.join(y, (F.col("x.area") == F.col("y.area")) & (F.col("x.component") != F.col("y.component")) & enough)
    rare = texts.select("area", "doc", "component", F.explode("outer").alias("shingle"))
    x, y = rare.alias("x"), rare.alias("y")
    by_shingle = x.join(
        y, (F.col("x.area") == F.col("y.area")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
    )
    pair = F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")
    pairs = by_core.select(*pair).union(by_shingle.select(*pair)).distinct().join(compared, ["a", "b"], "left_anti")
    pairs.write.parquet(f"{folder}/across")
    return confirm(spark.read.parquet(f"{folder}/across"), sets, percent).union(spokes)


def group_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs between ASCII white space, with A-Z folded. Returns a row per text: ``key``,
    ``n_shingles``, ``component_id`` (smallest key reachable over links) and ``kept`` (true for
    that one). Null, empty and blank texts have no shingles and stay alone. Keys are distinct
    integers.

    Texts of equal sets count once. Each other one is compared with the first of every band it
    is in. Bands that still hold several groups form areas with the bands they share texts with, and
    links between the groups of an area are looked for by what its texts have in common.
    """
    spark, folder = df.sparkSession, job_folder(df.sparkSession, "near_duplicates")
    texts = df.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    sketch_texts(texts, words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    same = ["n_shingles", "set_low", "set_high"]
    first = sketches.filter("n_shingles > 0").groupBy(same).agg(F.min("doc").alias("first"))
    single = sketches.join(first.select(F.col("first").alias("doc")), "doc", "left_semi")

    entries = single.select(F.explode("bands").alias("band"), "doc")
    shared = entries.groupBy("band").agg(F.min("doc").alias("leader"), F.count("*").alias("texts")).filter("texts > 1")
    entries.join(shared.select("band", "leader"), "band").write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")

    full_sets(texts.join(bands.select("doc").distinct(), "doc", "left_semi"), words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    bits = sketches.select("doc", "bits")
    near = (
        bands.filter("leader <> doc").select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
        .join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b").filter(alike("x", "y", percent)).select("a", "b")
    )
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    confirm(near, sets, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    connected(links, f"{folder}/first").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    placed = bands.join(groups.withColumnRenamed("id", "doc"), "doc", "left").select(
        "band", "leader", "doc", F.coalesce("component", "doc").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    placed.join(mixed.select("band"), "band", "left_semi").write.parquet(f"{folder}/open")
    open_bands = spark.read.parquet(f"{folder}/open")
    areas = connected(open_bands.select(F.col("leader").alias("a"), F.col("doc").alias("b")), f"{folder}/areas").toDF("doc", "area")
    members = open_bands.select("doc", "component").distinct().join(areas, "doc")
    links_across(members, sets, near, percent, folder).write.parquet(f"{folder}/more")
    more = spark.read.parquet(f"{folder}/more")
    for end in ("a", "b"):
        more = more.join(groups.toDF(end, "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = connected(more, f"{folder}/second").toDF("component", "merged")

    placed = sketches.select("doc", *same).join(first, same, "left").select("doc", "n_shingles", F.coalesce("first", "doc").alias("id"))
    linked = placed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    component = F.coalesce("merged", "component")
    return linked.join(merged, "component", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept")
    )
