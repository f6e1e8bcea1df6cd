"""Nearest neighbours with an inverted-list index and adaptive dimension scans.

Vectors are rotated at random, so that the first dimensions of a difference estimate its whole
length. Each probed list is scanned in blocks of dimensions, and a candidate is abandoned once a
test on its partial distance rules out that it is among the nearest.

How many lists a query must probe depends on how far the vectors cluster, and on their number. It is
measured on each table: some queries are compared with all vectors, which shows how many lists hold
their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors, by hashed id, on which the list centres are fitted.
SAMPLE = 20_000
#: Queries, by hashed id, whose true neighbours are searched among all vectors, and the share of
#: these neighbours that must lie in the probed lists.
TRIALS, SHARE = 200, 0.95
#: Vectors and queries of one list that one task compares.
PART = 4096
#: Dimensions read between two tests, and how many standard errors a test allows.
BLOCK, ERRORS = 16, 2.5


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` lists by k-means; a centre left empty stays where it was."""
    rng = np.random.default_rng(2)
    distinct = np.unique(sample, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = np.concatenate([distances(part, centres).argmin(1) for part in np.array_split(sample, 1 + len(sample) // PART)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def scan(query: np.ndarray, rotated: np.ndarray, limit: int) -> np.ndarray:
    """Rows of a list that may be among the ``limit`` nearest to a rotated query.

    The bar is the ``limit``-th distance among a first few rows read in full.
    """
    size = rotated.shape[1]
    first = ((rotated[: 4 * limit] - query) ** 2).sum(1)
    if len(rotated) <= 4 * limit:
        return np.arange(len(rotated))
    bar = np.partition(first, limit - 1)[limit - 1]
    alive, partial = np.arange(len(rotated)), np.zeros(len(rotated))
    for start in range(0, size, BLOCK):
        partial = partial + ((rotated[alive, start : start + BLOCK] - query[start : start + BLOCK]) ** 2).sum(1)
        read = min(start + BLOCK, size)
        slack = 1 + (ERRORS / np.sqrt(read) if read < size else 1e-9)
        near = partial <= bar * read / size * slack**2
        alive, partial = alive[near], partial[near]
    return alive


def lists_to_probe(base: DataFrame, asked: DataFrame, index: Broadcast, limit: int) -> int:
    """Lists, nearest centre first, that hold ``SHARE`` of the true neighbours of ``TRIALS`` queries."""
    trials = asked.orderBy(F.xxhash64("id")).limit(TRIALS).collect()
    if not trials:
        return 1
    turn, centres = index.value
    own, points = np.array([r.id for r in trials]), np.array([r.v for r in trials]) @ turn
    places = distances(points, centres).argsort(axis=1).argsort(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, centres = index.value
        far, place = np.full((len(own), limit), np.inf), np.zeros((len(own), limit), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), PART):
                part = batch.slice(start, PART)
                rows = part.column("v").flatten().to_numpy().reshape(-1, len(turn)) @ turn
                apart = distances(points, rows)
                apart[own[:, None] == part.column("id").to_numpy(zero_copy_only=False)] = np.inf
                far = np.hstack([far, apart])
                place = np.hstack([place, places[:, distances(rows, centres).argmin(1)]])
                best = np.argpartition(far, limit - 1, axis=1)[:, :limit]
                far, place = (np.take_along_axis(x, best, axis=1) for x in (far, place))
        trial, held = np.repeat(np.arange(len(own)), limit), np.isfinite(far).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(x[held]) for x in (trial, far.ravel(), place.ravel())], ["trial", "far", "place"])

    nearest = F.row_number().over(Window.partitionBy("trial").orderBy("far"))
    found = base.mapInArrow(run, "trial bigint, far double, place bigint").withColumn("n", nearest).filter(F.col("n") <= limit)
    counts = np.zeros(len(centres))
    for r in found.groupBy("place").count().collect():
        counts[r.place] = r["count"]
    return 1 + int(np.searchsorted(counts.cumsum(), SHARE * counts.sum()))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, limit: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``limit`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``key`` and ``vector``; a query's own key is no candidate. Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller key), ``key`` and ``score`` (the distance in
    double precision). Vectors that are null, zero, of another length than most, or that hold null
    or non-finite components take no part.

    The number of lists is the square root of the number of vectors, at most a tenth of the sample.
    Queries probe as many of them as ``lists_to_probe`` measures.
    Lists and queries of more than ``PART`` rows are split, so no task holds a whole large list.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    clean = lambda df: df.select(F.col(key).alias("id"), values.alias("v")).filter(
        F.forall("v", finite) & F.exists("v", lambda x: x != 0)
    )
    base, asked = clean(vectors), clean(queries)
    sizes = base.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        kind = vectors.schema[key].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    size, total = sizes
    base, asked = (d.filter(F.size("v") == size) for d in (base, asked))
    sample = np.array([r.v for r in base.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()])
    turn = rotation(size)
    centres = fit_centres(sample @ turn, max(1, min(round(total**0.5), len(sample) // 10)))
    index = vectors.sparkSession.sparkContext.broadcast((turn, centres))

    def place(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            turn, centres = index.value
            for batch in batches:
                for start in range(0, len(batch), PART):
                    part = batch.slice(start, PART)
                    rows = part.column("v").flatten().to_numpy().reshape(-1, size) @ turn
                    near = np.argpartition(distances(rows, centres), min(probes, len(centres)) - 1, axis=1)[:, :probes]
                    each = part.take(pa.array(np.repeat(np.arange(len(part)), near.shape[1])))
                    yield pa.RecordBatch.from_arrays([*each.columns, pa.array(near.ravel())], ["id", "v", "list"])

        return run

    kind = base.schema["id"].dataType.simpleString()
    placed = f"id {kind}, v array<double>, list bigint"
    lists, probed = base.mapInArrow(place(1), placed), asked.mapInArrow(place(lists_to_probe(base, asked, index, limit)), placed)
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / PART).alias(name))
    split = parts(lists, "list_parts").join(parts(probed, "query_parts"), "list")
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name))
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    where = ["list", "list_part", "query_part"]
    lists = lists.join(split, "list").select("id", "v", "list", own("list_parts").alias("list_part"), each("query_parts").alias("query_part"))
    probed = probed.join(split, "list").select("id", "v", "list", own("query_parts").alias("query_part"), each("list_parts").alias("list_part"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        turn, _ = index.value
        matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size)
        found = []
        if len(left) and len(right):
            ids, rows, asking, points = left.column("id").to_numpy(), matrix(left), right.column("id").to_numpy(), matrix(right)
            rotated, turned = rows @ turn, points @ turn
            for number, point, query in zip(asking, points, turned, strict=True):
                near = scan(query, rotated, limit + 1)
                near = near[ids[near] != number]
                exact = np.sqrt(((rows[near] - point) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:limit]
                found.append((np.full(len(best), number), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        types = [left.schema.field("id").type, left.schema.field("id").type, pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "id", "score"])

    found = lists.groupBy(where).cogroup(probed.groupBy(where)).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
