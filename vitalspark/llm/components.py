"""Connected components of links, without gathering any component in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.batches import mix

#: Links that a task joins at a time.
LINKS = 1 << 20


def local_components(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids of links (rows of two ids), and a number that ids of one component share."""
    ids, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    group = np.arange(len(ids))
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return ids, group
        low = np.minimum(x, y)
        np.minimum.at(group, x, low)
        np.minimum.at(group, y, low)
        while (group[group] != group).any():
            group = group[group]


def stars(links: DataFrame, step: int) -> DataFrame:
    """The same components with fewer links: every task joins its links, and leads each id to one
    ``hub`` of those it met. The hub comes first in an order shuffled by ``step``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def joined() -> pa.RecordBatch:
            ids, group = local_components(np.concatenate(held))
            rank = mix(ids.view(np.uint64) + mix(np.array([step + 1], np.uint64))).view(np.int64)
            order = np.lexsort((rank, group))
            first = np.flatnonzero(np.diff(group[order], prepend=-1))
            hub = order[np.repeat(first, np.diff(np.append(first, len(order))))]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[order], ids[hub], rank[hub])], ["id", "hub", "rank"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], 1))
            count += len(batch)
            if count >= LINKS:
                yield joined()
                held, count = [], 0
        if count:
            yield joined()

    return links.select("a", "b").mapInArrow(run, "id bigint, hub bigint, rank bigint")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id reachable from each linked id: ``id``, ``component``.

    ``links`` has the columns ``a`` and ``b``, in any direction and with repeats. In each round
    tasks join the links they hold, every id moves to the first of its hubs, and links are redrawn
    between where ids moved, until none is left. Rounds are kept below ``folder``.
    """
    spark, moves = links.sparkSession, []
    while True:
        path = f"{folder}/{len(moves)}"
        stars(links.filter("a <> b"), len(moves)).write.parquet(f"{path}-stars")
        drawn = spark.read.parquet(f"{path}-stars")
        if drawn.isEmpty():
            break
        drawn.groupBy("id").agg(F.min_by("hub", "rank").alias("to")).write.parquet(f"{path}-moves")
        moves.append(moved := spark.read.parquet(f"{path}-moves"))
        links = drawn.join(moved.toDF("id", "a"), "id").join(moved.toDF("hub", "b"), "hub").select("a", "b")
    if not moves:
        return spark.createDataFrame([], "id bigint, component bigint")
    ids = moves[0]
    for step in moves[1:]:
        ids = ids.join(step.toDF("to", "next"), "to", "left").select("id", F.coalesce("next", "to").alias("to"))
    least = ids.groupBy("to").agg(F.min("id").alias("component"))
    return ids.join(least, "to").select("id", "component")
