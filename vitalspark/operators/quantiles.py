"""Exact quantiles of many columns, found by rank over the whole cluster.

Equal values are counted first. The counted values are sorted by range partitions, and the number of
rows in the partitions before gives each value its ranks. Only the values at the wanted ranks
leave the executors, so no task or buffer ever holds a whole column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.session import checkpoint_root


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float], group: str | None = None
) -> dict[tuple[object, str], tuple[int, list[float] | None]]:
    """Number of values and quantiles of each column, by value of ``group`` and column.

    A quantile interpolates linearly at ``share * (count - 1)`` of the sorted values. NULL and NaN
    count as missing; a column without values has None instead of quantiles. Without ``group`` its
    place in the result is None.
    """
    checkpoint_root(df.sparkSession)
    of = F.col(group) if group else F.lit(None).cast("string")
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for i, c in enumerate(columns))))
    counted = (
        df.select(of.alias("of"), cells.alias("cell")).select("of", "cell.*")
        .where(F.col("value").isNull() | ~F.isnan("value")).groupBy("of", "column", "value").agg(F.count("value").alias("n"))
    )
    order = ["of", "column", "value"]
    # ranks below rely on the partitions, so they are fixed first
    placed = counted.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("of", "column", "part").agg(F.sum("n").alias("n")).collect()
    totals: dict[tuple[object, int], int] = defaultdict(int)
    before: dict[tuple[object, int, int], int] = {}
    for r in sorted(sizes, key=lambda r: r.part):
        before[r.of, r.column, r.part] = totals[r.of, r.column]
        totals[r.of, r.column] += r.n
    wanted = {}
    for (of_value, column), total in totals.items():
        for share in shares if total else ():
            at = share * (total - 1)
            for rank in {math.floor(at), math.ceil(at)}:
                part = max((p for (o, c, p), n in before.items() if (o, c) == (of_value, column) and n <= rank), default=0)
                wanted[of_value, column, rank] = part, rank - before[of_value, column, part]
    if not wanted:
        return {(o, columns[c]): (0, None) for o, c in totals}
    kind = df.schema[group].dataType.simpleString() if group else "string"
    ranks = df.sparkSession.createDataFrame(
        [(o, c, rank, part, inside) for (o, c, rank), (part, inside) in wanted.items()], f"of {kind}, column int, rank bigint, part int, inside bigint"
    )
    # a few ranks for each column and group
    near = placed.join(F.broadcast(ranks.select("part").distinct()), "part", "left_semi")
    through = F.sum("n").over(Window.partitionBy("part", "of", "column").orderBy("value"))
    ranked = near.where("n > 0").withColumn("through", through).alias("v")
    match = F.col("v.of").eqNullSafe(F.col("r.of")) & (F.col("v.column") == F.col("r.column")) & (F.col("v.part") == F.col("r.part"))
    match &= (F.col("inside") < F.col("through")) & (F.col("inside") >= F.col("through") - F.col("n"))
    found = {(r.of, r.column, r.rank): r.value for r in ranked.join(F.broadcast(ranks).alias("r"), match).select("v.of", "v.column", "rank", "value").collect()}

    def quantile(of_value: object, column: int, share: float) -> float:
        at = share * (totals[of_value, column] - 1)
        low, high = found[of_value, column, math.floor(at)], found[of_value, column, math.ceil(at)]
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    return {(o, columns[c]): (n, [quantile(o, c, s) for s in shares] if n else None) for (o, c), n in totals.items()}
