"""Table profile: column info, gaps, numeric summaries, histograms, box statistics and
correlations.

Every statistic over every column is computed in one wide ``agg`` per pass, so a
profile reads the table at most twice: once for counts, moments, quantiles and
correlations, and once more for what needs the first pass's results (bin edges, box
fences). Between the passes only a handful of numbers per column reach the driver; the
rows never do. A wide ``agg`` without grouping keys combines partial results on the
executors and moves one small buffer per task to the final step.

Exact quantiles are found by rank over the cluster (see ``quantiles``);
:func:`describe_numeric_approx` takes ``percentile_approx`` with bounded memory instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.columns import clean_nan, is_floating
from vitalspark.operators.quantiles import exact_quantiles


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _numeric(df: DataFrame, name: str) -> Column:
    return F.col(f"`{name}`").cast("double")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark SQL type name, row and column counts, present and
    missing values (NULL, and NaN in floating columns)."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)]
    one = df.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.lit(i).alias("position"),
                F.col(f"_m{i}").alias("n_null"),
            )
            for i, c in enumerate(names)
        ]
    )
    return one.select(F.col("_n").alias("n_rows"), F.explode(per_col).alias("c")).select(
        F.col("c.column").alias("column"),
        F.col("c.data_type").alias("data_type"),
        F.col("n_rows"),
        F.lit(len(names)).cast("int").alias("n_columns"),
        (F.col("n_rows") - F.col("c.n_null")).alias("n_non_null"),
        F.col("c.n_null").alias("n_null"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value, most missing first.

    ``rank`` is 1 for the most missing column, ties broken by name in binary order.
    The ranking window runs over the profile (one row per column), not over the data.
    """
    prof = column_profile(df).where(F.col("n_null") > 0)
    w = Window.orderBy(F.col("n_missing").desc(), F.col("_name_bytes"))
    return (
        prof.select(
            "column",
            F.col("n_null").alias("n_missing"),
            (F.lit(100.0) * F.col("n_null") / F.col("n_rows")).alias("pct_missing"),
            F.encode("column", "UTF-8").alias("_name_bytes"),
        )
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .drop("_name_bytes")
    )


def numeric_summary(
    df: DataFrame, columns: Sequence[str], accuracy: int | None = None
) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles, max and missing counts.

    NaN counts as missing. Quartiles interpolate linearly at ``p * (count - 1)`` of the
    sorted values (exact), or come from ``percentile_approx`` when ``accuracy`` is set.
    """
    clean = clean_nan(df.select(*[F.col(f"`{c}`") for c in columns]))
    shares = [0.25, 0.5, 0.75]
    exact = exact_quantiles(clean, columns, shares) if accuracy is None else {}

    def quartiles(c: str) -> Column:
        if accuracy is not None:
            return F.percentile_approx(_numeric(clean, c), shares, accuracy).cast("array<double>")
        found = exact.get((None, c), (0, None))[1] or [None] * 3
        return F.array(*(F.lit(q).cast("double") for q in found))

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = _numeric(clean, c)
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
            quartiles(c).alias(f"_q{i}"),
        ]
    one = clean.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"_n{i}").alias("count"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_std{i}").alias("std"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_q{i}")[0].alias("q25"),
                F.col(f"_q{i}")[1].alias("median"),
                F.col(f"_q{i}")[2].alias("q75"),
                F.col(f"_max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.col("_rows"), F.explode(per_col).alias("s")).select(
        "s.column",
        "s.count",
        "s.mean",
        F.when(F.col("s.count") >= 2, F.col("s.std")).alias("std"),
        "s.min",
        "s.q25",
        "s.median",
        "s.q75",
        "s.max",
        (F.col("_rows") - F.col("s.count")).alias("n_missing"),
        F.try_divide(F.lit(100.0) * (F.col("_rows") - F.col("s.count")), F.col("_rows")).alias("pct_missing"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact numeric summary (see :func:`numeric_summary`)."""
    return numeric_summary(df, columns)


def describe_numeric_approx(df: DataFrame, columns: Sequence[str], eps: float = 0.01) -> DataFrame:
    """Numeric summary whose quartiles may be off by ``eps * count`` ranks.

    ``percentile_approx`` keeps a bounded sketch per column (relative error
    ``1 / accuracy``), so memory no longer grows with the number of distinct values.
    Counts, moments and extremes stay exact.
    """
    accuracy = max(1, int(round(1.0 / eps)))
    return numeric_summary(df, columns, accuracy).withColumn("approx_eps", F.lit(float(eps)))


def _collect_by_column(df: DataFrame) -> dict[str, dict]:
    return {r["column"]: r.asDict() for r in df.collect()}


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column, with the column's mean and median.

    Bins span the column's min to max (the last bin closed); a constant column spans
    its value +- 0.5. Empty bins are listed with ``n`` 0; a column without values gives
    no rows. Two scans: one for min, max, mean and median, one for the counts.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    clean = clean_nan(df.select(*[F.col(f"`{c}`") for c in columns]))
    stats_rows = []
    aggs = []
    for i, c in enumerate(columns):
        x = _numeric(clean, c)
        aggs += [
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
            F.avg(x).alias(f"_mean{i}"),
        ]
    first = clean.agg(*aggs).collect()[0]
    medians = exact_quantiles(clean, columns, [0.5])
    for i, c in enumerate(columns):
        lo, hi = first[f"_lo{i}"], first[f"_hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        stats_rows.append((c, i, float(lo), float(hi), first[f"_mean{i}"], medians[None, c][1][0]))
    if not stats_rows:
        return df.sparkSession.createDataFrame(
            [], "column string, bin int, lower double, upper double, n bigint, mean double, median double"
        )
    # Bin index of every present value: one array element per column, exploded.
    cells = []
    for c, i, lo, hi, _, _ in stats_rows:
        width = (hi - lo) / bins
        x = _numeric(clean, c)
        b = F.least(F.lit(bins - 1), F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"))
        cells.append(F.when(x.isNotNull(), F.struct(F.lit(c).alias("column"), b.alias("bin"))))
    counts = (
        clean.select(F.explode(F.array(*cells)).alias("cell"))
        .where(F.col("cell").isNotNull())
        .groupBy("cell.column", "cell.bin")
        .count()
    )
    edges = df.sparkSession.createDataFrame(
        [
            (c, b, lo + b * (hi - lo) / bins, lo + b * (hi - lo) / bins + (hi - lo) / bins, mean, med)
            for c, _, lo, hi, mean, med in stats_rows
            for b in range(bins)
        ],
        "column string, bin int, lower double, upper double, mean double, median double",
    )
    return edges.join(counts, ["column", "bin"], "left").select(
        "column",
        "bin",
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "median",
    )


def _fence_map(values: dict[tuple, float]) -> Column:
    """A literal map from ``"group|column"`` to a number, for row-wise lookups."""
    items = []
    for (g, c), v in values.items():
        items += [F.lit(f"{g}|{c}"), F.lit(float(v))]
    if not items:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*items)


def box_stats(
    df: DataFrame, columns: Sequence[str], group: str | None = None, whisker: float = 1.5
) -> DataFrame:
    """Box-plot statistics per column (and per ``group`` value when given).

    q1, median and q3 interpolate linearly; the fences lie ``whisker * iqr`` beyond the
    quartiles; the whiskers are the furthest values inside the fences; ``n_outliers``
    counts values beyond them. A column without values gives ``n`` 0 and NULLs.
    """
    clean = clean_nan(df.select(*([group] if group else []), *[F.col(f"`{c}`") for c in columns]))
    quartiles = exact_quantiles(clean, columns, [0.25, 0.5, 0.75], group)
    fences: dict[tuple, tuple] = {}
    base_rows = []
    for g in sorted({g for g, _ in quartiles}, key=str) if group else [None]:
        for i, c in enumerate(columns):
            n, q = quartiles.get((g, c), (0, None))
            if q is None:
                base_rows.append((g, c, i, n, None, None, None, None, None, None))
                continue
            q1, med, q3 = (float(v) for v in q)
            iqr = q3 - q1
            lf, uf = q1 - whisker * iqr, q3 + whisker * iqr
            fences[(g, c)] = (lf, uf)
            base_rows.append((g, c, i, n, q1, med, q3, iqr, lf, uf))
    lower = _fence_map({k: v[0] for k, v in fences.items()})
    upper = _fence_map({k: v[1] for k, v in fences.items()})
    gkey = F.col(group).cast("string") if group else F.lit("None")
    aggs = []
    for i, c in enumerate(columns):
        x = _numeric(clean, c)
        key = F.concat(F.coalesce(gkey, F.lit("None")), F.lit(f"|{c}"))
        lf, uf = lower[key], upper[key]
        aggs += [
            F.min(F.when(x >= lf, x)).alias(f"_lw{i}"),
            F.max(F.when(x <= uf, x)).alias(f"_uw{i}"),
            F.count_if((x < lf) | (x > uf)).alias(f"_o{i}"),
        ]
    second = (clean.groupBy(group).agg(*aggs) if group else clean.agg(*aggs)).collect()
    whiskers = {}
    for r in second:
        g = r[group] if group else None
        for i, c in enumerate(columns):
            whiskers[(g, c)] = (r[f"_lw{i}"], r[f"_uw{i}"], r[f"_o{i}"])
    out = []
    for g, c, i, n, q1, med, q3, iqr, lf, uf in base_rows:
        lw, uw, no = whiskers.get((g, c), (None, None, 0))
        if q1 is None:
            lw = uw = None
        out.append((g, c, i, int(n), q1, med, q3, iqr, lf, uf, lw, uw, int(no or 0)))
    gtype = clean.schema[group].dataType.simpleString() if group else "string"
    schema = (
        f"_group {gtype}, column string, _pos int, n bigint, q1 double, median double, q3 double, "
        "iqr double, lower_fence double, upper_fence double, lower_whisker double, "
        "upper_whisker double, n_outliers bigint"
    )
    res = df.sparkSession.createDataFrame(out, schema)
    if group:
        res = res.withColumnRenamed("_group", group)
    else:
        res = res.drop("_group")
    return res.drop("_pos")


def box_outliers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Each value outside its column's box fences, with the identifying columns of
    its row. One scan: every row explodes into (column, value) cells that are tested
    against literal fences."""
    stats = box_stats(df, columns, whisker=whisker).collect()
    fences = {(None, r.column): (r.lower_fence, r.upper_fence) for r in stats if r.lower_fence is not None}
    lower = _fence_map({k: v[0] for k, v in fences.items()})
    upper = _fence_map({k: v[1] for k, v in fences.items()})
    clean = clean_nan(df.select(*id_columns, *[F.col(f"`{c}`") for c in columns if c not in id_columns]))
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), _numeric(clean, c).alias("value")) for c in columns]
    )
    exploded = clean.select(*id_columns, F.explode(cells).alias("cell")).select(
        F.col("cell.column").alias("column"), *id_columns, F.col("cell.value").alias("value")
    )
    key = F.concat(F.lit("None|"), F.col("column"))
    return exploded.where(
        F.col("value").isNotNull() & ((F.col("value") < lower[key]) | (F.col("value") > upper[key]))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, over rows where both are present.

    Each row is unpivoted into one ``(pair, x, y)`` entry per column pair and one
    grouped aggregate computes, per pair, the pair count, the correlation and the
    pair-restricted variances. Partial aggregation runs before the shuffle, so only
    one small buffer per pair and task crosses the network, and the generated code
    stays the same size however many columns there are. ``r`` is NULL for fewer than
    two pairs or a column constant over them, and is clamped to [-1, 1].
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "column_x string, column_y string, n_pairs bigint, r double, pos_x int, pos_y int"
        )
    clean = clean_nan(df.select(*[F.col(f"`{c}`") for c in columns]))
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    _numeric(clean, columns[i]).cast("double").alias("x"),
                    _numeric(clean, columns[j]).cast("double").alias("y"),
                )
                for k, (i, j) in enumerate(pairs)
            ]
        )
    )
    long = clean.select(entries.alias("e")).select("e.k", "e.x", "e.y")
    x, y = F.col("x"), F.col("y")
    both = x.isNotNull() & y.isNotNull()
    stats = long.groupBy("k").agg(
        F.count_if(both).alias("n_pairs"),
        F.corr(x, y).alias("_r"),
        F.var_samp(F.when(both, x)).alias("_vx"),
        F.var_samp(F.when(both, y)).alias("_vy"),
    )

    def pick(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("k") + 1)

    r = F.when(
        (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r"))),
    )
    return stats.select(
        pick([columns[i] for i, _ in pairs]).alias("column_x"),
        pick([columns[j] for _, j in pairs]).alias("column_y"),
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        r.alias("r"),
        pick([i for i, _ in pairs]).cast("int").alias("pos_x"),
        pick([j for _, j in pairs]).cast("int").alias("pos_y"),
    )


def top_correlations(matrix: DataFrame, k: int = 10, both_orders: bool = False) -> DataFrame:
    """The ``k`` largest ``|r|`` below 1, signed, ties by column position.

    ``matrix`` is the output of :func:`correlation_matrix` (with its position
    columns). Each unordered pair appears once unless ``both_orders`` is set.
    """
    cand = matrix.where(F.col("r").isNotNull() & (F.abs(F.col("r")) < 1))
    if both_orders:
        cand = cand.unionByName(
            cand.select(
                F.col("column_y").alias("column_x"),
                F.col("column_x").alias("column_y"),
                "n_pairs",
                "r",
                F.col("pos_y").alias("pos_x"),
                F.col("pos_x").alias("pos_y"),
            )
        )
    top = cand.orderBy(F.abs(F.col("r")).desc(), "pos_x", "pos_y").limit(k)
    w = Window.orderBy(F.abs(F.col("r")).desc(), "pos_x", "pos_y")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_x", "column_y", "r"
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count and percent (2 decimals, of all rows, NULL labels included) per label
    value; a NULL label gets no row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col(label).isNotNull())
        .select(label, "n", F.round(F.lit(100.0) * F.col("n") / F.col("_total"), 2).alias("pct"))
    )
