"""Profiles of the measurement table and of the prediction history.

Each function reads a table folder and returns one profile table; ``profile_table``
bundles all of them (and the label views when a label is given) in one long table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import MEASUREMENT_FEATURES
from vitalspark.operators import profile as prof
from vitalspark.session import read_table

HISTORY_FEATURES = ["BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness", "Glucose"]


def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts and, per column, type, present and missing values."""
    return prof.column_profile(_measurements(spark, root))


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns with gaps, with missing count and percent, most missing first."""
    return prof.missing_report(_measurements(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Exact numeric summary of the eight measurement features."""
    return prof.describe_numeric(_measurements(spark, root), MEASUREMENT_FEATURES)


def describe_numeric_approx(spark: SparkSession, root: str, eps: float = 0.01) -> DataFrame:
    """The numeric summary with quartiles within ``eps * count`` ranks, bounded memory."""
    return prof.describe_numeric_approx(_measurements(spark, root), MEASUREMENT_FEATURES, eps)


def histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts per feature, with the feature's mean and median."""
    return prof.histogram(_measurements(spark, root), MEASUREMENT_FEATURES, bins)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per feature."""
    return prof.box_stats(_measurements(spark, root), MEASUREMENT_FEATURES)


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every feature value outside its box fences, with its patient and time."""
    return prof.box_outliers(
        _measurements(spark, root), MEASUREMENT_FEATURES, ["patient_id", "event_timestamp"]
    )


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every feature pair over rows where both are present."""
    return prof.correlation_matrix(_measurements(spark, root), MEASUREMENT_FEATURES).drop(
        "pos_x", "pos_y"
    )


def top_correlations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest correlations below perfect, each pair once, signed."""
    matrix = prof.correlation_matrix(_measurements(spark, root), MEASUREMENT_FEATURES)
    return prof.top_correlations(matrix, k)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of each outcome label value."""
    return prof.class_balance(read_table(spark, root, "outcomes"), "Outcome")


def box_stats_by_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of each scored feature, separately per predicted class."""
    log = read_table(spark, root, "prediction_log")
    return prof.box_stats(log, HISTORY_FEATURES, group="prediction").select(
        "prediction", "column", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


# Box-plot statistics listed by the profile, in order.
BOX_ITEMS = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]


def profile_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    label: str | None = None,
    bins: int = 30,
) -> DataFrame:
    """All profile tables of ``df`` in one long table ``(section, column, item, value)``.

    Sections: ``info`` and ``missing`` per column; ``summary``, ``histogram``, ``box``
    and ``correlation`` per numeric column (less the label); and, with a label,
    ``class_balance`` and ``box_by_label``. ``item`` names the statistic (or bin, or
    partner column); ``value`` is a double.
    """
    from vitalspark.functions.columns import numeric_columns

    cols = list(columns) if columns is not None else numeric_columns(df, exclude=[label] if label else [])
    parts = []
    info = prof.column_profile(df)
    parts.append(
        info.select(
            F.lit("info").alias("section"),
            "column",
            F.explode(
                F.array(
                    F.struct(F.lit("n_rows").alias("item"), F.col("n_rows").cast("double").alias("value")),
                    F.struct(F.lit("n_non_null").alias("item"), F.col("n_non_null").cast("double").alias("value")),
                    F.struct(F.lit("n_null").alias("item"), F.col("n_null").cast("double").alias("value")),
                )
            ).alias("kv"),
        )
    )
    miss = prof.missing_report(df)
    parts.append(
        miss.select(
            F.lit("missing").alias("section"),
            "column",
            F.struct(F.lit("pct_missing").alias("item"), F.col("pct_missing").alias("value")).alias("kv"),
        )
    )
    summ = prof.describe_numeric(df, cols)
    stats = ["count", "mean", "std", "min", "q25", "median", "q75", "max", "n_missing", "pct_missing"]
    parts.append(
        summ.select(
            F.lit("summary").alias("section"),
            "column",
            F.explode(
                F.array(*[F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value")) for s in stats])
            ).alias("kv"),
        )
    )
    hist = prof.histogram(df, cols, bins)
    parts.append(
        hist.select(
            F.lit("histogram").alias("section"),
            "column",
            F.struct(
                F.format_string("bin %d [%s, %s]", "bin", "lower", "upper").alias("item"),
                F.col("n").cast("double").alias("value"),
            ).alias("kv"),
        )
    )
    box = prof.box_stats(df, cols)
    bstats = BOX_ITEMS
    parts.append(
        box.select(
            F.lit("box").alias("section"),
            "column",
            F.explode(
                F.array(*[F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value")) for s in bstats])
            ).alias("kv"),
        )
    )
    corr = prof.correlation_matrix(df, cols)
    parts.append(
        corr.select(
            F.lit("correlation").alias("section"),
            F.col("column_x").alias("column"),
            F.struct(F.col("column_y").alias("item"), F.col("r").alias("value")).alias("kv"),
        )
    )
    if label is not None:
        parts.append(_label_sections(df, cols, label))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "column", F.col("kv.item").alias("item"), F.col("kv.value").alias("value"))


def _label_sections(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """The ``class_balance`` and ``box_by_label`` sections of a profile, with ``kv``."""
    bstats = BOX_ITEMS
    parts = []
    bal = prof.class_balance(df, label)
    parts.append(
        bal.select(
            F.lit("class_balance").alias("section"),
            F.lit(label).alias("column"),
            F.struct(F.col(label).cast("string").alias("item"), F.col("pct").alias("value")).alias("kv"),
        )
    )
    by = prof.box_stats(df, cols, group=label)
    parts.append(
        by.select(
            F.lit("box_by_label").alias("section"),
            "column",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.concat(F.lit(f"{label}="), F.col(label).cast("string"), F.lit(f":{s}")).alias("item"),
                            F.col(s).cast("double").alias("value"),
                        )
                        for s in ["n", *bstats]
                    ]
                )
            ).alias("kv"),
        )
    )
    return parts[0].unionByName(parts[1])


def profile_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Full profile of the measurements, with the label views over the training set.

    The label comes from the outcomes: each outcome row is joined point in time with
    the patient's newest measurement, so the label views compare features by outcome.
    """
    from vitalspark.plans.training import materialized_training_set

    base = profile_table(_measurements(spark, root), MEASUREMENT_FEATURES)
    # The label views read the training set several times (box statistics take two
    # passes), so the point-in-time join behind it runs once and is checkpointed.
    labelled = materialized_training_set(spark, root).drop("patient_id", "event_timestamp")
    cols = [c for c in labelled.columns if c != "Outcome"]
    label_views = _label_sections(labelled, cols, "Outcome").select(
        "section", "column", F.col("kv.item").alias("item"), F.col("kv.value").alias("value")
    )
    return base.unionByName(label_views)


# ---------------------------------------------------------------------------------
# DuckDB statements that state the same results, one per profile table.

_M = MEASUREMENT_FEATURES
_CLEAN = (
    "(SELECT patient_id, event_timestamp, created, "
    + ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in ("BMI", "DiabetesPedigreeFunction") else c
        for c in _M
    )
    + " FROM measurements)"
)
_ALL = ["patient_id", "event_timestamp", "created", *_M]
_TYPES = {c: ("double" if c in ("BMI", "DiabetesPedigreeFunction") else "bigint") for c in _M}
_TYPES.update(patient_id="bigint", event_timestamp="timestamp_ntz", created="timestamp_ntz")

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES[c]}' AS data_type, count(*) AS n_rows, 11 AS n_columns, "
    f"count({c}) AS n_non_null, count(*) - count({c}) AS n_null FROM {_CLEAN}"
    for c in _ALL
)

MISSING_REPORT_SQL = f"""
SELECT "column", n_null AS n_missing, 100.0 * n_null / n_rows AS pct_missing,
       row_number() OVER (ORDER BY n_null DESC, "column") AS rank
FROM ({COLUMN_PROFILE_SQL}) WHERE n_null > 0
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max, count(*) - count({c}) AS n_missing, "
    f"100.0 * (count(*) - count({c})) / count(*) AS pct_missing FROM {_CLEAN}"
    for c in _M
)

HISTOGRAM_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT {c}::DOUBLE AS x FROM {_CLEAN} WHERE {c} IS NOT NULL),
  s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
               avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM v HAVING count(*) > 0),
  b AS (SELECT least(29, floor((x - lo) / ((hi - lo) / 30)))::INTEGER AS bin FROM v, s),
  c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
  SELECT '{c}' AS "column", g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 30 AS lower,
         lo + g.bin * (hi - lo) / 30 + (hi - lo) / 30 AS upper, coalesce(c.n, 0) AS n, mean, median
  FROM s, (SELECT range AS bin FROM range(30)) g LEFT JOIN c ON c.bin = g.bin)"""
    for c in _M
)


def _box_sql(c: str, source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    on = f" AND v.{group} IS NOT DISTINCT FROM q.{group}" if group else ""
    gsel = f"q.{group}, " if group else ""
    return f"""SELECT * FROM (
  WITH v AS (SELECT {g}{c}::DOUBLE AS x FROM {source}),
  q AS (SELECT {g}count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM v {'GROUP BY ' + group if group else ''})
  SELECT {gsel}'{c}' AS "column", q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
         q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
         min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
         count(v.x) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1))
           AS n_outliers
  FROM q LEFT JOIN v ON TRUE{on}
  GROUP BY ALL)"""


BOX_STATS_SQL = " UNION ALL ".join(_box_sql(c, _CLEAN, None) for c in _M)

BOX_OUTLIERS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", m.patient_id, m.event_timestamp, m.{c}::DOUBLE AS value
FROM {_CLEAN} m, (SELECT lower_fence, upper_fence FROM ({_box_sql(c, _CLEAN, None)})) f
WHERE m.{c} < f.lower_fence OR m.{c} > f.upper_fence"""
    for c in _M
)

_PAIRS = [(x, y) for i, x in enumerate(_M) for y in _M[i + 1 :]]
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS column_x, '{y}' AS column_y, count(*) AS n_pairs,
  CASE WHEN count(*) >= 2 AND var_samp({x}) > 0 AND var_samp({y}) > 0
       THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END AS r
FROM {_CLEAN} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in _PAIRS
)

_POS = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_M))
TOP_CORRELATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(r) DESC, px, py)::INTEGER AS rank, column_x, column_y, r
FROM (SELECT *, CASE column_x {_POS} END AS px, CASE column_y {_POS} END AS py
      FROM ({CORRELATION_MATRIX_SQL}) WHERE r IS NOT NULL AND abs(r) < 1)
ORDER BY abs(r) DESC, px, py LIMIT 10
"""

CLASS_BALANCE_SQL = """
SELECT Outcome, count(*) AS n, round(100.0 * count(*) / (SELECT count(*) FROM outcomes), 2) AS pct
FROM outcomes WHERE Outcome IS NOT NULL GROUP BY Outcome
"""

_LOG_CLEAN = (
    "(SELECT prediction, "
    + ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in ("BMI", "DiabetesPedigreeFunction") else c
        for c in HISTORY_FEATURES
    )
    + " FROM prediction_log)"
)
BOX_STATS_BY_PREDICTION_SQL = " UNION ALL ".join(
    f"SELECT prediction, \"column\", n, q1, median, q3, lower_whisker, upper_whisker, n_outliers FROM ({_box_sql(c, _LOG_CLEAN, 'prediction')})"
    for c in HISTORY_FEATURES
)
