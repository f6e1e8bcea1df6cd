"""What new, late and corrected records changed in the training set between two dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import MEASUREMENT_FEATURES, TRAINING_FEATURES, typed_lit
from vitalspark.operators.asof import TimedRows, match_in_time
from vitalspark.session import job_folder, read_table

TWO_DAYS = dt.timedelta(days=2)
ENTRY = ["patient_id", "event_timestamp"]


def _set_name(known_at: dt.datetime) -> str:
    return known_at.strftime("%Y%m%dT%H%M%S_%f")


def save_known_training_sets(
    spark: SparkSession, root: str, dates: Sequence[dt.datetime], store: str, ttl: dt.timedelta = TWO_DAYS
) -> None:
    """Rebuild the training set as it was known at each of ``dates`` and save it below ``store``.

    A set has one entry for each patient and time that ``outcomes`` names up to its date. Features
    come from the newest measurement within ``ttl`` that was recorded by then. All sets are matched
    in one shuffle. A set saved before for the same date is replaced.
    """
    dates = sorted(set(dates))
    outcomes = read_table(spark, root, "outcomes")
    entries = outcomes.where(F.col("event_timestamp") <= typed_lit(dates[-1])).select(*ENTRY).distinct()
    measured = read_table(spark, root, "measurements")
    views = [
        TimedRows(
            measured.where(F.col("created") <= typed_lit(date)), "event_timestamp",
            {f"{f}_{i}": f for f in MEASUREMENT_FEATURES}, ttl, ["created"],
        )
        for i, date in enumerate(dates)
    ]
    sets = F.array(*(
        F.struct(
            F.lit(_set_name(date)).alias("known_at"), typed_lit(date).alias("_until"),
            *(F.col(f"{f}_{i}").alias(f) for f in TRAINING_FEATURES),
        )
        for i, date in enumerate(dates)
    ))
    rows = match_in_time(entries, views, ["patient_id"], "event_timestamp").select(*ENTRY, F.inline(sets))
    rows.where("event_timestamp <= _until").drop("_until").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("known_at").parquet(store)


def load_known_training_set(spark: SparkSession, store: str, date: dt.datetime) -> DataFrame:
    """The training set saved for ``date`` (empty when nothing was known by then)."""
    types = {"DiabetesPedigreeFunction": "double", "BMI": "double"}
    features = ", ".join(f"{f} {types.get(f, 'bigint')}" for f in TRAINING_FEATURES)
    saved = spark.read.schema(f"patient_id bigint, event_timestamp timestamp_ntz, {features}, known_at string").parquet(store)
    return saved.where(F.col("known_at") == _set_name(date)).drop("known_at")


def training_set_changes(
    spark: SparkSession,
    root: str,
    old: dt.datetime = dt.datetime(2025, 12, 1),
    new: dt.datetime = dt.datetime(2026, 1, 1),
    store: str | None = None,
) -> DataFrame:
    """Entries of the training set known at ``new`` that the one known at ``old`` lacks or holds
    with other features, to explain why two fits differ.

    Both sets are saved in ``store`` and can be loaded by their date. Labels aren't compared.
    """
    if new < old:
        raise ValueError("the new date lies before the old one")
    store = store or job_folder(spark, "known_training_sets")
    save_known_training_sets(spark, root, [old, new], store)
    before, after = (
        load_known_training_set(spark, store, date).withColumnsRenamed({f: f"{name}_{f}" for f in TRAINING_FEATURES})
        for date, name in ((old, "old"), (new, "new"))
    )
    both = after.join(before.withColumn("_known", F.lit(True)), ENTRY, "left")
    added = F.col("_known").isNull()
    differs = reduce(lambda a, b: a | b, (~F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}")) for f in TRAINING_FEATURES))
    return both.where(added | differs).select(
        *ENTRY, F.when(added, "added").otherwise("changed").alias("change"),
        *(f"{name}_{f}" for name in ("old", "new") for f in TRAINING_FEATURES),
    )


def _known_set_sql(date: str) -> str:
    clean = ", ".join(f"CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f} END AS {f}" for f in MEASUREMENT_FEATURES)
    newest = ", ".join(f"m.{c} DESC NULLS LAST" for c in ("event_timestamp", "created", *MEASUREMENT_FEATURES))
    return f"""
  SELECT o.patient_id, o.event_timestamp, {", ".join(f"m.{f}" for f in TRAINING_FEATURES)}
  FROM (SELECT DISTINCT patient_id, event_timestamp FROM outcomes WHERE event_timestamp <= TIMESTAMP '{date}') o
  LEFT JOIN (SELECT patient_id, event_timestamp, created, {clean} FROM measurements WHERE created <= TIMESTAMP '{date}') m
    ON m.patient_id = o.patient_id AND m.event_timestamp BETWEEN o.event_timestamp - INTERVAL 2 DAY AND o.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY o.patient_id, o.event_timestamp ORDER BY {newest}) = 1"""


TRAINING_SET_CHANGES_SQL = f"""
WITH a AS ({_known_set_sql("2025-12-01")}),
b AS ({_known_set_sql("2026-01-01")})
SELECT b.patient_id, b.event_timestamp, CASE WHEN a.patient_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       {", ".join(f"a.{f}" for f in TRAINING_FEATURES)}, {", ".join(f"b.{f}" for f in TRAINING_FEATURES)}
FROM b LEFT JOIN a ON a.patient_id = b.patient_id AND a.event_timestamp = b.event_timestamp
WHERE a.patient_id IS NULL OR {" OR ".join(f"a.{f} IS DISTINCT FROM b.{f}" for f in TRAINING_FEATURES)}
"""
