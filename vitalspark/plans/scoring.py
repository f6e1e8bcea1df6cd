"""Scoring jobs: resolve a model version, align features, score, and the daily batch
prediction with its history."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import all_present, typed_lit
from vitalspark.operators import model as mdl
from vitalspark.operators import registry as reg
from vitalspark.operators.latest import latest_in_range, rows_in_time_range
from vitalspark.operators.materialize import LatestValueStore
from vitalspark.operators.monitoring import history_stats
from vitalspark.plans.training import FIT_FEATURES, record_training_run, registered_models
from vitalspark.session import job_folder, read_table
from vitalspark.sources.store import PartitionedHistory

MODEL_NAME = "diabetes_classifier"
TWO_DAYS = dt.timedelta(days=2)


def latest_model_version(spark: SparkSession, root: str, pinned: str | None = None) -> DataFrame:
    """Per model name the version scoring uses: the greatest number, or ``pinned``."""
    registry = read_table(spark, root, "model_registry")
    if pinned is not None:
        reg.check_pinned(registry, pinned)
    return reg.latest_versions(registry, pinned)


LATEST_MODEL_VERSION_SQL = """
SELECT model_name, arg_max(version, TRY_CAST(trim(version) AS BIGINT)) AS version,
       max(TRY_CAST(trim(version) AS BIGINT)) AS version_number
FROM model_registry WHERE TRY_CAST(trim(version) AS BIGINT) IS NOT NULL GROUP BY model_name
"""


def align_features(
    spark: SparkSession, root: str, feature_names: Sequence[str] | None = None, use_model: bool = True
) -> DataFrame:
    """Measurement rows with exactly the model's features, in the model's order.

    Without a model list (``use_model=False`` and no ``feature_names``) all columns but
    the key and the two times are taken, sorted by name.
    """
    meas = read_table(spark, root, "measurements")
    if feature_names is None and use_model:
        feature_names = reg.model_feature_list(read_table(spark, root, "model_registry"), MODEL_NAME)
    return reg.align_features(meas, feature_names, exclude=["patient_id", "event_timestamp", "created"])


ALIGN_FEATURES_SQL = "SELECT BMI, DiabetesPedigreeFunction, Glucose, Insulin, SkinThickness FROM measurements"


def score_with_model(spark: SparkSession, root: str, version: str | int | None = None) -> DataFrame:
    """Class and class probabilities of every complete measurement row."""
    meas = read_table(spark, root, "measurements")
    model = reg.resolve_model(read_table(spark, root, "model_registry"), MODEL_NAME, version)
    scored = mdl.score(meas, model)
    return scored.select(
        "patient_id",
        "event_timestamp",
        "created",
        "prediction",
        "probability_class_0",
        "probability_class_1",
        "model_version",
    )


_ALL_FEATURES = [
    "Pregnancies",
    "Glucose",
    "BloodPressure",
    "SkinThickness",
    "Insulin",
    "BMI",
    "DiabetesPedigreeFunction",
    "Age",
]
_COEF = " + ".join(
    f"coalesce(m.coefficients[list_position(m.feature_names, '{f}')] * x.{f}, 0)" for f in _ALL_FEATURES
)
_COMPLETE = " AND ".join(
    f"(list_position(m.feature_names, '{f}') IS NULL OR (x.{f} IS NOT NULL AND NOT isnan(x.{f}::DOUBLE)))"
    for f in _ALL_FEATURES
)
SCORE_WITH_MODEL_SQL = f"""
WITH m AS (
  SELECT * FROM model_registry WHERE model_name = 'diabetes_classifier'
  QUALIFY row_number() OVER (ORDER BY TRY_CAST(trim(version) AS BIGINT) DESC) = 1),
s AS (
  SELECT x.patient_id, x.event_timestamp, x.created,
         1 / (1 + exp(-(m.intercept + {_COEF}))) AS p, CAST(m.version AS BIGINT) AS model_version
  FROM measurements x, m WHERE {_COMPLETE})
SELECT patient_id, event_timestamp, created, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction,
       1 - p AS probability_class_0, p AS probability_class_1, model_version
FROM s
"""


def batch_predict(
    spark: SparkSession,
    root: str,
    end: dt.datetime = dt.datetime(2026, 1, 1),
    n: int = 50,
    version: str | int | None = None,
    batch_id: str | None = None,
    prediction_time: dt.datetime | None = None,
    store: str | None = None,
    latest_store: str | None = None,
    history_store: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """The daily batch scoring job.

    1. Materialize the latest-value table up to ``end``. Of rows with equal times the one
       with the greatest feature values counts, compared in alphabetical order of the features.
    2. Take the ``n`` highest patient ids whose latest row is complete for the model
       (an error when there is none).
    3. Score them with the newest (or pinned) model version and stamp the batch with
       its id (``yyyyMMdd_HHmmss`` of the run clock unless given) and time.
    4. Write the batch as Parquet and as CSV with header, append it to the prediction
       history (a batch id already present is replaced) and report the history's size,
       batch count, first and last time and positive rate.

    Returns the scored batch. ``store`` holds the batch files; ``latest_store`` and
    ``history_store`` name an existing latest-value table and history to continue.
    ``models`` is the store of training jobs whose recorded versions may be used too.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    folder = store or job_folder(spark, "batch_predict")
    meas = read_table(spark, root, "measurements")
    model = reg.resolve_model(registered_models(spark, root, models), MODEL_NAME, version)
    model.require_coefficients()
    feats = list(model.feature_names)

    ties = ["created", *FIT_FEATURES]
    latest = LatestValueStore(
        spark,
        latest_store or f"{folder}/latest_values",
        ["patient_id"],
        "event_timestamp",
        ties,
        first_window=TWO_DAYS,
    )
    latest.materialize(meas, end)
    if latest.last_end() > end:  # the table has moved on: take the values as they stood
        table = latest_in_range(meas, ["patient_id"], "event_timestamp", ties, end - TWO_DAYS, end)
    else:
        table = rows_in_time_range(latest.read(), "event_timestamp", end - TWO_DAYS, end)
    chosen = table.where(all_present(table, feats)).orderBy(F.col("patient_id").desc()).limit(n)
    if not chosen.take(1):
        raise LookupError("no patient has complete latest values for the model's features")

    clock = prediction_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    bid = batch_id or clock.strftime("%Y%m%d_%H%M%S")
    scored = mdl.score(chosen.select("patient_id", *feats), model)
    batch = scored.select(
        "patient_id",
        *feats,
        "prediction",
        "probability_class_0",
        "probability_class_1",
        "model_version",
        F.lit(bid).alias("batch_id"),
        typed_lit(clock).alias("prediction_timestamp"),
    )
    batch_path = f"{folder}/batches/{bid}/{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(f"{batch_path}/parquet")
    stored = spark.read.parquet(f"{batch_path}/parquet")
    stored.write.mode("errorifexists").option("header", True).csv(f"{batch_path}/csv")

    history = PartitionedHistory(spark, history_store or f"{folder}/history")
    if history.read() is None:
        history.append(read_table(spark, root, "prediction_log"))
    history.append(stored)
    report = history_stats(history.read()).collect()[0].asDict()
    spark.createDataFrame([report]).coalesce(1).write.mode("errorifexists").json(f"{batch_path}/history_report")
    return stored


def retrain_and_predict(
    spark: SparkSession, root: str, end: dt.datetime = dt.datetime(2026, 1, 1), n: int = 50, store: str | None = None
) -> DataFrame:
    """One production cycle: train, record the next model version, score the daily batch with it.

    ``store`` keeps models, latest values and history, so that the next cycle goes on from there.
    """
    folder = store or job_folder(spark, "cycle")
    version = record_training_run(spark, root, folder).first()["version"]
    batch = batch_predict(spark, root, end, n, version, store=folder, models=folder)
    return batch.select(
        "patient_id", *FIT_FEATURES, "prediction", "probability_class_0", "probability_class_1", "model_version"
    )
