"""Score the days that the daily batch missed, as the batch would have done then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import MEASUREMENT_FEATURES, logistic, version_number
from vitalspark.operators.asof import MICROSECOND, ONE_DAY, interval
from vitalspark.operators.latest import latest_per_key, rows_in_time_range
from vitalspark.plans.scoring import MODEL_NAME
from vitalspark.plans.training import registered_models
from vitalspark.session import checkpoint_root, job_folder, read_table
from vitalspark.sources.store import PartitionedHistory

#: How old a patient's latest measurement may be, in days.
WINDOW_DAYS = 2
BATCH_COLUMNS = [
    "patient_id", "prediction", "probability_class_0", "probability_class_1", "prediction_timestamp", "batch_id", "model_version",
]


def missed_days(history: DataFrame, first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnights of the days from ``first`` to ``last`` on which ``history`` has no prediction."""
    start, end = (dt.datetime(d.year, d.month, d.day) for d in (first, last))
    made = rows_in_time_range(history, "prediction_timestamp", start, end + ONE_DAY - MICROSECOND)
    seen = {r.day for r in made.select(F.to_date("prediction_timestamp").alias("day")).distinct().collect()}
    days = (start + i * ONE_DAY for i in range((end - start).days + 1))
    return [day for day in days if day.date() not in seen]


def models_in_force(registry: DataFrame, days: list[dt.datetime]) -> DataFrame:
    """For each day the newest usable model registered by then; days without one are left out.

    ``weights`` has one entry for each measurement feature, NULL for those that the model doesn't use.
    The result has at most one row a day, so Spark can send it to all tasks.
    """
    usable = registry.where((F.col("model_name") == MODEL_NAME) & F.col("coefficients").isNotNull() & F.col("intercept").isNotNull())
    models = usable.withColumn("number", version_number(F.col("version"))).where("number is not null").select(
        "number", "registered_at", "feature_names", "coefficients", "intercept"
    ).collect()
    rows = []
    for day in days:
        model = max((m for m in models if m.registered_at <= day), key=lambda m: m.number, default=None)
        if model is None:
            continue
        weights = dict(zip(model.feature_names, model.coefficients, strict=True))
        if unknown := weights.keys() - set(MEASUREMENT_FEATURES):
            raise LookupError(f"model version {model.number} uses features that measurements lack: {', '.join(sorted(unknown))}")
        rows.append((day, day.strftime("%Y%m%d_%H%M%S"), model.number, model.intercept, [weights.get(f) for f in MEASUREMENT_FEATURES]))
    return registry.sparkSession.createDataFrame(
        rows, "prediction_timestamp timestamp_ntz, batch_id string, model_version bigint, intercept double, weights array<double>"
    )


def score_as_of_days(measurements: DataFrame, models: DataFrame) -> DataFrame:
    """Every patient whose latest measurement is complete for the model, as of each day of ``models``.

    A measurement serves the few midnights that follow it, so one aggregate finds the latest rows of
    all days together.
    """
    first, last = (models.select(f("prediction_timestamp")).scalar() for f in (F.min, F.max))
    time = F.col("event_timestamp")
    midnights = F.array(*(F.date_add(F.to_date(time), k).cast("timestamp_ntz") for k in range(WINDOW_DAYS + 1)))
    window = interval(WINDOW_DAYS * ONE_DAY)
    rows = (
        measurements.where((time >= first - window) & (time <= last))
        .select("patient_id", "event_timestamp", "created", *MEASUREMENT_FEATURES, F.explode(midnights).alias("prediction_timestamp"))
        .where((time <= F.col("prediction_timestamp")) & (time >= F.col("prediction_timestamp") - window))
        .join(models.select("prediction_timestamp"), "prediction_timestamp", "left_semi")
    )
    latest = latest_per_key(rows, ["prediction_timestamp", "patient_id"], ["event_timestamp", "created"])
    values = F.array(*(F.col(f).cast("double") for f in MEASUREMENT_FEATURES))
    # a feature that the model uses and the row lacks makes the sum NULL
    terms = F.zip_with("weights", values, lambda w, x: F.when(w.isNull(), 0.0).otherwise(w * x))
    used = {f: F.when(F.col("weights")[i].isNotNull(), F.col(f)) for i, f in enumerate(MEASUREMENT_FEATURES)}
    return (
        latest.join(models, "prediction_timestamp")
        .withColumn("probability_class_1", logistic(F.aggregate(terms, F.col("intercept"), lambda a, b: a + b)))
        .where("probability_class_1 is not null")
        .withColumns({
            "probability_class_0": 1 - F.col("probability_class_1"),
            "prediction": (F.col("probability_class_1") > 0.5).cast("bigint"),
        } | used)
        .select(*BATCH_COLUMNS, *MEASUREMENT_FEATURES)
    )


def backfill_missed_batches(
    spark: SparkSession,
    root: str,
    first_day: dt.date = dt.date(2025, 1, 1),
    last_day: dt.date = dt.date(2026, 1, 1),
    history_store: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score all patients as of each day without predictions, and add the days to the history.

    Each missed day becomes a batch of its own in the prediction history at ``history_store``, with
    the features that its model used. A history that doesn't exist yet starts as the prediction log. A
    run that was stopped leaves only whole days behind; the next one goes on with the days still
    missing, and adds nothing when there are none. ``models`` is the store of training jobs whose
    recorded versions may be used too. Returns the rows added.
    """
    history = PartitionedHistory(spark, history_store or job_folder(spark, "prediction_history"))
    if history.read() is None:
        history.append(read_table(spark, root, "prediction_log"))
    days = missed_days(history.read(), first_day, last_day)
    in_force = models_in_force(registered_models(spark, root, models), days)
    checkpoint_root(spark)
    scored = score_as_of_days(read_table(spark, root, "measurements"), in_force).hint("rebalance", "batch_id").checkpoint()
    history.append(scored)
    return scored.select(*BATCH_COLUMNS)


def _backfill_sql() -> str:
    clean = ", ".join(f"CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f} END AS {f}" for f in MEASUREMENT_FEATURES)
    newest = ", ".join(f"x.{c} DESC NULLS LAST" for c in ("event_timestamp", "created", *MEASUREMENT_FEATURES))
    total = " + ".join(f"coalesce(coefficients[list_position(feature_names, '{f}')] * {f}, 0)" for f in MEASUREMENT_FEATURES)
    complete = " AND ".join(f"({f} IS NOT NULL OR NOT list_contains(feature_names, '{f}'))" for f in MEASUREMENT_FEATURES)
    return f"""
WITH missed AS (
  SELECT e FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)) AS e)
  WHERE e::DATE NOT IN (SELECT prediction_timestamp::DATE FROM prediction_log)),
in_force AS (
  SELECT e, version::BIGINT AS version, feature_names, coefficients, intercept
  FROM missed JOIN model_registry ON registered_at <= e
  WHERE model_name = 'diabetes_classifier' AND coefficients IS NOT NULL AND intercept IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e ORDER BY version::BIGINT DESC) = 1),
measured AS (SELECT patient_id, event_timestamp, created, {clean} FROM measurements),
latest AS (
  SELECT * FROM in_force JOIN measured x ON x.event_timestamp BETWEEN e - INTERVAL 2 DAY AND e
  QUALIFY row_number() OVER (PARTITION BY e, patient_id ORDER BY {newest}) = 1),
scored AS (SELECT *, 1 / (1 + exp(-(intercept + {total}))) AS p FROM latest WHERE {complete})
SELECT patient_id, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction, 1 - p AS probability_class_0, p AS probability_class_1,
       e AS prediction_timestamp, strftime(e, '%Y%m%d_%H%M%S') AS batch_id, version AS model_version
FROM scored
"""


BACKFILL_MISSED_BATCHES_SQL = _backfill_sql()
