"""How well models do: on the diagnoses that followed their predictions, and all versions on
the same labelled patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import MEASUREMENT_FEATURES, all_present, logistic
from vitalspark.operators.asof import TimedRows, match_in_time
from vitalspark.plans.training import registered_models
from vitalspark.session import read_table

TWO_DAYS = dt.timedelta(days=2)


def outcome_counts(prediction: Column, outcome: Column) -> dict[str, Column]:
    """Aggregates that count each pair of predicted and true class."""
    count = lambda p, o: F.count_if((prediction == p) & (outcome == o))
    return {
        "true_positives": count(1, 1), "false_positives": count(1, 0),
        "true_negatives": count(0, 0), "false_negatives": count(0, 1),
    }


def evaluate_live_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Past predictions against each patient's next diagnosis, per scoring batch and version.

    The next diagnosis is the first one strictly after the prediction, however much later; of
    several at that time the positive one counts. Predictions without one are only counted.
    """
    predictions = read_table(spark, root, "prediction_log").select(
        "patient_id", "prediction_timestamp", "batch_id", "model_version", "prediction"
    )
    diagnoses = read_table(spark, root, "outcomes").where("Outcome is not null")
    later = TimedRows(diagnoses, "event_timestamp", {"diagnosis": "Outcome"}, None)
    followed = match_in_time(predictions, [later], ["patient_id"], "prediction_timestamp", after=True)
    counts = outcome_counts(F.col("prediction"), F.col("diagnosis"))
    confirmed = F.count("diagnosis")
    return followed.groupBy("batch_id", "model_version").agg(
        F.count("*").alias("n_predictions"), confirmed.alias("n_confirmed"), *(c.alias(n) for n, c in counts.items())
    ).withColumn("accuracy", F.try_divide(F.col("true_positives") + F.col("true_negatives"), "n_confirmed"))


EVALUATE_LIVE_PREDICTIONS_SQL = """
WITH diagnoses AS (
  SELECT patient_id, event_timestamp, max(Outcome) AS diagnosis
  FROM outcomes WHERE Outcome IS NOT NULL GROUP BY ALL),
followed AS (
  SELECT p.*, d.diagnosis FROM prediction_log p ASOF LEFT JOIN diagnoses d
  ON p.patient_id = d.patient_id AND p.prediction_timestamp < d.event_timestamp)
SELECT batch_id, model_version, count(*) AS n_predictions, count(diagnosis) AS n_confirmed,
       count_if(prediction = 1 AND diagnosis = 1) AS true_positives,
       count_if(prediction = 1 AND diagnosis = 0) AS false_positives,
       count_if(prediction = 0 AND diagnosis = 0) AS true_negatives,
       count_if(prediction = 0 AND diagnosis = 1) AS false_negatives,
       count_if(prediction = diagnosis) / nullif(count(diagnosis), 0) AS accuracy
FROM followed GROUP BY batch_id, model_version
"""


def backtest_model_versions(
    spark: SparkSession, root: str, store: str | None = None, ttl: dt.timedelta = TWO_DAYS
) -> DataFrame:
    """Every registered model on the same labelled patients, one row per model.

    Each outcome is joined with the patient's newest measurement within ``ttl``. Only rows with all
    features that any model uses count, so that all models see the same ones. They are read
    once: each row is scored by all models together. ``store`` is that of training jobs whose
    recorded versions are compared too.
    """
    usable = registered_models(spark, root, store).where("coefficients is not null and intercept is not null")
    models = usable.select("model_name", "version", "feature_names", "coefficients", "intercept").collect()
    if not models:
        counts = "n bigint, true_positives bigint, false_positives bigint, true_negatives bigint, false_negatives bigint"
        return spark.createDataFrame([], f"model_name string, version string, {counts}, accuracy double")
    used = [f for f in MEASUREMENT_FEATURES if any(f in m.feature_names for m in models)]
    unknown = {f for m in models for f in m.feature_names} - set(used)
    if unknown:
        raise LookupError("models use features that measurements lack: " + ", ".join(sorted(unknown)))
    outcomes = read_table(spark, root, "outcomes").select("patient_id", "event_timestamp", "Outcome")
    measured = TimedRows(
        read_table(spark, root, "measurements"), "event_timestamp", {f: f for f in MEASUREMENT_FEATURES}, ttl, ["created"]
    )
    rows = match_in_time(outcomes, [measured], ["patient_id"], "event_timestamp")
    rows = rows.where(all_present(rows, ["Outcome", *used]))

    table = spark.createDataFrame([(i, m.model_name, m.version) for i, m in enumerate(models)], "model int, model_name string, version string")
    values = F.array(*(F.col(f).cast("double") for f in used))
    weights = F.array(*(
        F.struct(F.lit(float(m.intercept)).alias("intercept"), F.array(*(F.lit(float(w.get(f, 0))) for f in used)).alias("weights"))
        for m, w in ((m, dict(zip(m.feature_names, m.coefficients))) for m in models)
    ))
    total = lambda m: F.aggregate(F.zip_with(m["weights"], "values", lambda w, x: w * x), m["intercept"], lambda a, b: a + b)
    scored = rows.select("Outcome", values.alias("values")).select(
        "Outcome", F.posexplode(F.transform(weights, lambda m: (logistic(total(m)) > 0.5).cast("int"))).alias("model", "prediction")
    )
    counts = outcome_counts(F.col("prediction"), F.col("Outcome"))
    found = scored.groupBy("model").agg(F.count("*").alias("n"), *(c.alias(n) for n, c in counts.items()))
    numbers = ["n", *counts]
    return table.join(found, "model", "left").select(
        "model_name", "version", *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers)
    ).withColumn("accuracy", F.try_divide(F.col("true_positives") + F.col("true_negatives"), "n"))


def _backtest_sql() -> str:
    def clean(f: str) -> str:
        return f"CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f} END"

    total = " + ".join(f"coalesce(m.coefficients[list_position(m.feature_names, '{f}')] * x.{f}, 0)" for f in MEASUREMENT_FEATURES)
    complete = " AND ".join(f"(x.{f} IS NOT NULL OR NOT list_contains(u.names, '{f}'))" for f in MEASUREMENT_FEATURES)
    return f"""
WITH models AS (SELECT * FROM model_registry WHERE coefficients IS NOT NULL AND intercept IS NOT NULL),
used AS (SELECT list(DISTINCT f) AS names FROM (SELECT unnest(feature_names) AS f FROM models)),
measured AS (SELECT patient_id, event_timestamp, created, {", ".join(f"{clean(f)} AS {f}" for f in MEASUREMENT_FEATURES)} FROM measurements),
spine AS (SELECT *, row_number() OVER () AS id FROM outcomes),
labelled AS (
  SELECT s.id, s.Outcome, f.* EXCLUDE (patient_id, event_timestamp, created)
  FROM spine s JOIN measured f ON f.patient_id = s.patient_id
   AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 2 DAY AND s.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY f.event_timestamp DESC, f.created DESC,
    {", ".join(f"f.{f} DESC NULLS LAST" for f in MEASUREMENT_FEATURES)}) = 1),
kept AS (SELECT x.* FROM labelled x, used u WHERE x.Outcome IS NOT NULL AND {complete}),
scored AS (
  SELECT m.model_name, m.version, x.Outcome, CASE WHEN 1 / (1 + exp(-(m.intercept + {total}))) > 0.5 THEN 1 ELSE 0 END AS p
  FROM kept x, models m)
SELECT m.model_name, m.version, count(s.p) AS n,
       count_if(p = 1 AND Outcome = 1) AS true_positives, count_if(p = 1 AND Outcome = 0) AS false_positives,
       count_if(p = 0 AND Outcome = 0) AS true_negatives, count_if(p = 0 AND Outcome = 1) AS false_negatives,
       count_if(p = Outcome) / nullif(count(s.p), 0) AS accuracy
FROM models m LEFT JOIN scored s USING (model_name, version) GROUP BY m.model_name, m.version
"""


BACKTEST_MODEL_VERSIONS_SQL = _backtest_sql()
