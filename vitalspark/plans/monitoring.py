"""Jobs over the prediction history: counts, rates, decisions, monitoring records,
drift and appending a scored batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.columns import TRAINING_FEATURES
from vitalspark.operators import monitoring as mon
from vitalspark.session import job_folder, read_table
from vitalspark.sources.store import PartitionedHistory

HISTORY_FEATURES = ["BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness", "Glucose"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predictions and predicted classes per scoring batch."""
    return mon.prediction_counts(_log(spark, root))


PREDICTION_COUNTS_SQL = """
SELECT batch_id, count(*) AS n_predictions, count(*) FILTER (WHERE prediction = 0) AS n_class_0,
       count(*) FILTER (WHERE prediction = 1) AS n_class_1
FROM prediction_log GROUP BY batch_id
"""


def history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size, batch count, first and last time and positive share of the history."""
    return mon.history_stats(_log(spark, root))


HISTORY_STATS_SQL = """
SELECT count(*) AS total_predictions, count(DISTINCT batch_id) AS n_batches,
       min(prediction_timestamp) AS first_prediction, max(prediction_timestamp) AS last_prediction,
       avg(prediction) AS positive_rate
FROM prediction_log
"""


def positive_rate_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Share of predictions in class 1 per batch."""
    return mon.positive_rate_by_batch(_log(spark, root))


POSITIVE_RATE_BY_BATCH_SQL = """
SELECT batch_id, count(*) AS n, avg(prediction) AS positive_rate FROM prediction_log GROUP BY batch_id
"""


def predictions_since(
    spark: SparkSession, root: str, instant: dt.datetime = dt.datetime(2025, 12, 1)
) -> DataFrame:
    """History rows made strictly after ``instant``."""
    return mon.predictions_since(_log(spark, root), instant)


PREDICTIONS_SINCE_SQL = """
SELECT * FROM prediction_log WHERE prediction_timestamp > TIMESTAMP '2025-12-01 00:00:00'
"""


def decide_and_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Reported score, label and confidence of every stored prediction."""
    return mon.decide_and_confidence(_log(spark, root)).select(
        "patient_id", "batch_id", "prediction_timestamp", "score", "prediction_label", "confidence"
    )


DECIDE_AND_CONFIDENCE_SQL = """
SELECT patient_id, batch_id, prediction_timestamp, round(probability_class_1, 4) AS score,
       CASE WHEN probability_class_1 >= 0.5 THEN 'diabetes' ELSE 'no_diabetes' END AS prediction_label,
       round(CASE WHEN probability_class_1 >= 0.5 THEN probability_class_1
                  ELSE 1 - probability_class_1 END, 4) AS confidence
FROM prediction_log
"""


def confidence_bands(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per model version, reported label and confidence band."""
    return mon.confidence_bands(_log(spark, root))


CONFIDENCE_BANDS_SQL = """
SELECT model_version, prediction_label,
       CASE WHEN confidence > 0.8 THEN 'high' WHEN confidence > 0.6 THEN 'medium' ELSE 'low' END
         AS confidence_band,
       count(*) AS n_predictions
FROM (SELECT model_version,
             CASE WHEN probability_class_1 >= 0.5 THEN 'diabetes' ELSE 'no_diabetes' END
               AS prediction_label,
             round(CASE WHEN probability_class_1 >= 0.5 THEN probability_class_1
                        ELSE 1 - probability_class_1 END, 4) AS confidence
      FROM prediction_log)
GROUP BY ALL
"""

_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("n_predictions", T.LongType()),
        T.StructField("n_class_0", T.LongType()),
        T.StructField("n_class_1", T.LongType()),
        T.StructField("proportion_class_1", T.DoubleType()),
        T.StructField("avg_probability_class_1", T.DoubleType()),
        T.StructField(
            "feature_stats",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [T.StructField(n, T.DoubleType()) for n in ("mean", "std", "min", "max", "median")]
                ),
            ),
        ),
        T.StructField("total_historical_predictions", T.LongType()),
    ]
)


def write_monitoring(records: DataFrame, folder: str, recorded_at: str | None = None) -> str:
    """Append one JSON Lines record per batch, stamped with the record time, and a
    CSV summary (record time first, then the five flat columns). Returns the stamp."""
    stamp = recorded_at or dt.datetime.now(dt.timezone.utc).isoformat()
    stamped = records.select(F.lit(stamp).alias("timestamp"), *records.columns)
    stamped.write.mode("append").json(f"{folder}/monitoring_history")
    written = read_monitoring(records.sparkSession, folder).where(F.col("timestamp") == stamp)
    written.select("timestamp", *mon.SUMMARY_COLUMNS).write.mode("append").option("header", True).csv(
        f"{folder}/monitoring_summary"
    )
    return stamp


def read_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring records written so far, as a table."""
    return spark.read.schema(_RECORD_SCHEMA).json(f"{folder}/monitoring_history")


def monitor_prediction_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-batch monitoring records, appended as JSON Lines and read back."""
    folder = store or job_folder(spark, "monitoring")
    records = mon.monitoring_records(_log(spark, root), HISTORY_FEATURES)
    stamp = write_monitoring(records, folder)
    return read_monitoring(spark, folder).where(F.col("timestamp") == stamp).drop("timestamp")


def monitoring_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The five-column summary of the monitoring records (also written as CSV)."""
    return mon.monitoring_summary(monitor_prediction_history(spark, root, store))


MONITOR_PREDICTION_HISTORY_SQL = f"""
WITH b AS (
  SELECT batch_id, max(model_version) AS model_version, count(*) AS n_predictions,
         count(*) FILTER (WHERE prediction = 0) AS n_class_0,
         count(*) FILTER (WHERE prediction = 1) AS n_class_1,
         avg(probability_class_1) AS avg_probability_class_1,
         map_from_entries(list_filter([{", ".join(f"{{'k': '{f}', 'v': CASE WHEN count({f}) > 0 THEN {{'mean': avg({f}), 'std': stddev_samp({f}), 'min': min({f})::DOUBLE, 'max': max({f})::DOUBLE, 'median': quantile_cont({f}, 0.5)}} END}}" for f in HISTORY_FEATURES)}], lambda e: e.v IS NOT NULL)) AS feature_stats
  FROM prediction_log GROUP BY batch_id)
SELECT batch_id, model_version, n_predictions, n_class_0, n_class_1,
       n_class_1 / n_predictions AS proportion_class_1, avg_probability_class_1, feature_stats,
       sum(n_predictions) OVER (ORDER BY batch_id) AS total_historical_predictions
FROM b
"""

MONITORING_SUMMARY_SQL = """
SELECT batch_id, max(model_version) AS model_version, count(*) AS n_predictions,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS proportion_class_1,
       avg(probability_class_1) AS avg_probability_class_1
FROM prediction_log GROUP BY batch_id
"""


def drift_report(
    spark: SparkSession, root: str, recent_batches: int = 7, bins: int = 10, threshold: float = 0.2
) -> DataFrame:
    """Drift of each scored feature between the training data and recent batches.

    The reference distribution is the point-in-time training set (each outcome with
    the patient's newest measurement); the recent one is the last ``recent_batches``
    batch ids of the prediction history.
    """
    from vitalspark.plans.features import training_set

    log = _log(spark, root)
    last = [
        r[0]
        for r in log.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).limit(recent_batches).collect()
    ]
    recent = log.where(F.col("batch_id").isin(last))
    reference = training_set(spark, root)
    feats = [f for f in HISTORY_FEATURES if f in TRAINING_FEATURES]
    return mon.drift_report(reference, recent, feats, bins=bins, threshold=threshold)


def append_to_history(history: PartitionedHistory, batch: DataFrame) -> DataFrame:
    """Append a scored batch to the history (replacing a batch id written before) and
    return the history read back with both column sets merged."""
    history.append(batch)
    return history.read()


def open_history(spark: SparkSession, path: str | None = None) -> PartitionedHistory:
    """The prediction history stored at ``path`` (a new folder when not given)."""
    return PartitionedHistory(spark, path or job_folder(spark, "prediction_history"))


def rerun_of_newest_batch(log: DataFrame) -> DataFrame:
    """The distinct rows of the newest batch, tagged as a rerun with a ``source``
    column the history does not have."""
    newest = log.agg(F.max("batch_id").alias("_newest"))
    return (
        log.join(newest, F.col("batch_id") == F.col("_newest"))
        .drop("_newest")
        .distinct()
        .withColumn("source", F.lit("rerun"))
    )


def append_prediction_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the prediction log as the history, then append a rerun of its newest batch.

    The rerun replaces that batch id in the history; the other batches stay as they
    are. Both writes are partitioned by batch id and kept with a CSV copy, and the
    history is read back with both column sets merged by name.
    """
    log = _log(spark, root)
    history = open_history(spark, store)
    history.append(log)
    history.append(rerun_of_newest_batch(log))
    return history.read()


APPEND_PREDICTION_BATCH_SQL = """
WITH newest AS (SELECT max(batch_id) AS b FROM prediction_log)
SELECT *, CAST(NULL AS VARCHAR) AS source
FROM prediction_log
WHERE batch_id <> (SELECT b FROM newest)
UNION ALL
SELECT *, 'rerun' AS source
FROM (SELECT DISTINCT * FROM prediction_log WHERE batch_id = (SELECT b FROM newest))
"""
