"""Replay past retraining: how well would each week's model have predicted the week after?"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import MEASUREMENT_FEATURES, all_present, typed_lit
from vitalspark.operators.asof import MICROSECOND, TimedRows, match_in_time, micros_since_epoch
from vitalspark.operators.replay import fit_growing_history
from vitalspark.plans.training import FIT_FEATURES
from vitalspark.session import checkpoint_root, read_table

TWO_DAYS = dt.timedelta(days=2)
WEEK = dt.timedelta(days=7)


def labelled_measurements(spark: SparkSession, root: str, ttl: dt.timedelta = TWO_DAYS) -> DataFrame:
    """Outcomes with their patient's newest measurement, where label and features are all present."""
    outcomes = read_table(spark, root, "outcomes").select("patient_id", "event_timestamp", "Outcome")
    measured = TimedRows(
        read_table(spark, root, "measurements"), "event_timestamp", {f: f for f in MEASUREMENT_FEATURES}, ttl, ["created"]
    )
    rows = match_in_time(outcomes, [measured], ["patient_id"], "event_timestamp")
    return rows.where(all_present(rows, ["Outcome", *FIT_FEATURES]))


def replay_weekly_training(
    spark: SparkSession, root: str, first: dt.datetime = dt.datetime(2025, 1, 5), last: dt.datetime = dt.datetime(2025, 12, 28)
) -> DataFrame:
    """One row for each weekly training time from ``first`` to ``last``.

    Each model learns from all diagnoses before its time and is tested on those of the following
    week. ``log_loss`` and ``accuracy`` are NULL when that week has none, or when the model would have
    had to learn from one class alone. Later diagnoses never change earlier rows.
    """
    if last < first:
        raise ValueError("the last training time lies before the first")
    weeks = (last - first) // WEEK + 1
    since = micros_since_epoch(F.col("event_timestamp")) - micros_since_epoch(typed_lit(first))
    # the week that a row tests; it trains all later ones
    week = F.greatest(F.lit(-1), F.least(F.lit(weeks), F.floor(since / F.lit(WEEK // MICROSECOND))))
    checkpoint_root(spark)
    rows = labelled_measurements(spark, root).select("Outcome", *FIT_FEATURES, week.cast("int").alias("week")).checkpoint()

    found = {r.week: r for r in rows.groupBy("week").agg(F.count("*").alias("n"), F.sum("Outcome").alias("positive")).collect()}
    n = [found[w].n if w in found else 0 for w in range(-1, weeks)]
    positive = [found[w].positive if w in found else 0 for w in range(-1, weeks)]
    n_train, positive_train = list(accumulate(n))[:weeks], list(accumulate(positive))[:weeks]
    usable = [w for w in range(weeks) if 0 < positive_train[w] < n_train[w] and n[w + 1]]
    training = rows.where(F.col("week") < weeks - 1).withColumn("first_fit", F.col("week") + 1)
    fits = fit_growing_history(training, FIT_FEATURES, "Outcome", "first_fit", usable)

    models = spark.createDataFrame([(w, [float(x) for x in fits[w]]) for w in usable], "week int, weights array<double>")
    values = F.array(*(F.col(f).cast("double") for f in FIT_FEATURES), F.lit(1.0))
    z = F.aggregate(F.zip_with("weights", values, lambda w, x: w * x), F.lit(0.0), lambda a, b: a + b)
    tested = rows.join(models, "week").select("week", "Outcome", z.alias("z"))
    wrong_by = F.when(F.col("Outcome") == 1, -F.col("z")).otherwise(F.col("z"))
    loss = F.greatest(wrong_by, F.lit(0.0)) + F.log1p(F.exp(-F.abs("z")))
    hit = (F.col("z") > 0).cast("int") == F.col("Outcome")
    quality = tested.groupBy("week").agg(F.avg(loss).alias("log_loss"), F.avg(hit.cast("double")).alias("accuracy"))
    times = [(w, first + w * WEEK, n_train[w], n[w + 1]) for w in range(weeks)]
    counts = spark.createDataFrame(times, "week int, train_time timestamp_ntz, n_train bigint, n_test bigint")
    return counts.join(quality, "week", "left").drop("week")
