"""Aggregates over the prediction history: counts, rates, decisions and per-batch
monitoring records.

All of them are grouped aggregates with map-side combine; the only windows run over
one row per batch (running history size), never over prediction rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_nan, confidence, confidence_band, decision_label, typed_lit


def prediction_counts(log: DataFrame, batch: str = "batch_id", prediction: str = "prediction") -> DataFrame:
    """Per batch: number of predictions and of each predicted class."""
    p = F.col(prediction)
    return log.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(p == 0).alias("n_class_0"),
        F.count_if(p == 1).alias("n_class_1"),
    )


def history_stats(
    log: DataFrame,
    batch: str = "batch_id",
    time_col: str = "prediction_timestamp",
    prediction: str = "prediction",
) -> DataFrame:
    """One row: size, distinct batches, first and last time, mean prediction."""
    return log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_distinct(batch).alias("n_batches"),
        F.min(time_col).alias("first_prediction"),
        F.max(time_col).alias("last_prediction"),
        F.avg(F.col(prediction).cast("double")).alias("positive_rate"),
    )


def positive_rate_by_batch(log: DataFrame, batch: str = "batch_id", prediction: str = "prediction") -> DataFrame:
    """Per batch: rows and the share predicted positive."""
    return log.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(prediction).cast("double")).alias("positive_rate")
    )


def predictions_since(log: DataFrame, instant: dt.datetime, time_col: str = "prediction_timestamp") -> DataFrame:
    """Rows made strictly after ``instant`` (the filter reaches the Parquet scan)."""
    return log.where(F.col(time_col) > typed_lit(instant))


def decide_and_confidence(log: DataFrame, probability: str = "probability_class_1") -> DataFrame:
    """Reported score, label and confidence of each stored class-1 probability.

    The label uses ``p >= 0.5`` on the unrounded value; score and confidence are
    rounded to 4 decimals.
    """
    p = F.col(probability)
    return log.select(
        "*",
        F.round(p, 4).alias("score"),
        decision_label(p).alias("prediction_label"),
        confidence(p).alias("confidence"),
    )


def confidence_bands(
    log: DataFrame, probability: str = "probability_class_1", version: str = "model_version"
) -> DataFrame:
    """Counts per model version, reported label and confidence band."""
    decided = decide_and_confidence(log, probability)
    return decided.groupBy(
        version, "prediction_label", confidence_band(F.col("confidence")).alias("confidence_band")
    ).agg(F.count(F.lit(1)).alias("n_predictions"))


def monitoring_records(
    log: DataFrame,
    features: Sequence[str],
    batch: str = "batch_id",
    prediction: str = "prediction",
    probability: str = "probability_class_1",
    version: str = "model_version",
) -> DataFrame:
    """One monitoring record per batch.

    Class counts, positive share and mean class-1 probability; per feature the mean,
    sample std, min, max and interpolated median of its present values (a feature
    without values is absent from the map); and the running history size over batches
    in batch-id order. Medians are exact per batch: a batch is one day of scoring.
    """
    clean = clean_nan(log.select(batch, prediction, probability, version, *features))
    p = F.col(prediction)
    aggs = [
        F.max(version).alias("model_version"),
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(p == 0).alias("n_class_0"),
        F.count_if(p == 1).alias("n_class_1"),
        F.avg(probability).alias("avg_probability_class_1"),
    ]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
            F.percentile(x, F.lit(0.5)).alias(f"_med{i}"),
        ]
    per_batch = clean.groupBy(batch).agg(*aggs)
    entries = F.array(
        *[
            F.when(
                F.col(f"_n{i}") > 0,
                F.struct(
                    F.lit(f).alias("key"),
                    F.struct(
                        F.col(f"_mean{i}").alias("mean"),
                        F.when(F.col(f"_n{i}") >= 2, F.col(f"_std{i}")).alias("std"),
                        F.col(f"_min{i}").alias("min"),
                        F.col(f"_max{i}").alias("max"),
                        F.col(f"_med{i}").alias("median"),
                    ).alias("value"),
                ),
            )
            for i, f in enumerate(features)
        ]
    )
    stats = F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
    running = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        batch,
        "model_version",
        "n_predictions",
        "n_class_0",
        "n_class_1",
        (F.col("n_class_1") / F.col("n_predictions")).alias("proportion_class_1"),
        "avg_probability_class_1",
        stats.alias("feature_stats"),
        F.sum("n_predictions").over(running).alias("total_historical_predictions"),
    )


SUMMARY_COLUMNS = [
    "batch_id",
    "model_version",
    "n_predictions",
    "proportion_class_1",
    "avg_probability_class_1",
]


def monitoring_summary(records: DataFrame) -> DataFrame:
    """The five flat columns of the monitoring records."""
    return records.select(*SUMMARY_COLUMNS)


def drift_report(
    reference: DataFrame,
    recent: DataFrame,
    features: Sequence[str],
    bins: int = 10,
    accuracy: int = 10000,
    threshold: float = 0.2,
) -> DataFrame:
    """Per feature: how far the recent distribution moved from the reference.

    Bin edges are the reference's deciles (``percentile_approx``, bounded memory);
    both sides are counted per bin in one grouped aggregate, and the population
    stability index ``sum((r - t) * ln(r / t))`` is summed over bins (shares floored at
    1e-6). Also reported: counts, means, sample standard deviations and the mean shift
    in reference standard deviations. ``drift`` flags a PSI above ``threshold``.
    """
    probs = [i / bins for i in range(1, bins)]
    ref = clean_nan(reference.select(*features))
    rec = clean_nan(recent.select(*features))
    ref_aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        ref_aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.percentile_approx(x, probs, accuracy).alias(f"_e{i}"),
        ]
    r0 = ref.agg(*ref_aggs).collect()[0]
    edges = {f: [float(v) for v in (r0[f"_e{i}"] or [])] for i, f in enumerate(features)}

    def bin_of(f: str):
        x = F.col(f).cast("double")
        b = F.lit(0)
        for e in sorted(set(edges[f])):
            b = b + F.when(x > F.lit(e), 1).otherwise(0)
        return F.when(x.isNotNull(), b)

    def cells(df: DataFrame, side: str) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in features])
        return (
            df.select(F.explode(arr).alias("c"))
            .where(F.col("c.bin").isNotNull())
            .select(F.lit(side).alias("side"), "c.feature", "c.bin")
        )

    counts = (
        cells(ref, "reference")
        .unionByName(cells(rec, "recent"))
        .groupBy("feature", "bin")
        .agg(
            F.count_if(F.col("side") == "reference").alias("n_ref"),
            F.count_if(F.col("side") == "recent").alias("n_rec"),
        )
    )
    tot = Window.partitionBy("feature")
    shares = counts.select(
        "feature",
        F.greatest(F.try_divide("n_ref", F.sum("n_ref").over(tot)), F.lit(1e-6)).alias("t"),
        F.greatest(F.try_divide("n_rec", F.sum("n_rec").over(tot)), F.lit(1e-6)).alias("r"),
    )
    psi = shares.groupBy("feature").agg(F.sum((F.col("r") - F.col("t")) * F.log(F.col("r") / F.col("t"))).alias("psi"))
    rec_aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        rec_aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    rec_one = rec.agg(*rec_aggs)
    per_feature = rec_one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.lit(r0[f"_n{i}"]).cast("bigint").alias("n_reference"),
                        F.col(f"_n{i}").alias("n_recent"),
                        F.lit(r0[f"_m{i}"]).cast("double").alias("mean_reference"),
                        F.col(f"_m{i}").alias("mean_recent"),
                        F.lit(r0[f"_s{i}"]).cast("double").alias("std_reference"),
                        F.col(f"_s{i}").alias("std_recent"),
                    )
                    for i, f in enumerate(features)
                ]
            )
        ).alias("s")
    ).select("s.*")
    return per_feature.join(psi, "feature", "left").select(
        "feature",
        "n_reference",
        "n_recent",
        "mean_reference",
        "mean_recent",
        "std_reference",
        "std_recent",
        F.try_divide(F.col("mean_recent") - F.col("mean_reference"), F.col("std_reference")).alias("mean_shift_sd"),
        F.when(F.col("n_recent") > 0, F.col("psi")).alias("psi"),
        F.when(F.col("n_recent") > 0, F.col("psi") > F.lit(threshold)).alias("drift"),
    )
