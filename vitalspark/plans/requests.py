"""Scoring requests: read, validate, explode, score and summarise request bodies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import REQUEST_FEATURES
from vitalspark.operators import validation as val
from vitalspark.operators.registry import resolve_model
from vitalspark.session import job_folder, read_table

MODEL_NAME = "diabetes_classifier"


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def read_request_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per JSON object held by each request body."""
    return val.read_records(_requests(spark, root))


def validate_requests_strict(spark: SparkSession, root: str, version: str | int | None = None) -> DataFrame:
    """The scoring routes' check against the model's feature list: first failure."""
    model = resolve_model(read_table(spark, root, "model_registry"), MODEL_NAME, version)
    return val.validate_strict(_requests(spark, root), list(model.feature_names))


def validate_requests_typed(spark: SparkSession, root: str) -> DataFrame:
    """The typed check of the five request fields, listing every violation."""
    return val.validate_typed(_requests(spark, root), REQUEST_FEATURES)


def explode_request_instances(spark: SparkSession, root: str, cap: int = 1000) -> DataFrame:
    """Each body read as a batch envelope: its instances, or the envelope error."""
    return val.explode_instances(_requests(spark, root), cap)


def score_requests(
    requests: DataFrame, registry: DataFrame, version: str | int | None = None, cap: int = 1000
) -> DataFrame:
    """Score every instance of the distinct requests with the newest (or pinned) model."""
    model = resolve_model(registry, MODEL_NAME, version)
    distinct = requests.dropDuplicates(["request_id"])
    return val.score_instances(val.request_instances(distinct, cap), model)


def score_request_instances(
    spark: SparkSession,
    root: str,
    version: str | int | None = None,
    cap: int = 1000,
    store: str | None = None,
) -> DataFrame:
    """Score valid instances, list invalid ones; write both sinks and read them back."""
    scored = score_requests(_requests(spark, root), read_table(spark, root, "model_registry"), version, cap)
    folder = f"{store}/{uuid.uuid4().hex}" if store else job_folder(spark, "request_scores")
    write_scored(scored, folder)
    return read_scored(spark, folder)


def write_scored(scored: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Scored instances to ``{folder}/_sink=scored``; rejected ones and envelope
    errors to ``{folder}/_sink=rejected``. The rows are computed once and split into
    the two sinks by the partitioned write."""
    tagged = scored.withColumn("_sink", F.when(F.col("error").isNull(), "scored").otherwise("rejected"))
    tagged.write.mode(mode).partitionBy("_sink").parquet(folder)


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("_sink")


def request_summary(spark: SparkSession, root: str, version: str | int | None = None) -> DataFrame:
    """Per request: instances scored and rejected, diabetic share, mean score and
    confidence."""
    scored = score_requests(_requests(spark, root), read_table(spark, root, "model_registry"), version)
    return val.request_summary(scored)
