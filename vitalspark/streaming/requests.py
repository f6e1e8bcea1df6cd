"""The request stream: scoring requests validated and scored as they arrive.

Requests are deduplicated by ``request_id`` in the stream's state, so a request that
arrives again is handled once, whichever micro-batch it lands in. Each micro-batch
resolves the newest registered model version when it runs, so a newly registered
version is used from the next micro-batch on without a restart, and then splits its
scored instances and its rejected instances and envelopes into two sinks keyed by
the micro-batch id (see ``sinks``), so a replay writes nothing twice.

The union of both sinks equals the batch job ``score_request_instances`` over the
same requests, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators import validation as val
from vitalspark.operators.model import ModelRegistry
from vitalspark.operators.registry import resolve_model
from vitalspark.session import job_folder, read_table
from vitalspark.streaming.sinks import parquet_stream, read_micro_batches, write_micro_batch

MODEL_NAME = "diabetes_classifier"


@dataclass(frozen=True)
class RequestSinks:
    """Folders of the scored and rejected sinks and the stream's checkpoint, the registry
    table, and the store of training jobs (if any) whose versions are used too."""

    scored: str
    rejected: str
    checkpoint: str
    registry: str
    cap: int = 1000
    models: str | None = None

    @classmethod
    def under(cls, folder: str, registry: str, cap: int = 1000, models: str | None = None) -> RequestSinks:
        folder = folder.rstrip("/")
        return cls(f"{folder}/scored", f"{folder}/rejected", f"{folder}/_checkpoint", registry, cap, models)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Score one micro-batch with the newest model and route rows to the sinks."""
        spark = batch.sparkSession
        registry = spark.read.parquet(self.registry)
        if self.models:
            registry = ModelRegistry(spark, f"{self.models}/registry", registry).table()
        model = resolve_model(registry, MODEL_NAME)
        scored = val.score_instances(val.request_instances(batch, self.cap), model)
        rows = scored.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_micro_batch(rows.where(F.col("error").isNull()), self.scored, batch_id)
            write_micro_batch(rows.where(F.col("error").isNotNull()), self.rejected, batch_id)
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """Both sinks together."""
        return read_micro_batches(spark, self.scored, schema).unionByName(
            read_micro_batches(spark, self.rejected, schema)
        )


def distinct_requests(requests: DataFrame, horizon: str | None = None) -> DataFrame:
    """The stream of requests with each ``request_id`` once.

    Without ``horizon`` the stream's state remembers every request id seen, which is
    exact whatever the arrival order. With a horizon such as ``"1 day"`` the state
    forgets ids whose ``received_at`` lies that far behind the newest one, bounding
    the state for an endless stream; a copy is then caught only within the horizon.
    """
    if horizon is None:
        return requests.dropDuplicates(["request_id"])
    return requests.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["request_id"])


def start_request_stream(
    requests: DataFrame,
    sinks: RequestSinks,
    horizon: str | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the request stream over a streaming DataFrame of scoring requests."""
    writer = (
        distinct_requests(requests, horizon)
        .writeStream.foreachBatch(sinks.handle)
        .option("checkpointLocation", sinks.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_request_stream(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    files_per_trigger: int | None = None,
    cap: int = 1000,
    models: str | None = None,
) -> RequestSinks:
    """Run the request stream over ``{root}/score_requests`` until it has caught up."""
    root = root.rstrip("/")
    sinks = RequestSinks.under(
        folder or job_folder(spark, "request_stream"), f"{root}/model_registry.parquet", cap, models
    )
    query = start_request_stream(parquet_stream(spark, f"{root}/score_requests.parquet", files_per_trigger), sinks)
    query.awaitTermination()
    return sinks


def score_request_stream(
    spark: SparkSession, root: str, folder: str | None = None, models: str | None = None
) -> DataFrame:
    """Both sinks of the request stream after every stored request has arrived."""
    requests = read_table(spark, root, "score_requests")
    registry = read_table(spark, root, "model_registry")
    schema = val.score_instances(
        val.request_instances(requests), resolve_model(registry, MODEL_NAME)
    ).schema
    sinks = run_request_stream(spark, root, folder, models=models)
    return sinks.read(spark, schema)
