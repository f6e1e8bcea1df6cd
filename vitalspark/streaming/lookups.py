"""The lookup stream: each arriving request gets its patient's current feature values.

The values come from the latest-value table that the push stream keeps up to date. Every
micro-batch reads the table as it is when it runs, so values pushed meanwhile are used
without a restart. Results go to a folder named by the micro-batch id (see ``sinks``), so a
replay writes nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalspark.functions.columns import REQUEST_FEATURES
from vitalspark.session import job_folder, read_table
from vitalspark.streaming.pushes import PUSH_MEASUREMENTS_STREAM_SQL, PushSinks, run_push_stream
from vitalspark.streaming.sinks import parquet_stream, read_micro_batches, write_micro_batch


def add_latest_values(requests: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Requests with ``feature_event_timestamp`` and the features of their patient's row.

    Every request stays; one without a patient, or whose patient ``latest`` lacks, gets NULLs.
    """
    if latest is None:
        empty = {f: F.lit(None).cast("double" if f in ("BMI", "DiabetesPedigreeFunction") else "bigint") for f in REQUEST_FEATURES}
        return requests.withColumns({"feature_event_timestamp": F.lit(None).cast("timestamp_ntz")} | empty)
    values = latest.select("patient_id", F.col("event_timestamp").alias("feature_event_timestamp"), *REQUEST_FEATURES)
    return requests.join(values, "patient_id", "left").select(*requests.columns, "feature_event_timestamp", *REQUEST_FEATURES)


@dataclass(frozen=True)
class LookupSinks:
    """Folder of the results, the stream's checkpoint, and the push stream whose values to use."""

    results: str
    checkpoint: str
    pushes: PushSinks

    @classmethod
    def under(cls, folder: str, pushes: PushSinks) -> LookupSinks:
        folder = folder.rstrip("/")
        return cls(f"{folder}/results", f"{folder}/_checkpoint", pushes)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_micro_batch(add_latest_values(batch, self.pushes.read_latest(batch.sparkSession)), self.results, batch_id)

    def read(self, spark: SparkSession, requests: T.StructType) -> DataFrame:
        """All results so far; ``requests`` is the schema of the requests."""
        return read_micro_batches(spark, self.results, add_latest_values(spark.createDataFrame([], requests), None).schema)


def start_lookup_stream(
    requests: DataFrame, sinks: LookupSinks, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Start the lookup stream over a streaming DataFrame of requests with ``patient_id``."""
    writer = requests.writeStream.foreachBatch(sinks.handle).option("checkpointLocation", sinks.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_latest_lookup(
    spark: SparkSession, root: str, folder: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Current values for every request of the scoring spine, after all pushes have arrived."""
    folder = folder or job_folder(spark, "lookup_stream")
    pushed = run_push_stream(spark, root, f"{folder}/pushes")
    sinks = LookupSinks.under(folder, pushed)
    requests = parquet_stream(spark, f"{root.rstrip('/')}/scoring_spine.parquet", files_per_trigger)
    start_lookup_stream(requests, sinks).awaitTermination()
    return sinks.read(spark, read_table(spark, root, "scoring_spine").schema)


STREAM_LATEST_LOOKUP_SQL = f"""
SELECT s.*, l.event_timestamp AS feature_event_timestamp, l.Glucose, l.BMI, l.DiabetesPedigreeFunction, l.Insulin, l.SkinThickness
FROM scoring_spine s LEFT JOIN ({PUSH_MEASUREMENTS_STREAM_SQL}) l ON l.patient_id = s.patient_id
"""
