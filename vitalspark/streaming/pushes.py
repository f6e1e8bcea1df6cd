"""The push stream: pushed measurements sent to the offline history and to the
latest-value table as they arrive.

One streaming query reads the pushes and hands each micro-batch to ``PushSinks``:

* rows without ``patient_id`` go to the quarantine folder and nowhere else;
* every other row is appended to the offline history, once per source row;
* the newest row per patient of the micro-batch is added to the latest-value table. Its
  readers take the row with the greatest ``event_timestamp``, then ``created``, so a
  late row never replaces a newer one.

A micro-batch so writes in proportion to its own rows. Now and then the rows of many
micro-batches are merged into one row per patient. Each sink is keyed by the micro-batch id
(see ``sinks``), so a replayed micro-batch writes nothing twice. Progress lives in the query's checkpoint folder: a stopped
query started again with the same folder continues where it stopped. Because the
merge keeps the maximum, the result does not depend on where the micro-batch
boundaries fall.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators.latest import latest_per_key, merge_latest
from vitalspark.session import job_folder, read_table
from vitalspark.sources.store import VersionedTable
from vitalspark.streaming.sinks import BATCH_COLUMN, parquet_stream, read_micro_batches, write_micro_batch

PUSH_KEYS = ["patient_id"]
PUSH_ORDER = ["event_timestamp", "created"]


@dataclass(frozen=True)
class PushSinks:
    """Folders of the three push sinks and the stream's checkpoint."""

    history: str
    latest: str
    quarantine: str
    checkpoint: str
    #: Micro-batches after which the latest values are merged.
    merge_every: int = 100

    @classmethod
    def under(cls, folder: str) -> PushSinks:
        folder = folder.rstrip("/")
        return cls(f"{folder}/history", f"{folder}/latest", f"{folder}/quarantine", f"{folder}/_checkpoint")

    def merged_through(self, spark: SparkSession) -> int:
        """Id of the last micro-batch merged into one row per patient (-1 if none)."""
        last = VersionedTable(spark, f"{self.latest}_merged").latest()
        return -1 if last is None else int(last.meta["micro_batch"])

    def read_latest(self, spark: SparkSession) -> DataFrame | None:
        """The latest-value table: one row per patient; None before the first push."""
        through = self.merged_through(spark)
        try:
            rows = spark.read.parquet(self.latest).where(F.col(BATCH_COLUMN) > through).drop(BATCH_COLUMN)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        merged = VersionedTable(spark, f"{self.latest}_merged").read() if through >= 0 else None
        return merge_latest(merged, rows, PUSH_KEYS, PUSH_ORDER)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Route one micro-batch to the three sinks."""
        spark = batch.sparkSession
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keyed = F.col("patient_id").isNotNull()
            write_micro_batch(rows.where(~keyed), self.quarantine, batch_id)
            accepted = rows.where(keyed)
            write_micro_batch(accepted, self.history, batch_id)
            write_micro_batch(latest_per_key(accepted, PUSH_KEYS, PUSH_ORDER), self.latest, batch_id)
            if batch_id >= self.merged_through(spark) + self.merge_every:
                VersionedTable(spark, f"{self.latest}_merged").write(self.read_latest(spark), {"micro_batch": batch_id})
        finally:
            rows.unpersist()

    def read_history(self, spark: SparkSession, schema) -> DataFrame:
        return read_micro_batches(spark, self.history, schema)

    def read_quarantine(self, spark: SparkSession, schema) -> DataFrame:
        return read_micro_batches(spark, self.quarantine, schema)


def start_push_stream(
    pushes: DataFrame, sinks: PushSinks, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Start the push stream over a streaming DataFrame of pushed measurements.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps running with the given trigger interval.
    """
    writer = pushes.writeStream.foreachBatch(sinks.handle).option("checkpointLocation", sinks.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_push_stream(
    spark: SparkSession, root: str, folder: str | None = None, files_per_trigger: int | None = None
) -> PushSinks:
    """Run the push stream over ``{root}/measurement_pushes`` until it has caught up."""
    sinks = PushSinks.under(folder or job_folder(spark, "push_stream"))
    path = f"{root.rstrip('/')}/measurement_pushes.parquet"
    query = start_push_stream(parquet_stream(spark, path, files_per_trigger), sinks)
    query.awaitTermination()
    return sinks


def push_measurements_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The latest-value table after streaming every pushed measurement."""
    schema = read_table(spark, root, "measurement_pushes").schema
    sinks = run_push_stream(spark, root, folder)
    latest = sinks.read_latest(spark)
    return spark.createDataFrame([], schema) if latest is None else latest.select(*schema.names)


def push_offline_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The offline history the push stream wrote: every accepted push, as it arrived."""
    schema = read_table(spark, root, "measurement_pushes").schema
    sinks = run_push_stream(spark, root, folder)
    return sinks.read_history(spark, schema)


PUSH_MEASUREMENTS_STREAM_SQL = """
SELECT patient_id, event_timestamp, created, Glucose,
       CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
       CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
         AS DiabetesPedigreeFunction,
       Insulin, SkinThickness
FROM measurement_pushes
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY patient_id
  ORDER BY event_timestamp DESC, created DESC, Glucose DESC NULLS LAST,
           CASE WHEN isnan(BMI) THEN NULL ELSE BMI END DESC NULLS LAST,
           CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
             DESC NULLS LAST,
           Insulin DESC NULLS LAST, SkinThickness DESC NULLS LAST) = 1
"""

PUSH_OFFLINE_HISTORY_SQL = """
SELECT patient_id, event_timestamp, created, Glucose, BMI, DiabetesPedigreeFunction,
       Insulin, SkinThickness
FROM measurement_pushes
WHERE patient_id IS NOT NULL
"""
