"""The risk stream: when each patient's predicted class changed, kept current as measurements arrive.

Every pushed measurement is scored with one model. A change is a scored time whose class differs
from that of the patient's previous scored time. Pushes may be late or correct earlier ones, so a
micro-batch can add, alter or withdraw changes listed before. It affects only the times that it
names and the first scored time after each of them. Their state is written anew, a withdrawn
change as a row without prediction, and readers take the newest state of each time. What a
micro-batch writes so stays in proportion to its own rows.

Micro-batches are written to folders of their own (see ``sinks``), so a replay changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators.asof import MICROSECOND, TimedRows, interval, match_in_time
from vitalspark.operators.latest import latest_per_key
from vitalspark.operators.model import score
from vitalspark.operators.registry import RegisteredModel, latest_versions, resolve_model
from vitalspark.session import job_folder, read_table
from vitalspark.sources.store import VersionedTable
from vitalspark.streaming.sinks import BATCH_COLUMN, parquet_stream, read_micro_batches, write_micro_batch

EVENT = ["patient_id", "event_timestamp"]
CHANGE_SCHEMA = (
    "patient_id bigint, event_timestamp timestamp_ntz, prediction bigint, probability_class_1 double, "
    "previous_event_timestamp timestamp_ntz, previous_probability_class_1 double"
)


def changes_at(times: DataFrame, scored: DataFrame) -> DataFrame:
    """The change at each of the distinct ``times``; all but the key is NULL where there is none."""
    before = scored.withColumn("event_timestamp", F.col("event_timestamp") + interval(MICROSECOND))
    own = TimedRows(scored, "event_timestamp", {"_p": "probability_class_1"}, None, time_alias="_at")
    # moved by a microsecond, a row can only match later times
    earlier = TimedRows(before, "event_timestamp", {"_previous_p": "probability_class_1"}, None, time_alias="_previous_at")
    rows = match_in_time(times, [own, earlier], ["patient_id"], "event_timestamp")
    changed = (F.col("_at") == F.col("event_timestamp")) & ((F.col("_p") > 0.5) != (F.col("_previous_p") > 0.5))
    found = {
        "prediction": (F.col("_p") > 0.5).cast("bigint"),
        "probability_class_1": F.col("_p"),
        "previous_event_timestamp": F.col("_previous_at") - interval(MICROSECOND),
        "previous_probability_class_1": F.col("_previous_p"),
    }
    return rows.select(*EVENT, *(F.when(changed, c).alias(n) for n, c in found.items()))


@dataclass(frozen=True)
class RiskSinks:
    """Folders of the accepted pushes, of the changes and of the stream's checkpoint, and the model."""

    events: str
    changes: str
    checkpoint: str
    model: RegisteredModel

    @classmethod
    def under(cls, folder: str, registry: DataFrame, name: str = "diabetes_classifier") -> RiskSinks:
        """Sinks below ``folder``. The newest model at the first start serves the stream for good."""
        folder = folder.rstrip("/")
        kept = VersionedTable(registry.sparkSession, f"{folder}/model")
        if kept.latest() is None:
            newest = latest_versions(registry.where(F.col("model_name") == name)).select("model_name", "version")
            kept.write(registry.join(newest, ["model_name", "version"]))
        return cls(f"{folder}/events", f"{folder}/changes", f"{folder}/_checkpoint", resolve_model(kept.read(), name))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and bring the changes that it affects up to date."""
        spark = batch.sparkSession
        write_micro_batch(batch.where("patient_id is not null"), self.events, batch_id)
        schema = T.StructType([*batch.schema, T.StructField(BATCH_COLUMN, T.LongType())])
        events = spark.read.schema(schema).parquet(self.events)
        named = events.where(F.col(BATCH_COLUMN) == batch_id).select(*EVENT).distinct()
        known = events.drop(BATCH_COLUMN).join(named.select("patient_id").distinct(), "patient_id", "left_semi")
        counted = latest_per_key(known, EVENT, ["created"])
        scored = score(counted, self.model).select(*EVENT, "probability_class_1").persist(StorageLevel.DISK_ONLY)
        try:
            following = TimedRows(scored, "event_timestamp", {}, None, time_alias="_next")
            after = match_in_time(named, [following], ["patient_id"], "event_timestamp", after=True).where("_next is not null")
            affected = named.union(after.select("patient_id", "_next")).distinct()
            write_micro_batch(changes_at(affected, scored), self.changes, batch_id)
        finally:
            scored.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current list of changes."""
        states = read_micro_batches(spark, self.changes, spark.createDataFrame([], f"{CHANGE_SCHEMA}, {BATCH_COLUMN} long").schema)
        current = latest_per_key(states, EVENT, [BATCH_COLUMN])
        return current.where("prediction is not null").drop(BATCH_COLUMN)


def start_risk_stream(
    pushes: DataFrame, sinks: RiskSinks, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Start the risk stream over a streaming DataFrame of pushed measurements."""
    writer = pushes.writeStream.foreachBatch(sinks.handle).option("checkpointLocation", sinks.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_risk_changes(
    spark: SparkSession, root: str, folder: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """When each patient's predicted class changed, after all pushes have arrived."""
    sinks = RiskSinks.under(folder or job_folder(spark, "risk_stream"), read_table(spark, root, "model_registry"))
    pushes = parquet_stream(spark, f"{root.rstrip('/')}/measurement_pushes.parquet", files_per_trigger)
    start_risk_stream(pushes, sinks).awaitTermination()
    return sinks.read(spark)


def _changes_sql() -> str:
    features = ["Glucose", "BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness"]
    clean = ", ".join(f"CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f} END AS {f}" for f in features)
    newest = ", ".join(f"{c} DESC NULLS LAST" for c in ("created", *features))
    total = " + ".join(f"coalesce(m.coefficients[list_position(m.feature_names, '{f}')] * {f}, 0)" for f in features)
    complete = " AND ".join(f"({f} IS NOT NULL OR NOT list_contains(m.feature_names, '{f}'))" for f in features)
    return f"""
WITH m AS (
  SELECT * FROM model_registry WHERE model_name = 'diabetes_classifier' ORDER BY version::BIGINT DESC LIMIT 1),
pushed AS (SELECT patient_id, event_timestamp, created, {clean} FROM measurement_pushes WHERE patient_id IS NOT NULL),
counted AS (SELECT * FROM pushed QUALIFY row_number() OVER (PARTITION BY patient_id, event_timestamp ORDER BY {newest}) = 1),
scored AS (SELECT patient_id, event_timestamp, 1 / (1 + exp(-(m.intercept + {total}))) AS p FROM counted, m WHERE {complete}),
steps AS (
  SELECT *, lag(event_timestamp) OVER w AS previous_time, lag(p) OVER w AS previous_p
  FROM scored WINDOW w AS (PARTITION BY patient_id ORDER BY event_timestamp))
SELECT patient_id, event_timestamp, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction, p AS probability_class_1,
       previous_time AS previous_event_timestamp, previous_p AS previous_probability_class_1
FROM steps WHERE (p > 0.5) <> (previous_p > 0.5)
"""


STREAM_RISK_CHANGES_SQL = _changes_sql()
