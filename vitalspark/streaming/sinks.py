"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming logs a micro-batch's offsets before running it, so a micro-batch
that is replayed after a failure holds the same rows under the same batch id. Each
sink below writes one micro-batch to a folder named by its batch id and overwrites
that folder when the id comes again, so a replay leaves exactly one copy. Readers list
the parent folder; a write that died half-way leaves only Spark's hidden
``_temporary`` folder, which readers ignore.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "_micro_batch"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_micro_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def read_micro_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every micro-batch written below ``path`` (empty with ``schema`` when none is)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def parquet_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet data at ``path`` as a stream, oldest files first.

    A folder is watched for new files. A table stored as one file is streamed by
    watching its parent folder for that file name, since the file source watches
    folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)
