"""Steps of long jobs, kept as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Spark's setting that drops the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it as read from there.

    Later steps start from the table, so the shuffle files behind it go at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)
