"""Order-free content fingerprint of a table.

Each row is encoded canonically (NaN as one value, -0.0 as 0.0, NULL distinct from
every value), hashed with MD5, and the 128-bit hashes are summed as two exact decimals.
A sum does not depend on row order, file layout or partitioning, while adding,
removing or changing a row -- or changing how many copies of it there are -- changes it
except with negligible probability. The sums are ordinary aggregates, so the
fingerprint of a large table costs one scan with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    elif isinstance(dtype, T.TimestampType):
        c = F.unix_micros(c)
    elif isinstance(dtype, T.TimestampNTZType):
        c = c.cast("string")  # JSON would keep milliseconds only
    return c


def row_hash(df: DataFrame) -> Column:
    """MD5 (hex) of a canonical JSON encoding of the whole row."""
    fields = [_canonical(df, n).alias(f"c{i}") for i, n in enumerate(df.columns)]
    return F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def fingerprint(df: DataFrame, saved: str | None = None) -> DataFrame:
    """One row: ``row_count``, ``fingerprint`` and ``changed`` against ``saved``."""
    h = row_hash(df)
    hi = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    mid = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 31, 2), 16, 10).cast("decimal(38,0)")
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(hi).alias("_a"),
        F.sum(mid).alias("_b"),
        F.sum(lo).alias("_c"),
    )
    fp = F.concat_ws(
        "-",
        F.col("row_count").cast("string"),
        F.coalesce(F.col("_a"), F.lit(0)).cast("string"),
        F.coalesce(F.col("_b"), F.lit(0)).cast("string"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("string"),
    )
    changed = F.lit(None).cast("boolean") if saved is None else (fp != F.lit(saved))
    return agg.select("row_count", fp.alias("fingerprint"), changed.alias("changed"))
