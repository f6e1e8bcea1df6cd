"""Newest row per key, and the latest-value table kept up to date run by run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_nan, typed_lit


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` values.

    The row travels as one struct whose leading fields are the order columns, so
    ``max`` of the struct picks the newest row and breaks remaining ties on the other
    values; columns are never mixed from different rows. ``max`` is an ordinary
    aggregate, so Spark combines partial maxima before the shuffle and a key holding a
    large share of the rows costs no more than any other. Rows with a NULL key are
    dropped (a NULL key names no entity). NaN in floating columns comes back as NULL.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    clean = clean_nan(df)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    newest = clean.where(not_null).groupBy(*keys).agg(F.max(packed).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def rows_in_time_range(
    df: DataFrame,
    time_col: str,
    start: dt.datetime | None,
    end: dt.datetime | None,
    start_inclusive: bool = True,
) -> DataFrame:
    """Rows with ``start <= time <= end`` (or ``start < time`` when not inclusive).

    Literal bounds on a plain column reach the Parquet scan as pushed filters.
    """
    cond = F.col(time_col).isNotNull()
    if start is not None:
        cond = cond & (
            (F.col(time_col) >= typed_lit(start)) if start_inclusive else (F.col(time_col) > typed_lit(start))
        )
    if end is not None:
        cond = cond & (F.col(time_col) <= typed_lit(end))
    return df.where(cond)


def latest_in_range(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    start: dt.datetime | None,
    end: dt.datetime | None,
) -> DataFrame:
    """Newest row per key among rows with ``start <= time <= end``."""
    return latest_per_key(
        rows_in_time_range(df, time_col, start, end), keys, [time_col, *tiebreak]
    )


def merge_latest(
    table: DataFrame | None,
    new_rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge new rows into a latest-value table: per key the greatest ``order`` wins.

    An older or late row never replaces a newer one, so merging is order-free and
    replaying the same rows changes nothing.
    """
    rows = new_rows if table is None else table.unionByName(new_rows.select(*table.columns))
    return latest_per_key(rows, keys, order)


def lookup_latest(
    keys_df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    time_col: str | None = None,
    as_of: dt.datetime | None = None,
    max_age: dt.timedelta | None = None,
) -> DataFrame:
    """Current values for the distinct non-null keys of ``keys_df``.

    A key without a row in ``table`` gets NULL values. With ``max_age``, a row whose
    time is older than ``as_of - max_age`` counts as absent. The join is a plain
    left equi-join; adaptive execution turns it into a broadcast when the key set is
    small and keeps a sort-merge join otherwise.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    wanted = keys_df.select(*keys).where(not_null).distinct()
    rows = table
    if max_age is not None:
        if as_of is None or time_col is None:
            raise ValueError("max_age needs as_of and time_col")
        rows = rows.where(F.col(time_col) >= typed_lit(as_of - max_age))
    return wanted.join(rows, keys, "left")
