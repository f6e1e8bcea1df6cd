"""Point-in-time (as-of) joins of a spine with time series of feature rows.

For every spine row the join returns the newest feature row of the same key at or before its
time, or the first one after it, and never mixes columns of different rows. Spark has no such
join in the DataFrame API, and a range join would pair every spine row with every feature row of
its key. Here all sides are unioned and one running maximum per key finds the match of
any number of feature views at once, so the spine is shuffled once.

The running maximum works on one key *and* one stretch of time (a bucket), so a key that holds a
large share of the rows is spread over as many tasks as it has buckets. The best row before
each bucket is found on a small table with one row for each key and bucket, and carried in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_nan, typed_lit

_EPOCH = dt.datetime(1970, 1, 1)
MICROSECOND = dt.timedelta(microseconds=1)
ONE_DAY = dt.timedelta(days=1)
#: Sorts before every row of a bucket.
_FIRST = -(1 << 63)


def interval(delta: dt.timedelta) -> Column:
    """A day-time interval literal equal to ``delta`` (microsecond precision)."""
    micros = delta // MICROSECOND
    sign = -1 if micros < 0 else 1
    micros = abs(micros)
    days, rem = divmod(micros, 86_400_000_000)
    secs = rem / 1_000_000
    parts = f"INTERVAL '{sign * days} {int(secs // 3600):02d}:{int(secs % 3600 // 60):02d}:{secs % 60:09.6f}' DAY TO SECOND"
    return F.expr(parts)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 of a zone-less or zoned timestamp, as a long.

    ``timestampdiff`` counts calendar microseconds with no time-zone shift for
    ``timestamp_ntz`` columns, so the value is monotone in the timestamp.
    """
    return F.timestamp_diff("MICROSECOND", typed_lit(_EPOCH), ts)


@dataclass(frozen=True)
class TimedRows:
    """Feature rows to match with a spine.

    ``columns`` maps output names to columns of ``rows``. A match is at most ``ttl`` away from the
    spine time; without one any distance will do. Among rows of the same time the greatest
    ``tiebreak`` values win, then the greatest values of ``columns``, in order.
    """

    rows: DataFrame
    time: str
    columns: dict[str, str]
    ttl: dt.timedelta | None
    tiebreak: Sequence[str] = ()
    time_alias: str | None = None


def _in_reach(spine: DataFrame, spine_time: str, view: TimedRows, after: bool) -> DataFrame:
    """Feature rows that some spine row may match, by the first and last spine time.

    Both times are scalar subqueries, so the scan gets them as plain bounds.
    """
    first, last = (spine.select(f(spine_time)).scalar() for f in (F.min, F.max))
    time = F.col(view.time)
    near, far = (time > first, last + interval(view.ttl or ONE_DAY)) if after else (time <= last, first - interval(view.ttl or ONE_DAY))
    rows = view.rows.where(near)
    if view.ttl is None:
        return rows
    return rows.where(time <= far if after else time >= far)


def match_in_time(
    spine: DataFrame,
    views: Sequence[TimedRows],
    keys: Sequence[str],
    spine_time: str,
    after: bool = False,
    bucket: dt.timedelta = ONE_DAY,
) -> DataFrame:
    """Attach to each spine row the nearest row of every view.

    * Every spine row comes out once per occurrence, its columns unchanged; NULL keys or times
      never match.
    * A view's row matches when the keys are equal and its time is at or before the spine time,
      or with ``after`` strictly after it, and within the view's ``ttl``. The nearest in time wins.
    * The matched row is taken whole: its NULLs stay NULL; NaN is returned as NULL. Without a
      match all columns of the view are NULL.

    ``bucket`` is the stretch of time that one task handles for a key at a time.
    """
    keys = list(keys)
    if bucket < MICROSECOND:
        raise ValueError("bucket must be positive")
    width = bucket // MICROSECOND
    sign = -1 if after else 1
    names = [f"_v{i}" for i in range(len(views))]
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()

    def placed(df: DataFrame, time: str, side: int, **row: Column) -> DataFrame:
        at = F.lit(sign) * micros_since_epoch(F.col(time))
        return df.select(
            *keys, F.floor(at / F.lit(width)).cast("long").alias("_b"), at.alias("_at"), F.lit(side).alias("_side"),
            *(c.alias(n) for n, c in row.items()),
        )

    # at equal times a view's rows come before the spine's, or after it where only later ones count
    rows = placed(spine, spine_time, 1, _spine=F.struct(*(F.col(c) for c in spine.columns)))
    for name, view in zip(names, views):
        found = _in_reach(spine, spine_time, view, after).where(known & F.col(view.time).isNotNull())
        values = {**{f"_t{i}": c for i, c in enumerate(view.tiebreak)}, **{f"_c{i}": c for i, c in enumerate(view.columns.values())}}
        found = clean_nan(found.select(*keys, F.col(view.time).alias("_time"), *(F.col(c).alias(n) for n, c in values.items())))
        at = F.lit(sign) * micros_since_epoch(F.col("_time"))
        row = F.struct(at.alias("_at"), *(F.col(n) for n in values), F.col("_time"))
        rows = rows.unionByName(placed(found, "_time", 2 if after else 0, **{name: row}), allowMissingColumns=True)

    by_bucket = rows.groupBy(*keys, "_b").agg(*(F.max(n).alias(n) for n in names), F.max(F.col("_side") == 1).alias("_wanted"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_bucket.select(*keys, "_b", "_wanted", *(F.max(n).over(earlier).alias(n) for n in names)).where(
        F.col("_wanted") & F.coalesce(*(F.col(f"{n}._at") for n in names)).isNotNull()
    )
    carried = carried.drop("_wanted").withColumns({"_at": F.lit(_FIRST), "_side": F.lit(0)})

    so_far = Window.partitionBy(*keys, "_b").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (
        rows.unionByName(carried, allowMissingColumns=True)
        .select("_at", "_side", "_spine", *(F.max(n).over(so_far).alias(n) for n in names))
        .where(F.col("_side") == 1)
    )
    out = [F.col(f"_spine.{c}").alias(c) for c in spine.columns]
    for name, view in zip(names, views):
        row = F.col(name)
        if view.ttl is not None:
            row = F.when(row["_at"] >= F.col("_at") - F.lit(view.ttl // MICROSECOND), row)
        if view.time_alias:
            out.append(row["_time"].alias(view.time_alias))
        out += [row[f"_c{i}"].alias(c) for i, c in enumerate(view.columns)]
    return matched.select(*out)


def point_in_time_join(
    spine: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    spine_time: str,
    feature_time: str,
    feature_columns: Sequence[str],
    ttl: dt.timedelta,
    tiebreak: Sequence[str] = (),
    feature_time_alias: str | None = None,
    bucket: dt.timedelta | None = None,
) -> DataFrame:
    """Attach to each spine row its newest feature row within the TTL.

    A feature row matches when ``spine_time - ttl <= feature_time <= spine_time`` (both ends
    inclusive), so a training set built with it does not leak the future into the past.
    ``feature_time_alias`` adds the matched row's time under that name. For the other rules
    see :func:`match_in_time`.
    """
    if ttl <= dt.timedelta(0):
        raise ValueError("ttl must be positive")
    view = TimedRows(features, feature_time, {c: c for c in feature_columns}, ttl, tiebreak, feature_time_alias)
    return match_in_time(spine, [view], keys, spine_time, bucket=bucket or ONE_DAY)


def features_as_of(
    entities: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    feature_time: str,
    feature_columns: Sequence[str],
    instant: dt.datetime,
    ttl: dt.timedelta,
    tiebreak: Sequence[str] = (),
    time_alias: str = "event_timestamp",
    feature_time_alias: str | None = "feature_event_timestamp",
) -> DataFrame:
    """Features of every distinct entity as of one instant (one spine time for all).

    Equivalent to :func:`point_in_time_join` over a spine of the distinct non-null
    keys, all at ``instant``; with a single instant the time window is a literal
    filter that reaches the scan, and the newest row per key is a plain aggregate.
    """
    from vitalspark.operators.latest import latest_in_range

    keys = list(keys)
    feature_columns = list(feature_columns)
    newest = latest_in_range(
        features.select(*keys, feature_time, *tiebreak, *feature_columns),
        keys,
        feature_time,
        tiebreak,
        instant - ttl,
        instant,
    )
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    wanted = entities.select(*keys).where(not_null).distinct()
    out = wanted.join(newest, keys, "left")
    cols = [*[F.col(k) for k in keys], typed_lit(instant).alias(time_alias)]
    if feature_time_alias:
        cols.append(F.col(feature_time).alias(feature_time_alias))
    cols += [F.col(c) for c in feature_columns]
    return out.select(*cols)
