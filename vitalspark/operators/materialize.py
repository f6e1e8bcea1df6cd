"""The latest-value table, merged incrementally one run per end time.

Each run reads only the event times since the previous run's end, merges them into the
stored table (per key the greatest event time, then tie-break, wins) and publishes a
new version together with its end time. A run that fails publishes nothing, and the
next run continues from the stored end. Because the merge keeps the maximum, running
the ends one by one gives the same table as one run over the whole range. Runs at the
same time start from the same table; the one that ends later merges the other's rows too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators.latest import merge_latest, rows_in_time_range
from vitalspark.sources.store import VersionedTable


class LatestValueStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time_col: str,
        tiebreak: Sequence[str] = (),
        first_window: dt.timedelta = dt.timedelta(days=2),
    ):
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.keys = list(keys)
        self.time_col = time_col
        self.tiebreak = list(tiebreak)
        self.first_window = first_window

    def last_end(self) -> dt.datetime | None:
        last = self.table.latest()
        if last is None:
            return None
        return dt.datetime.fromisoformat(last.meta["end"])

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)

    def materialize(self, source: DataFrame, end: dt.datetime) -> bool:
        """Merge the source rows since the stored end (or ``end - first_window``).

        Returns False, changing nothing, when ``end`` is not after the stored end.
        """
        known = self.table.commits()
        previous = dt.datetime.fromisoformat(known[-1].meta["end"]) if known else None
        if previous is not None and end <= previous:
            return False
        if previous is None:
            rows = rows_in_time_range(source, self.time_col, end - self.first_window, end)
            current = None
        else:
            rows = rows_in_time_range(source, self.time_col, previous, end, start_inclusive=False)
            current = self.read(known[-1].version)
        order = [self.time_col, *self.tiebreak]
        start = previous or end - self.first_window
        seen = {c.version for c in known}
        rows = merge_latest(current, rows, self.keys, order)
        while True:
            mine = self.table.write(rows, meta={"end": end.isoformat(), "start": start.isoformat()})
            seen.add(mine.version)
            others = [c for c in self.table.commits() if c.version not in seen]
            if not others:
                return True
            rows = self.read(mine.version)
            for other in others:
                rows = merge_latest(rows, self.read(other.version), self.keys, order)
                end = max(end, dt.datetime.fromisoformat(other.meta["end"]))
                seen.add(other.version)
