"""Feature views declared once and asked for by name."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalspark.operators.asof import TimedRows, match_in_time


@dataclass(frozen=True)
class FeatureView:
    """What a set of features is called and where it comes from.

    ``source`` names the table, ``keys`` the entity, ``time`` when a row held, and ``ttl`` how long
    it counts (None: for ever). Of rows of the same time the one recorded last wins, if the
    source has the column ``recorded``.
    """

    name: str
    source: str
    time: str
    fields: tuple[str, ...]
    ttl: dt.timedelta | None
    keys: tuple[str, ...] = ("patient_id",)
    recorded: str = "created"


def chosen_fields(views: Sequence[FeatureView], wanted: Sequence[str]) -> dict[FeatureView, list[str]]:
    """Fields of each view that ``wanted`` (``view:field`` names) asks for, in that order."""
    declared = {v.name: v for v in views}
    chosen: dict[FeatureView, list[str]] = {}
    for name in dict.fromkeys(wanted):
        view, _, field = name.partition(":")
        if view not in declared:
            raise LookupError(f"no feature view is called {view!r} (asked for {name!r})")
        if field not in declared[view].fields:
            raise LookupError(f"feature view {view!r} has no field {field!r}")
        chosen.setdefault(declared[view], []).append(field)
    return chosen


def retrieve_features(
    spine: DataFrame, spine_time: str, views: Sequence[FeatureView], wanted: Sequence[str], read: Callable[[str], DataFrame]
) -> DataFrame:
    """Spine rows with the wanted features as of their time, as columns ``view__field``.

    ``read`` returns a source table by name. Each view is matched by itself, so adding one
    changes neither the rows nor the other views' values. Views with the same keys share one
    shuffle of the spine.
    """
    by_keys: dict[tuple[str, ...], list[TimedRows]] = {}
    for view, fields in chosen_fields(views, wanted).items():
        source = read(view.source)
        recorded = [view.recorded] if view.recorded in source.columns else []
        columns = {f"{view.name}__{f}": f for f in fields}
        by_keys.setdefault(view.keys, []).append(TimedRows(source, view.time, columns, view.ttl, recorded))
    out = spine
    for keys, rows in by_keys.items():
        out = match_in_time(out, rows, keys, spine_time)
    return out.select(*spine.columns, *(f"`{name.replace(':', '__', 1)}`" for name in dict.fromkeys(wanted)))
