"""As-of (point-in-time) join of events to a history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.arrays import count_less_or_equal
from scoreloom.functions.logic import all_of, all_not_null
from scoreloom.local import SortedRows, has_at_most_rows
from scoreloom.operators.running import RunningAggregate, add_running_aggregates

# A history with up to this many rows is inlined as a literal to avoid shuffling the events.
INLINE_HISTORY_ROWS = 1_000


def asof_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    event_id: str,
    event_time: str,
    history_time: str,
    prefer: Sequence[str],
    max_age: timedelta | None = None,
) -> DataFrame:
    """Left join each event to one history row with the same join keys and a timestamp at or before the event time.

    If several rows qualify, the one that ranks highest by the ``prefer`` columns is used; its nulls are never filled
    from another row. The added columns are null if there is no match or the selected row is older than ``max_age``.
    Candidate event/history pairs are never generated, so the cost is that of a sort regardless of key skew.
    """
    value_cols = [name for name in history.columns if name not in keys]
    candidate = F.struct(*prefer, *[name for name in value_cols if name not in prefer])
    changes = history.where(all_not_null(*keys, history_time)).select(
        *keys, F.col(history_time).alias(event_time), candidate.alias("_match")
    )
    if has_at_most_rows(changes, INLINE_HISTORY_ROWS):
        matched_df = _asof_binary_search(events, changes, keys, event_time)
    else:
        matched_df = _asof_sort_merge(events, changes, keys, event_time, event_id)

    match = F.col("_match")
    if max_age is not None:
        match = F.when(match[history_time] >= F.col(event_time) - F.lit(max_age), match)
    return matched_df.select(
        *events.columns, *[match[name].alias(name) for name in value_cols]
    )


def _asof_sort_merge(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, event_id: str
) -> DataFrame:
    """Union both sides and take a running max of ``_match`` per key in time order, with changes first on ties."""
    timeline_df = events.withColumns(
        {"_is_event": F.lit(True), "_spread": F.hash(event_id)}
    ).unionByName(
        changes.withColumns({"_is_event": F.lit(False), "_spread": F.hash("_match")}),
        allowMissingColumns=True,
    )
    aggregates = {"_match": RunningAggregate(F.max, F.col("_match"))}
    return add_running_aggregates(
        timeline_df, keys, [time, "_is_event", "_spread"], aggregates
    ).where("_is_event")


def _asof_binary_search(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Collect a small history into a sorted array literal and find each event's match by binary search."""
    best_match = F.max("_match").over(Window.partitionBy(*keys).orderBy(time))
    states = SortedRows.fetch(
        changes.select(F.struct(*keys, time).alias("since"), best_match.alias("match"))
    )
    insertion_point = count_less_or_equal(
        states.literal()["since"], len(states), F.struct(*keys, time)
    )
    state = F.get(states.literal(), insertion_point - 1)
    keys_match = all_of(F.col("_state.since")[key] == F.col(key) for key in keys)
    return events.withColumn("_state", state).withColumn(
        "_match", F.when(keys_match, F.col("_state.match"))
    )
