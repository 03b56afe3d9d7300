"""Feature views: timestamped entity features with a time to live (TTL)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import seconds_between
from scoreloom.functions.logic import all_not_null
from scoreloom.operators.asof import asof_join
from scoreloom.operators.ranking import get_max_row_per_key


@dataclass(frozen=True)
class FeatureView:
    """Definition of a feature table.

    A row is valid from its ``timestamp`` until a newer row for the same ``entity`` supersedes it or ``ttl`` expires.
    Timestamp ties are resolved by the highest ``revision``. ``features`` maps feature names to SQL types.
    """

    name: str
    entity: str
    revision: str
    features: Mapping[str, str]
    ttl: timedelta
    entity_type: str = "bigint"
    timestamp: str = "event_timestamp"

    @property
    def schema(self) -> str:
        """The view's schema as a DDL string."""
        columns = {
            self.entity: self.entity_type,
            self.revision: "bigint",
            self.timestamp: "timestamp_ntz",
        }
        return ", ".join(
            f"{name} {dtype}" for name, dtype in {**columns, **self.features}.items()
        )

    def newest(self, feature_df: DataFrame, *tiebreakers: str) -> DataFrame:
        """Return the latest row per entity, ignoring the TTL. ``tiebreakers`` order rows with equal revisions."""
        df = feature_df.select(
            self.entity, self.revision, self.timestamp, *self.features, *tiebreakers
        )
        return get_max_row_per_key(
            df, [self.entity], [self.timestamp, self.revision, *tiebreakers]
        ).drop(*tiebreakers)

    def lookup(
        self, keys_df: DataFrame, latest_df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Look up ``features`` for each distinct non-null key. Unmatched keys get nulls and ``found`` set to false."""
        unknown = [name for name in features if name not in self.features]
        if unknown:
            raise ValueError(
                f"the view {self.name} has no feature {', '.join(unknown)}"
            )
        entities_df = (
            keys_df.select(self.entity).where(all_not_null(self.entity)).distinct()
        )
        found = F.col(self.timestamp).isNotNull().alias("found")
        return entities_df.join(latest_df, self.entity, "left").select(
            self.entity, found, self.timestamp, *features
        )

    def join_at(
        self,
        events: DataFrame,
        feature_df: DataFrame,
        *,
        event_id: str,
        event_time: str,
    ) -> DataFrame:
        """Point-in-time join features to events, with nulls where no row was valid. Future rows are never used."""
        return asof_join(
            events,
            feature_df,
            [self.entity],
            event_id=event_id,
            event_time=event_time,
            history_time=self.timestamp,
            prefer=[self.timestamp, self.revision],
            max_age=self.ttl,
        )

    def freshness(
        self,
        events: DataFrame,
        feature_df: DataFrame,
        *,
        event_id: str,
        event_time: str,
    ) -> DataFrame:
        """Count events per day with fresh, expired or absent features, and average the age of the fresh features."""
        matched_df = asof_join(
            events.select(event_id, self.entity, event_time).where(
                all_not_null(self.entity, event_time)
            ),
            feature_df.select(self.entity, self.timestamp, self.revision),
            [self.entity],
            event_id=event_id,
            event_time=event_time,
            history_time=self.timestamp,
            prefer=[self.timestamp],
        )
        is_fresh = F.col(self.timestamp) >= F.col(event_time) - F.lit(self.ttl)
        return matched_df.groupBy(
            F.col(event_time).cast("date").alias("lookup_date")
        ).agg(
            F.count_if(is_fresh).alias("fresh_count"),
            F.count_if(~is_fresh).alias("expired_count"),
            F.count_if(is_fresh.isNull()).alias("absent_count"),
            F.avg(F.when(is_fresh, seconds_between(self.timestamp, event_time))).alias(
                "avg_fresh_age_seconds"
            ),
        )
