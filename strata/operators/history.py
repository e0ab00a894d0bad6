"""SCD Type 2 histories: one row per version of a key, with `valid_from`, `valid_to`, `is_current`.

`valid_to` is exclusive and null while a version is open. Stored histories are not assumed to be
consistent: a key may have gaps, overlaps and any number of current versions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key
from strata.operators.sieve import prefilter
from strata.operators.skew import lookup_join
from strata.operators.timeline import Timeline, following, previous, sum_before


def is_valid_at(timestamp: datetime) -> Column:
    """Return whether a version's validity interval contains `timestamp`."""
    ends_later = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return (F.col("valid_from") <= timestamp) & ends_later


def changed_after(timestamp: datetime) -> Column:
    """Return whether a version was opened or closed after `timestamp`."""
    return (F.col("valid_from") > timestamp) | (F.col("valid_to") > timestamp)


def opened(df: DataFrame, valid_from: datetime) -> DataFrame:
    """Return the rows of `df` as current versions starting at `valid_from`."""
    null_timestamp = F.lit(None).cast("timestamp")
    return df.withColumns(
        {
            "valid_from": F.lit(valid_from),
            "valid_to": null_timestamp,
            "is_current": F.lit(True),
        }
    )


def closed(versions: DataFrame, valid_to: datetime) -> DataFrame:
    """Close `versions` at `valid_to` and mark them as no longer current."""
    return versions.withColumns(
        {"valid_to": F.lit(valid_to), "is_current": F.lit(False)}
    )


def history_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Reconstruct the history as of `timestamp`; `reopened` flags versions closed since then."""
    reopened = F.coalesce(F.col("valid_to") > timestamp, F.lit(False))
    return versions.where(F.col("valid_from") <= timestamp).withColumns(
        {
            "reopened": reopened,
            "is_current": F.col("is_current") | reopened,
            "valid_to": F.when(~reopened, F.col("valid_to")),
        }
    )


@dataclass(frozen=True)
class Versioning:
    """An entity's business keys and the tracked columns whose changes open a new version."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def state(self) -> Column:
        """The tracked values as one struct, in which null equals null and NaN equals NaN."""
        return F.struct(*self.tracked)

    def build(self, records: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
        """Build a full history, with `version_no`, from `records` timestamped by `valid_from`.

        Records with the same key and timestamp are deduplicated, keeping the greatest by
        `tiebreakers`. A record opens a version if it is the first for its key or differs from the
        previous record.
        """
        dedup_keys = [*self.keys, "valid_from"]
        return (
            Timeline.per_key(
                records.select(*dedup_keys, *tiebreakers, *self.tracked),
                self.keys,
                ["valid_from"],
                condense=lambda df: latest_per_key(df, dedup_keys, tiebreakers).drop(
                    *tiebreakers
                ),
            )
            .look(before=previous(self.state))
            .where(~self.state.eqNullSafe(F.col("before")))
            .look(valid_to=following(F.col("valid_from")), earlier=sum_before(F.lit(1)))
            .rows()
            .select(
                *dedup_keys,
                *self.tracked,
                "valid_to",
                F.col("valid_to").isNull().alias("is_current"),
                (F.col("earlier") + 1).cast("int").alias("version_no"),
            )
        )

    def confront(self, current: DataFrame, updates: DataFrame) -> DataFrame:
        """Prefilter `current` by the keys of `updates` and flag changed versions as `outdated`.

        The flag is null for prefilter false positives, which are kept for `reapply_prefilter`.
        `updates` has one row per key and each key has few current versions, so the join is not
        skewed. `updates` is read twice and should be cached.
        """
        states = updates.select(*self.keys, self.state.alias("_incoming"))
        joined = prefilter(current, updates, self.keys).candidates.join(
            states, list(self.keys), "left"
        )
        return joined.withColumn("outdated", self.state != F.col("_incoming")).drop(
            "_incoming"
        )

    def unconfirmed(
        self, updates: DataFrame, compared_versions: DataFrame
    ) -> DataFrame:
        """Return the updates that need a new version because no current version equals them."""
        unchanged_keys = (
            compared_versions.where(~F.col("outdated")).select(*self.keys).distinct()
        )
        return updates.join(unchanged_keys, list(self.keys), "left_anti")

    def preview(self, versions: DataFrame, updates: DataFrame) -> DataFrame:
        """Dry-run a merge, classifying each update as new, reopened, changed or unchanged."""
        current_state = F.when(F.col("is_current"), self.state)
        matched_versions = lookup_join(
            versions, updates.select(*self.keys), self.keys, "left_semi"
        )
        version_stats = matched_versions.groupBy(*self.keys).agg(
            F.count_if("is_current").alias("current_versions"),
            F.count_if(~F.col("is_current")).alias("closed_versions"),
            F.min(current_state).alias("least"),
            F.max(current_state).alias("greatest"),
        )
        is_unchanged = (F.col("least") == self.state) & (
            F.col("greatest") == self.state
        )
        action = (
            F.when(F.col("current_versions").isNull(), "new")
            .when(F.col("current_versions") == 0, "reopened")
            .when(is_unchanged, "unchanged")
            .otherwise("changed")
        )
        return updates.join(version_stats, list(self.keys), "left").select(
            *self.keys,
            *self.tracked,
            F.zeroifnull("current_versions").alias("current_versions"),
            F.zeroifnull("closed_versions").alias("closed_versions"),
            action.alias("action"),
        )

    def timeline(self, versions: DataFrame, *columns: str) -> Timeline:
        """Return a per-key timeline of the given columns, ordered by `valid_from`."""
        projected = versions.select(*self.keys, "valid_from", *columns)
        return Timeline.per_key(projected, self.keys, ["valid_from"])

    def change_feed(self, versions: DataFrame) -> DataFrame:
        """Return the old and new values of every version that differs from its predecessor."""
        old = F.col("before")
        changed_cols = [
            F.when(~old[name].eqNullSafe(F.col(name)), name) for name in self.tracked
        ]
        value_cols = [
            column
            for name in self.tracked
            for column in (
                old[name].alias(f"old_{name}"),
                F.col(name).alias(f"new_{name}"),
            )
        ]
        return (
            self.timeline(versions, *self.tracked)
            .look(before=previous(self.state))
            .where(self.state != old)
            .rows()
            .select(
                *self.keys,
                F.col("valid_from").alias("changed_at"),
                F.concat_ws(",", *changed_cols).alias("changed_columns"),
                *value_cols,
            )
        )

    def audit(self, versions: DataFrame) -> DataFrame:
        """Count integrity violations: one row per key and `problem`, with its `occurrences`."""
        start = F.col("valid_from")
        end = F.col("valid_to")
        next_start = F.col("next_start")
        current_count = F.count_if("is_current")
        violations = {
            "no_current": (current_count == 0).cast("bigint"),
            "many_current": F.when(current_count > 1, current_count),
            "flag_mismatch": F.count_if(F.col("is_current") != end.isNull()),
            "reversed": F.count_if(end <= start),
            "gap": F.count_if(end < next_start),
            "overlap": F.count_if(
                next_start.isNotNull() & (end.isNull() | (end > next_start))
            ),
            "no_change": F.count_if(self.state == F.col("before")),
        }
        return (
            self.timeline(versions, "valid_to", "is_current", *self.tracked)
            .look(before=previous(self.state), next_start=following(start))
            .rows()
            .groupBy(*self.keys)
            .agg(*(count.alias(name) for name, count in violations.items()))
            .unpivot(list(self.keys), list(violations), "problem", "occurrences")
            .where(F.col("occurrences") > 0)
        )

    def misfits(self, versions: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the versions with an incorrect `valid_to` or `is_current`.

        A version should end where the next one starts, and only the last should be current. The
        result includes the expected end as `proper_end`, plus `extra_cols`.
        """
        end = F.col("proper_end")
        return (
            self.timeline(versions, "valid_to", "is_current", *extra_cols)
            .look(proper_end=following(F.col("valid_from")))
            .where(
                ~end.eqNullSafe(F.col("valid_to"))
                | (F.col("is_current") != end.isNull())
            )
            .rows()
            .drop("valid_to", "is_current")
        )

    def mend(self, versions: DataFrame, invalid_versions: DataFrame) -> DataFrame:
        """Return all `versions`, correcting `valid_to` and `is_current` for `invalid_versions`.

        Corrected rows are flagged as `mended`.
        """
        join_keys = [*self.keys, "valid_from"]
        fixes = invalid_versions.select(
            *join_keys, "proper_end", F.lit(True).alias("mended")
        )
        has_fix = F.col("mended").isNotNull()
        end = F.when(has_fix, F.col("proper_end")).otherwise(F.col("valid_to"))
        fixed_cols = {"mended": has_fix, "valid_to": end, "is_current": end.isNull()}
        return (
            versions.join(fixes, join_keys, "left")
            .withColumns(fixed_cols)
            .drop("proper_end")
        )
