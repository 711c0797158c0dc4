"""Slowly changing dimensions: type 1 overwrites attributes, type 2 keeps every version."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.functions.columns import concat_matching_names, not_null
from fleetfolio.functions.utc import end_micros, timestamp_literal
from fleetfolio.operators.joins import join_null_safe, lookup
from fleetfolio.operators.keys import get_max_key, with_surrogate_keys
from fleetfolio.operators.ordered import (
    with_row_number,
    plan_slices,
    with_previous_non_null,
)
from fleetfolio.sources.scratch import stage


def upsert_type1(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert `incoming` into `existing`, keeping unmatched existing rows. Rows with a null key are dropped.

    `action` is 'inserted', 'updated' or 'kept', and `changed` lists the attributes that differ in an updated row.
    """
    attributes = [name for name in existing.columns if name != key]
    old, new = F.col("old"), F.col("new")
    joined = (
        existing.filter(not_null(key))
        .select(key, F.struct(*attributes).alias("old"))
        .join(
            incoming.filter(not_null(key)).select(
                key, F.struct(*attributes).alias("new")
            ),
            key,
            "full",
        )
    )
    changed_columns = concat_matching_names(
        {
            name: not_null("old", "new") & ~old[name].eqNullSafe(new[name])
            for name in attributes
        }
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(changed_columns != "", "updated")
        .otherwise("kept")
    )
    latest = F.coalesce(new, old)
    return joined.select(
        key,
        *(latest[name].alias(name) for name in attributes),
        action.alias("action"),
        changed_columns.alias("changed"),
    )


@dataclass(frozen=True)
class Type2Dimension:
    """An SCD type 2 dimension that opens a new version of a member whenever one of its `tracked` columns changes.

    A version is valid from `effective_from` (inclusive) to `effective_to` (exclusive). A null `key` is treated as
    a regular member. Incoming tables must have one row per member, with the key and the tracked columns.
    """

    key: str
    tracked: Sequence[str]
    null_token: str = "NA"

    @property
    def columns(self) -> list[str]:
        return [
            "surrogate_key",
            self.key,
            *self.tracked,
            "effective_from",
            "effective_to",
            "is_current",
        ]

    def change_hash(self) -> Column:
        """Return the SHA-256 of the tracked values. Null hashes as `null_token`, so change detection treats them as equal."""
        string_values = (
            F.coalesce(F.col(name).cast("string"), F.lit(self.null_token))
            for name in self.tracked
        )
        return F.sha2(F.concat_ws("||", *string_values), 256)

    def first_load(self, incoming: DataFrame, load_time: datetime) -> DataFrame:
        """Build the initial history, with one open version per member."""
        return self._open(incoming, load_time, above=0)

    def merge(
        self, history: DataFrame, incoming: DataFrame, load_time: datetime
    ) -> DataFrame:
        """Merge one load into the history. The merge is idempotent, and members absent from the load are unchanged.

        Versions are closed by business key, because legacy histories may contain reused surrogate keys.
        """
        incoming = incoming.withColumn("_hash", self.change_hash())
        should_close = F.col("is_current") & (self.change_hash() != F.col("_hash"))
        updated_history = join_null_safe(
            history, incoming.select(self.key, "_hash"), [self.key], "left"
        ).withColumns(
            {
                "effective_to": F.when(
                    should_close, timestamp_literal(load_time)
                ).otherwise(F.col("effective_to")),
                "is_current": F.when(should_close, False).otherwise(
                    F.col("is_current")
                ),
            }
        )
        new_or_changed = join_null_safe(
            incoming, self._current_hashes(history), [self.key, "_hash"], "left_anti"
        )
        new_versions = self._open(
            new_or_changed, load_time, above=get_max_key(history, "surrogate_key")
        )
        return updated_history.select(self.columns).unionByName(new_versions)

    def change_set(self, history: DataFrame, incoming: DataFrame) -> DataFrame:
        """Preview `merge`, returning each member's `change` type and its number of `versions_to_close`."""
        incoming = incoming.withColumn("_hash", self.change_hash()).withColumn(
            "_new", F.struct(*self.tracked, "_hash")
        )
        joined = join_null_safe(
            self._current_hashes(history), incoming, [self.key, "_hash"], "full"
        )
        members = joined.groupBy(self.key).agg(
            F.max("_new").alias("incoming"),
            F.sum(F.when(not_null("_new"), F.col("count"))).alias("matching"),
            F.sum(F.when(~not_null("_new"), F.col("count"))).alias("differing"),
        )
        is_absent = F.col("incoming").isNull()
        change_type = (
            F.when(is_absent, "absent")
            .when(not_null("matching"), "unchanged")
            .when(not_null("differing"), "changed")
            .otherwise("new")
        )
        return members.select(
            self.key,
            *(F.col("incoming")[name].alias(name) for name in self.tracked),
            F.col("incoming._hash").alias("change_hash"),
            change_type.alias("change"),
            F.when(is_absent, 0)
            .otherwise(F.zeroifnull("differing"))
            .alias("versions_to_close"),
        )

    def replay(self, loads: DataFrame) -> DataFrame:
        """Rebuild the history from a series of loads in one pass instead of one merge per load.

        `loads` has one row per member and load, with the load time as `effective_from`. A member's window
        partition is therefore bounded by the number of loads. Surrogate keys increase with the load time.
        """
        member_window = Window.partitionBy(self.key).orderBy("effective_from")
        versions = stage(
            loads.withColumn(
                "_opens",
                ~self.change_hash().eqNullSafe(
                    F.lag(self.change_hash()).over(member_window)
                ),
            )
            .filter("_opens")
            .withColumn("effective_to", F.lead("effective_from").over(member_window))
            .withColumn("is_current", F.col("effective_to").isNull())
        )
        slice_plan = plan_slices(versions, [], ["effective_from", self.key])
        return with_row_number(versions, slice_plan, "surrogate_key").select(
            self.columns
        )

    def audit(self, history: DataFrame) -> DataFrame:
        """Count each member's versions, reused surrogate keys, and gaps and overlaps between consecutive versions."""
        reused_keys = (
            history.groupBy("surrogate_key")
            .agg(F.count("*").alias("uses"))
            .filter(F.col("uses") > 1)
        )
        spans = history.withColumns(
            {
                "start": F.unix_micros("effective_from"),
                "end": end_micros("effective_to"),
            }
        )
        slice_plan = plan_slices(spans, [self.key], ["start", "end"])
        distinct_spans = (
            lookup(spans, reused_keys, ["surrogate_key"])
            .groupBy(self.key, "start", "end")
            .agg(
                F.count("*").alias("versions"),
                F.count_if("is_current").alias("current_versions"),
                F.count("uses").alias("reused_keys"),
            )
        )
        start = F.col("start")
        end = F.col("end")
        previous_end = F.col("previous_end")

        def count_violations(
            violates_previous: Column, violates_duplicate: Column
        ) -> Column:
            """Count consecutive version pairs with a violation. Versions with the same span count as consecutive."""
            duplicate_violations = F.when(
                violates_duplicate, F.col("versions") - 1
            ).otherwise(0)
            return F.count_if(violates_previous) + F.sum(duplicate_violations)

        members = (
            with_previous_non_null(distinct_spans, slice_plan, "previous_end", end)
            .groupBy(self.key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("versions", "current_versions", "reused_keys")
                ),
                count_violations(previous_end < start, end < start).alias("gaps"),
                count_violations(previous_end > start, end > start).alias(
                    "overlapping"
                ),
            )
        )
        violation_count = F.col("reused_keys") + F.col("gaps") + F.col("overlapping")
        return members.withColumn(
            "is_sound", (F.col("current_versions") == 1) & (violation_count == 0)
        )

    def _current_hashes(self, history: DataFrame) -> DataFrame:
        return (
            history.filter("is_current")
            .groupBy(self.key, self.change_hash().alias("_hash"))
            .count()
        )

    def _open(
        self, members: DataFrame, load_time: datetime, above: Column | int
    ) -> DataFrame:
        validity = {
            "effective_from": timestamp_literal(load_time),
            "effective_to": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
        }
        return (
            with_surrogate_keys(members, "surrogate_key", [self.key], above)
            .withColumns(validity)
            .select(self.columns)
        )
