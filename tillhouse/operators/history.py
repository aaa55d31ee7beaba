"""Type 2 slowly changing dimensions (SCD2): each change to a member creates a version with a new surrogate key.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). Updates return the full history
table, so that closing old versions and inserting new ones takes a single write.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import join_on, lookup_join, lookup_join_all, union_all
from tillhouse.operators.ranking import first_per_group, get_next_key, with_row_number
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.session import materialize


@dataclass(frozen=True)
class Scd2Columns:
    """Column names of an SCD2 table: the surrogate ``key``, the natural key ``member``, and the attributes."""

    key: str
    member: str
    attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All column names in table order."""
        return [
            self.key,
            self.member,
            *self.attributes,
            "is_current",
            "start_date",
            "end_date",
        ]


def open_versions(
    members: DataFrame, scd_cols: Scd2Columns, load_time: datetime, first_key: int = 1
) -> DataFrame:
    """Create one current version per member, assigning keys from ``first_key`` in natural key order, nulls first."""
    numbered = with_row_number(members, [scd_cols.member], scd_cols.key, first_key)
    validity = {
        "is_current": F.lit(True),
        "start_date": timestamp_literal(load_time),
        "end_date": F.lit(None).cast("timestamp"),
    }
    return numbered.withColumns(validity).select(scd_cols.columns)


def upsert_history(
    history: DataFrame,
    members: DataFrame,
    scd_cols: Scd2Columns,
    load_time: datetime,
    tracked: Sequence[str] | None = None,
    lowest_key: int = 1,
) -> DataFrame:
    """Close the current versions of the incoming ``members`` and insert a new version for each.

    Members absent from the load are unchanged, and natural key matching is null-safe. If ``tracked`` is given,
    a member is skipped when it has exactly one current version and that version matches on those columns. New
    surrogate keys continue from the largest existing key and are at least ``lowest_key``.
    """
    members = materialize(members)
    duplicates = (
        members.groupBy(scd_cols.member).count().where(F.col("count") > 1).take(1)
    )
    if duplicates:
        raise ValueError(
            f"{scd_cols.member} {duplicates[0][0]!r} is loaded more than once."
        )
    if tracked is not None:
        members = join_on(
            members,
            _get_single_current_versions(history, scd_cols),
            [scd_cols.member, *tracked],
            "anti",
            match_nulls=True,
        )
    new_versions = open_versions(
        members,
        scd_cols,
        load_time,
        max(get_next_key(history, scd_cols.key), lowest_key),
    )

    loaded_members = new_versions.select(scd_cols.member, F.lit(True).alias("_loaded"))
    previously_current = lookup_join(
        history.where("is_current"), loaded_members, [scd_cols.member], match_nulls=True
    ).withColumns(
        {
            "is_current": F.col("_loaded").isNull(),
            "end_date": F.when(
                F.col("_loaded"), timestamp_literal(load_time)
            ).otherwise(F.col("end_date")),
        }
    )
    return _stack(
        scd_cols, history.where(~F.col("is_current")), previously_current, new_versions
    )


def backfill_history(
    history: DataFrame, updates: DataFrame, scd_cols: Scd2Columns
) -> DataFrame:
    """Apply multiple loads at once, creating a version whenever a member's attributes change.

    ``updates`` has one row per member and load: the natural key, the attributes and the load's ``start_date``.
    Existing surrogate keys are preserved; new ones follow in order of start date, then natural key. An update that
    predates a member's current version raises an error, as it would rewrite existing history.
    """
    candidates = materialize(union_all([history.where("is_current"), updates]))
    attributes = F.struct(*scd_cols.attributes)
    is_existing = F.col(scd_cols.key).isNotNull()
    out_of_order_error = F.raise_error(
        F.concat(
            F.lit("Loads came out of order for "), F.col(scd_cols.member).cast("string")
        )
    )
    starts_version = F.when(F.col("_before").isNull(), True).when(
        is_existing, out_of_order_error
    )
    versions = materialize(
        SkewAwareWindow.of(
            candidates.withColumn("_new", ~is_existing),
            [scd_cols.member],
            ["start_date", "_new"],
        )
        .with_previous("_before", attributes)
        .where(starts_version.otherwise(~attributes.eqNullSafe(F.col("_before"))))
        .with_next("end_date", F.col("start_date"))
        .rows()
        .withColumn("is_current", F.col("end_date").isNull())
        .select(scd_cols.columns)
    )
    unkeyed_versions = versions.where(~is_existing).drop(scd_cols.key)
    new_versions = with_row_number(
        unkeyed_versions,
        ["start_date", scd_cols.member],
        scd_cols.key,
        get_next_key(history, scd_cols.key),
    )
    return _stack(
        scd_cols,
        history.where(~F.col("is_current")),
        versions.where(is_existing),
        new_versions,
    )


def get_current_keys(history: DataFrame, scd_cols: Scd2Columns) -> DataFrame:
    """Return each member's current surrogate key, or the largest if a bad load left multiple current versions."""
    return (
        history.where("is_current")
        .groupBy(scd_cols.member)
        .agg(F.max(scd_cols.key).alias(scd_cols.key))
    )


def find_new_or_changed_members(
    members: DataFrame, history: DataFrame, scd_cols: Scd2Columns
) -> DataFrame:
    """Return the ``members`` that have no current version or differ from the current version with the largest key."""
    current = first_per_group(
        history.where("is_current"), [scd_cols.member], [F.desc(scd_cols.key)]
    )
    return join_on(
        members,
        current,
        [scd_cols.member, *scd_cols.attributes],
        "anti",
        match_nulls=True,
    )


def get_surviving_keys(history: DataFrame, scd_cols: Scd2Columns) -> DataFrame:
    """Map each closed version's key to its member's current key (``surviving_key``), where one exists."""
    closed_keys = history.where(~F.col("is_current")).select(
        scd_cols.key, scd_cols.member
    )
    current_keys = get_current_keys(history, scd_cols).withColumnRenamed(
        scd_cols.key, "surviving_key"
    )
    return lookup_join(
        closed_keys, current_keys, [scd_cols.member], "inner", match_nulls=True
    ).drop(scd_cols.member)


def get_versions_as_of(
    history: DataFrame, scd_cols: Scd2Columns, as_of: datetime
) -> DataFrame:
    """Return each member's version at ``as_of``. If versions overlap, use the one with the latest start date."""
    as_of_ts = timestamp_literal(as_of)
    valid_versions = history.where(
        (F.col("start_date") <= as_of_ts)
        & (F.col("end_date").isNull() | (F.col("end_date") > as_of_ts))
    )
    return first_per_group(
        valid_versions, [scd_cols.member], [F.desc("start_date"), F.desc(scd_cols.key)]
    )


def with_next_start(history: DataFrame, scd_cols: Scd2Columns) -> DataFrame:
    """Add ``next_start``: the start date of the member's next version, or null for its latest version."""
    return (
        _build_version_windows(history, scd_cols)
        .with_next("next_start", F.col("start_date"))
        .rows()
    )


def repair_history(history: DataFrame, scd_cols: Scd2Columns) -> DataFrame:
    """Close each version at the start of the next, leaving only the latest current; ``repaired`` flags changed rows."""
    is_latest = F.col("next_start").isNull()
    repairs = {
        "repaired": (F.col("is_current") != is_latest)
        | ~F.col("end_date").eqNullSafe(F.col("next_start")),
        "is_current": is_latest,
        "end_date": F.col("next_start"),
    }
    return (
        with_next_start(history, scd_cols)
        .withColumns(repairs)
        .select(*scd_cols.columns, "repaired")
    )


def compact_history(
    history: DataFrame, scd_cols: Scd2Columns
) -> tuple[DataFrame, DataFrame]:
    """Merge each run of consecutive versions with identical attributes into its last version.

    Returns the compacted history, with the number of ``versions`` merged into each row, and a mapping from each
    removed key to its ``surviving_key``.
    """
    attributes = F.struct(*scd_cols.attributes)
    run_end_key = F.when(~attributes.eqNullSafe(F.col("_after")), F.col(scd_cols.key))
    versions = materialize(
        _build_version_windows(history, scd_cols)
        .with_next("_after", attributes)
        .with_next("_later_survivor", run_end_key)
        .rows()
        .select(
            *scd_cols.columns,
            F.coalesce(run_end_key, "_later_survivor").alias("surviving_key"),
        )
    )
    is_survivor = F.col(scd_cols.key) == F.col("surviving_key")
    runs = versions.groupBy(F.col("surviving_key").alias(scd_cols.key)).agg(
        F.min("start_date").alias("start_date"), F.count("*").alias("versions")
    )
    compacted = versions.where(is_survivor).drop("start_date").join(runs, scd_cols.key)
    return compacted.select(*scd_cols.columns, "versions"), versions.where(
        ~is_survivor
    ).select(scd_cols.key, "surviving_key")


def remap_foreign_keys(
    facts: DataFrame, key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace foreign keys with their ``surviving_key``, using one mapping per column. Unmapped keys are unchanged."""
    lookups = {
        key: mapping.withColumnRenamed("surviving_key", f"_new_{key}")
        for key, mapping in key_mappings.items()
    }
    remapped = lookup_join_all(facts, lookups).withColumns(
        {key: F.coalesce(f"_new_{key}", key) for key in lookups}
    )
    return remapped.select(facts.columns)


def _get_single_current_versions(
    history: DataFrame, scd_cols: Scd2Columns
) -> DataFrame:
    """Return the members that have exactly one current version, with that version's attributes."""
    per_member = history.where("is_current").groupBy(scd_cols.member)
    attributes = [F.min(name).alias(name) for name in scd_cols.attributes]
    return per_member.agg(F.count("*").alias("_open"), *attributes).where(
        F.col("_open") == 1
    )


def _build_version_windows(
    history: DataFrame, scd_cols: Scd2Columns
) -> SkewAwareWindow:
    return SkewAwareWindow.of(history, [scd_cols.member], ["start_date", scd_cols.key])


def _stack(scd_cols: Scd2Columns, *dfs: DataFrame) -> DataFrame:
    return union_all(df.select(scd_cols.columns) for df in dfs)
