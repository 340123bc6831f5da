"""Resolve the current version of reports that are revised over time.

The version with the latest parseable ``updated_on`` is current. Ties are broken in favour of the feed, then
the later row. This is a total order, so merging is idempotent and independent of how versions are batched.

Few reports have multiple versions. They are detected from the id column alone, and their latest versions
are resolved from a few narrow columns. Partial aggregation reduces heavily revised reports before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions import dates
from wardcast.functions.text import clean_label
from wardcast.operators import reports
from wardcast.operators.joins import lookup_join, find_duplicate_keys
from wardcast.runtime import evaluate_once, materialize
from wardcast.sources.schemas import REPORT_COLUMNS

WEEKLY_CELL_KEY = ("week_start", "ward", "primary_type")

_LINEAGE_COLUMNS = ("from_feed", "row_key", "is_new")
_COUNT_INPUT_COLUMNS = (
    "crime_id",
    "updated_on",
    "date_text",
    "ward",
    "primary_type",
    *_LINEAGE_COLUMNS,
)


def recency_key(tie_breaker: Column) -> Column:
    """Return a sort key that orders versions from oldest to newest. Null timestamps sort first."""
    return F.struct(
        dates.parse_time(F.col("updated_on")).alias("updated_at"),
        tie_breaker.alias("tie_breaker"),
    )


def versions_from_loaded(crimes: DataFrame) -> DataFrame:
    """Convert loaded reports to versions: the report columns, ``from_feed``, ``row_key`` and ``is_new``."""
    return crimes.selectExpr(
        *REPORT_COLUMNS, "false AS from_feed", "id_key AS row_key", "false AS is_new"
    )


def versions_from_feed(feed: DataFrame) -> DataFrame:
    """Convert feed records to versions. ``is_new`` stays true unless the report is merged with a loaded version."""
    return feed.selectExpr(
        *REPORT_COLUMNS, "true AS from_feed", "delivery_id AS row_key", "true AS is_new"
    )


def _flag_current_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Flag each version with ``was_current`` (latest before the updates) and ``is_current`` (latest after them)."""
    stored = stored.withColumn("is_stored", F.lit(True))
    updates = updates.withColumn("is_stored", F.lit(False))
    versions = stored.unionByName(updates)
    version_key = F.struct("from_feed", "row_key", "is_stored")
    duplicate_ids, n_duplicates = find_duplicate_keys(versions, "crime_id")
    latest = (
        lookup_join(versions, duplicate_ids, ["crime_id"], "left_semi", n_duplicates)
        .withColumn("recency", recency_key(version_key))
        .groupBy("crime_id")
        .agg(
            F.max("recency").tie_breaker.alias("winner"),
            F.max(F.when(F.col("is_stored"), F.col("recency"))).tie_breaker.alias(
                "earlier_winner"
            ),
            F.bool_and("is_new").alias("all_new"),
        )
    )
    return lookup_join(
        stored.unionByName(updates.distinct()), latest, ["crime_id"], size=n_duplicates
    ).withColumns(
        {
            "was_current": F.coalesce(
                F.col("earlier_winner") == version_key, "is_stored"
            ),
            "is_current": F.coalesce(F.col("winner") == version_key, F.lit(True)),
            "is_new": F.coalesce("all_new", "is_new"),
        }
    )


def merge_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current version of each report. Updates may duplicate each other or a stored version."""
    return (
        _flag_current_versions(stored, updates)
        .filter("is_current")
        .select(stored.columns)
    )


def upsert_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``merge_versions`` to a table with one version per report, shuffling only the updated reports."""
    updated_ids = materialize(updates.select("crime_id").distinct())
    n_updated = updated_ids.count()
    matched = materialize(
        lookup_join(current, updated_ids, ["crime_id"], "left_semi", n_updated)
    )
    unmatched = lookup_join(current, updated_ids, ["crime_id"], "left_anti", n_updated)
    return unmatched.unionByName(merge_versions(matched, updates))


def with_weekly_cell(versions: DataFrame) -> DataFrame:
    """Add each version's weekly ``cell`` key; null unless it has a parseable date, a valid ward and a type."""
    has_valid_key = (
        F.isnotnull("event_date") & reports.has_ward() & F.isnotnull("primary_type")
    )
    cell = F.struct(
        dates.week_start("event_date").alias("week_start"),
        "ward",
        clean_label("primary_type").alias("primary_type"),
    )
    return evaluate_once(
        reports.with_event_date(versions), "cell", F.when(has_valid_key, cell)
    )


def weekly_counts(loaded: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the reports in each weekly cell before and after the updates, as ``n_before`` and ``n_after``."""
    versions = _flag_current_versions(
        loaded.select(*_COUNT_INPUT_COLUMNS), updates.select(*_COUNT_INPUT_COLUMNS)
    )
    return (
        with_weekly_cell(versions.filter("was_current OR is_current"))
        .filter("cell IS NOT NULL")
        .groupBy(*[F.col(f"cell.{name}").alias(name) for name in WEEKLY_CELL_KEY])
        .agg(
            F.count_if("was_current").alias("n_before"),
            F.count_if("is_current").alias("n_after"),
        )
    )


def refreshed_weekly_counts(
    stored_counts: DataFrame, loaded: DataFrame, updates: DataFrame
) -> DataFrame:
    """Incrementally refresh a previous ``weekly_counts`` result for the same loaded reports.

    Only reports with updates are recounted. ``updates`` must contain all updates, not just those
    since the previous result.
    """
    affected = lookup_join(
        loaded,
        materialize(updates.select("crime_id").distinct()),
        ["crime_id"],
        "left_semi",
    )
    deltas = weekly_counts(
        materialize(affected.select(*_COUNT_INPUT_COLUMNS)), updates
    ).selectExpr(*WEEKLY_CELL_KEY, "0L AS n_before", "n_after - n_before AS n_after")
    return (
        stored_counts.withColumn("n_after", F.col("n_before"))
        .unionByName(deltas)
        .groupBy(*WEEKLY_CELL_KEY)
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        .filter("n_before > 0 OR n_after > 0")
    )
