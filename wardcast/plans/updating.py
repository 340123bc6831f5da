"""Incremental updates to stored tables from the feed of new and revised reports.

Each stored table records the fingerprint of its base load. It is updated incrementally while that load
is unchanged, and fully rebuilt after a new one.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import revisions
from wardcast.runtime import releasing_scratch
from wardcast.sources import files
from wardcast.sources.ledger import Ledger
from wardcast.sources.schemas import REPORT_COLUMNS
from wardcast.sources.tables import read_table, get_table_paths
from wardcast.sources.warehouse import Warehouse


@releasing_scratch()
def merge_revised_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_reports``, which holds the latest version of each report.

    The feed may arrive in full, in batches or more than once; a stale revision never overwrites a newer one.
    Later runs read only new feed files and rewrite only the affected ``crime_id`` ranges.
    """
    crimes, feed = (
        read_table(spark, data_dir, name) for name in ("crimes", "crime_feed")
    )
    crime_paths = get_table_paths(spark, data_dir, "crimes")
    base_versions = revisions.versions_from_loaded(crimes)
    inputs = {
        "load": files.compute_fingerprint(spark, crime_paths),
        "feed_files": files.collect_file_metadata_hashes(
            spark, get_table_paths(spark, data_dir, "crime_feed")
        ),
    }
    target = Ledger(
        Warehouse(spark, output_dir),
        "current_reports",
        base_versions.schema.toNullable().toDDL(),
        ["crime_id"],
    )
    run_no, processed_inputs = target.progress()
    if processed_inputs.get("load") != inputs["load"]:
        merged = revisions.merge_versions(
            base_versions, revisions.versions_from_feed(feed)
        )
        target.start_over(
            run_no,
            merged,
            crimes,
            sum(files.size(spark, path) for path in crime_paths),
            inputs,
        )
    elif new_file_hashes := set(inputs["feed_files"]) - set(
        processed_inputs["feed_files"]
    ):
        updates = revisions.versions_from_feed(
            feed.filter(files.file_metadata_hash().isin(*new_file_hashes))
        )
        ranges = target.touched_ranges(run_no, updates)
        target.rewrite(
            run_no,
            ranges,
            revisions.upsert_versions(target.read(ranges=ranges), updates),
            inputs,
        )
    return target.read().selectExpr(
        *REPORT_COLUMNS, "if(from_feed, 'crime_feed', 'crimes') AS origin", "is_new"
    )


@releasing_scratch()
def refresh_weekly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored weekly counts from the full feed, and return the counts that differ from the base load."""
    warehouse = Warehouse(
        spark,
        output_dir,
        files.compute_fingerprint(spark, get_table_paths(spark, data_dir, "crimes")),
    )
    base_versions = revisions.versions_from_loaded(
        read_table(spark, data_dir, "crimes")
    )
    updates = revisions.versions_from_feed(read_table(spark, data_dir, "crime_feed"))
    if warehouse.has_finished("weekly_counts"):
        counts = revisions.refreshed_weekly_counts(
            warehouse.read("weekly_counts"), base_versions, updates
        )
    else:
        counts = revisions.weekly_counts(base_versions, updates)
    written = warehouse.replace("weekly_counts", counts)
    return written.selectExpr("*", "n_after - n_before AS n_delta").filter(
        "n_delta != 0"
    )
