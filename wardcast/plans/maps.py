"""Geospatial jobs that build map tables from report coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators import geo, reports
from wardcast.operators.joins import lookup_join
from wardcast.operators.nearest import find_nearest_wards
from wardcast.operators.sampling import sample_rows
from wardcast.runtime import materialize, releasing_scratch, run_concurrently
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse


def _read_study_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kept_reports(read_table(spark, data_dir, "crimes"))


@releasing_scratch()
def centred_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study reports' coordinates as offsets from their exact median position."""
    study_reports = _read_study_reports(spark, data_dir)
    # Exact medians need multiple passes, so materialize just the coordinate columns.
    centred_reports = geo.with_offsets(
        study_reports,
        geo.compute_median_position(materialize(study_reports.select(*geo.AXES))),
    )
    return centred_reports.select("id_key", "ward", "delta_latitude", "delta_longitude")


@releasing_scratch()
def ward_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ward's label position on the centred map."""
    return materialize(
        geo.build_ward_labels(
            materialize(_read_study_reports(spark, data_dir).select("ward", *geo.AXES))
        ),
        keep=True,
    )


def approx_ward_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ward's median position in a single pass over all reports with coordinates."""
    return geo.estimate_ward_centres(read_table(spark, data_dir, "crimes"))


def map_density_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mapped report counts per year, offence type and grid cell, so that a map can cover all of them."""
    cells = geo.aggregate_density_cells(
        reports.mapped_reports(_read_study_reports(spark, data_dir))
    )
    return Warehouse(spark, output_dir).replace("map_density_cells", cells)


@releasing_scratch()
def crime_map_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = settings.MAP_SAMPLE_SIZE,
    seed: int = settings.SEED,
) -> DataFrame:
    """Write a random sample of study reports, centred on its median position, and its ward labels."""
    crimes = read_table(spark, data_dir, "crimes")
    study_reports, n_crimes = run_concurrently(
        spark, [lambda: reports.kept_reports(crimes), crimes.count]
    )
    sampled_reports = sample_rows(
        study_reports.select("id_key", "ward", *geo.AXES),
        size,
        "id_key",
        seed,
        population=n_crimes,
    )
    centre, points, labels = geo.build_sample_map(sampled_reports)
    warehouse = Warehouse(spark, output_dir)
    warehouse.report("map_centre", **centre)
    return warehouse.replace_all({"map_points": points, "map_ward_labels": labels})[
        "map_points"
    ]


@releasing_scratch()
def recover_missing_wards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing wards for reports with coordinates, using the nearest neighbour with a known ward.

    All reports are written to ``crimes``, so the output directory can serve as the preparation jobs' ``data_dir``.
    """
    crimes = read_table(spark, data_dir, "crimes")
    nearest_wards = materialize(find_nearest_wards(crimes))
    n_missing, n_recovered = nearest_wards.agg(
        F.count("*"), F.count("recovered_ward")
    ).first()
    imputed_crimes = lookup_join(
        crimes,
        nearest_wards.select("id_key", "recovered_ward").dropna(),
        ["id_key"],
        size=n_recovered,
    )
    imputed_crimes = imputed_crimes.withColumn(
        "ward", F.coalesce("recovered_ward", "ward")
    ).select(crimes.columns)
    warehouse = Warehouse(spark, output_dir)
    written_tables = warehouse.replace_all(
        {"crimes": imputed_crimes, "recovered_wards": nearest_wards}
    )
    warehouse.report(
        "recovered_wards", n_recovered=n_recovered, n_unknown=n_missing - n_recovered
    )
    return written_tables["recovered_wards"]
