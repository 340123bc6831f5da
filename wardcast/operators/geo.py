"""Coordinate transformations and aggregations for maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators.medians import compute_exact_medians
from wardcast.operators.reports import has_ward, is_northwest_of
from wardcast.runtime import materialize

AXES = ("latitude", "longitude")

# In the map projection, a degree of longitude is half as long as a degree of latitude.
LONGITUDE_SCALE = 0.5
CELLS_PER_DEGREE = 100

# The initial histogram for exact medians uses buckets a few dozen metres wide.
HISTOGRAM_STEP = 5e-6

# Approximate medians have a rank error of at most 1 / 1000 of a ward's report count.
CENTRE_ACCURACY = 1000


def _compute_axis_medians(reports: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact ``median`` and ``n_records`` per group and ``axis`` (an index into ``AXES``)."""
    coordinates = reports.select(
        *keys,
        F.posexplode(F.array(*AXES).cast("array<double>")).alias("axis", "degrees"),
    )
    return compute_exact_medians(
        coordinates, [*keys, "axis"], F.col("degrees"), HISTOGRAM_STEP
    )


def _median_for_axis(axis: str) -> Column:
    return F.max(F.when(F.col("axis") == AXES.index(axis), F.col("median"))).alias(axis)


def compute_median_position(reports: DataFrame) -> dict:
    """Compute the exact median of each coordinate at any data size. An all-null coordinate yields ``None``."""
    return dict.fromkeys(AXES) | {
        AXES[row.axis]: row["median"]
        for row in _compute_axis_medians(reports).collect()
    }


def with_offsets(reports: DataFrame, centre: dict) -> DataFrame:
    """Add ``delta_latitude`` and ``delta_longitude``, the offsets from ``centre`` in degrees."""
    return reports.withColumns(
        {
            f"delta_{axis}": F.col(axis).cast("double") - F.lit(centre[axis])
            for axis in AXES
        }
    )


def _build_label_points(ward_centres: DataFrame, centre: dict) -> DataFrame:
    return with_offsets(ward_centres, centre).select(
        "ward",
        "n_records",
        (F.col("delta_longitude") * LONGITUDE_SCALE).alias("label_x"),
        F.col("delta_latitude").alias("label_y"),
    )


def build_ward_labels(valid_reports: DataFrame) -> DataFrame:
    """Return each ward's exact median position in map coordinates, relative to the median of all reports."""
    # Valid reports never have the unknown ward ID, so it can serve as the sentinel key for the all-wards group.
    all_wards_key = F.lit(settings.UNKNOWN_WARD)
    centres = materialize(
        _compute_axis_medians(
            valid_reports.withColumn("ward", F.explode(F.array("ward", all_wards_key))),
            "ward",
        )
        .groupBy("ward")
        .agg(F.max("n_records").alias("n_records"), *map(_median_for_axis, AXES))
    )
    map_centre = (
        centres.filter(~has_ward())
        .agg(*[F.max(axis).alias(axis) for axis in AXES])
        .first()
    )
    return _build_label_points(centres.filter(has_ward()), map_centre.asDict())


def build_sample_map(sample: DataFrame) -> tuple[dict, DataFrame, DataFrame]:
    """Return the map centre, centred points and ward labels for a sample. The sample must fit in one task."""
    median_cols = [F.median(axis).alias(axis) for axis in AXES]
    centre = sample.agg(*median_cols).first().asDict()
    ward_centres = sample.groupBy("ward").agg(
        F.count("*").alias("n_records"), *median_cols
    )
    return (
        centre,
        with_offsets(sample, centre),
        _build_label_points(ward_centres, centre),
    )


def estimate_ward_centres(crimes: DataFrame) -> DataFrame:
    """Approximate each ward's median position in a single pass over the reports with plausible coordinates."""
    centre_cols = [
        F.percentile_approx(F.col(axis).cast("double"), 0.5, CENTRE_ACCURACY).alias(
            f"centre_{axis}"
        )
        for axis in AXES
    ]
    valid_reports = crimes.filter(
        has_ward() & is_northwest_of(settings.PLAUSIBLE_CORNER)
    )
    return valid_reports.groupBy("ward").agg(
        F.count("*").alias("n_records"), *centre_cols
    )


def aggregate_density_cells(reports: DataFrame) -> DataFrame:
    """Count reports and distinct wards per year, type and spatial grid cell."""
    return reports.groupBy(
        F.year("event_date").alias("event_year"),
        "primary_type",
        F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * CELLS_PER_DEGREE).cast("int").alias("lon_cell"),
    ).agg(F.count("*").alias("n_records"), F.count_distinct("ward").alias("n_wards"))
