"""Exact nearest-neighbour search for ward imputation, without a cross join.

A donor is a report with a valid ward. The search uses branch and bound over a hierarchical grid: each query point
descends only into cells whose donor bounding box could beat its nearest donor so far, until each cell has a single
donor position. Distant points therefore cost no more than nearby ones. Reports are deduplicated by position, and
positions shared with a donor skip the search. Only cells that remain candidates for some query are subdivided.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators import reports
from wardcast.operators.joins import lookup_join, union_all
from wardcast.runtime import materialize

# Bit width of the integer coordinates, whose unit is half a billionth of a degree of latitude.
POSITION_BITS = 39
BITS_PER_LEVEL = 3

_CELL_KEY = ["square_x", "square_y"]


def _with_map_coordinates(crimes: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` in map units, with longitude scaled by half. Both are null for implausible coordinates."""
    is_plausible = reports.is_northwest_of(settings.PLAUSIBLE_CORNER)
    x = F.expr("bigint(-longitude * 1000000000)")
    y = F.expr("bigint(latitude * 2000000000)")
    return crimes.withColumns(
        {"x": F.when(is_plausible, x), "y": F.when(is_plausible, y)}
    )


def _filter_candidate_donors(
    donors: DataFrame, frontier: DataFrame, shift: int, max_cells: int
) -> DataFrame:
    """Keep the donors in the ``frontier`` cells of side 2 ** shift. ``max_cells`` bounds the number of those cells."""
    cell_donors = donors.withColumns(
        {f"square_{axis}": F.shiftright(axis, shift) for axis in "xy"}
    )
    return lookup_join(
        cell_donors,
        frontier.select(_CELL_KEY).distinct(),
        _CELL_KEY,
        "left_semi",
        max_cells,
    )


def _build_grid_cells(donors: DataFrame, shift: int) -> DataFrame:
    """Group donors into cells of side 2 ** shift, each with its parent, bounding box and a representative ``donor``."""
    cells = donors.groupBy(
        F.shiftright("x", shift).alias("inner_x"),
        F.shiftright("y", shift).alias("inner_y"),
    ).agg(
        F.struct(F.min("x").alias("x"), F.min("y").alias("y")).alias("low"),
        F.struct(F.max("x").alias("x"), F.max("y").alias("y")).alias("high"),
        F.min(F.struct("id_key", "ward", "x", "y")).alias("donor"),
    )
    return cells.withColumns(
        {
            f"square_{axis}": F.shiftright(f"inner_{axis}", BITS_PER_LEVEL)
            for axis in "xy"
        }
    )


def _distance_to_box(low: str, high: str) -> Column:
    """Return the Euclidean distance from (x, y) to the bounding box with corners ``low`` and ``high``."""
    return F.hypot(
        *(
            F.expr(f"greatest({low}.{axis} - {axis}, {axis} - {high}.{axis}, 0)")
            for axis in "xy"
        )
    )


def _join_cells_within_bound(
    frontier: DataFrame, cells: DataFrame, n_cells: int
) -> DataFrame:
    """Tighten each query point's ``bound`` to its nearest donor so far and join the child ``cells`` within it."""
    # Each frontier cell has dozens of children, and most are pruned. To avoid shuffling the pairs, the join runs
    # twice: once to aggregate the bounds and once to filter by them.
    pairs = lookup_join(frontier, cells, _CELL_KEY, "inner", n_cells)
    bounds = pairs.groupBy("x", "y").agg(
        F.min(F.least("bound", _distance_to_box("donor", "donor"))).alias("bound")
    )
    updated_frontier = materialize(frontier.drop("bound").join(bounds, ["x", "y"]))
    # The tolerance allows for floating-point error; the final candidates are compared exactly.
    is_within_bound = _distance_to_box("low", "high") <= F.col("bound") * (1 + 1e-9)
    return lookup_join(updated_frontier, cells, _CELL_KEY, "inner", n_cells).filter(
        is_within_bound
    )


def _find_nearest_donors(query_points: DataFrame, donors: DataFrame) -> DataFrame:
    """Return the nearest donor to each distinct (x, y) as ``best``, including its exact squared distance."""
    frontier = query_points.selectExpr(
        "x", "y", "0L AS square_x", "0L AS square_y", "double('inf') AS bound"
    )
    candidates, max_frontier_cells = [], 1
    for shift in range(POSITION_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        frontier_donors = _filter_candidate_donors(
            donors, frontier, shift + BITS_PER_LEVEL, max_frontier_cells
        )
        cells = materialize(_build_grid_cells(frontier_donors, shift))
        n_cells = cells.count()
        matched_cells = materialize(_join_cells_within_bound(frontier, cells, n_cells))
        candidates.append(matched_cells.filter("low = high").select("x", "y", "donor"))
        non_leaf_cells = matched_cells.filter("low != high")
        frontier = non_leaf_cells.select("x", "y", "inner_x", "inner_y", "bound").toDF(
            *frontier.columns
        )
        max_frontier_cells = min(n_cells, frontier.count())
        if not max_frontier_cells:
            break
    dx, dy = (
        (F.col(axis) - F.col(f"donor.{axis}")).cast("decimal(13, 0)") for axis in "xy"
    )
    nearest_donor = F.min(
        F.struct((dx * dx + dy * dy).alias("squared"), "donor.id_key", "donor.ward")
    )
    return materialize(
        union_all(candidates).groupBy("x", "y").agg(nearest_donor.alias("best"))
    )


def find_nearest_wards(crimes: DataFrame) -> DataFrame:
    """Return the nearest donor's ID, ward and distance in degrees for each report without a valid ward.

    Ties are broken by lowest ``id_key``. All three are null if the coordinates are implausible or no donor exists.
    """
    projected = _with_map_coordinates(crimes)
    has_ward = F.coalesce(reports.has_ward(), F.lit(False))
    donor_id = F.when(has_ward, F.col("id_key"))
    positions = materialize(
        projected.filter(F.isnotnull("x"))
        .groupBy("x", "y")
        .agg(
            F.min(donor_id).alias("id_key"),
            F.min_by("ward", donor_id).alias("ward"),
            F.bool_or(has_ward).alias("has_donor"),
            F.bool_or(~has_ward).alias("needs_donor"),
        )
    )
    donors = positions.filter("has_donor")
    reports_without_ward = materialize(
        projected.filter(~has_ward).select("id_key", "x", "y")
    )
    exact_matches = donors.filter("needs_donor").selectExpr(
        "x", "y", "struct(0BD AS squared, id_key, ward) AS best"
    )
    nearest_donors = union_all(
        [_find_nearest_donors(positions.filter("NOT has_donor"), donors), exact_matches]
    )
    return lookup_join(reports_without_ward, nearest_donors, ["x", "y"]).selectExpr(
        "id_key",
        "best.id_key AS donor_id_key",
        "best.ward AS recovered_ward",
        "sqrt(best.squared) / 2e9 AS distance",
    )
