"""Single-pass approximate aggregations using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.text import clean_label

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch that tracks k items has a count error of at most (this factor / k) * row count.
FREQUENT_SKETCH_ERROR = 3.5


def estimate_distinct_per_year(crimes: DataFrame) -> DataFrame:
    """Estimate distinct reports, cases and blocks per year, with the grand total under a null year."""
    sketch_inputs = {
        "n_reports": F.col("crime_id"),
        # Add a prefix so that empty strings are counted; the sketch would otherwise skip them.
        "n_cases": F.concat(F.lit("#"), clean_label("case_number")),
        "n_blocks": F.concat(F.lit("#"), clean_label("block_name")),
    }
    yearly_sketches = crimes.groupBy("crime_year").agg(
        F.count("*").alias("n_records"),
        *[
            F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    return (
        yearly_sketches.rollup("crime_year")
        .agg(
            F.sum("n_records").alias("n_records"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
        # A rollup returns no rows for empty input, so add the grand total row in that case.
        .unionByName(
            crimes.selectExpr("count(*) AS n_records").filter("n_records = 0"),
            allowMissingColumns=True,
        )
        .fillna(0, list(sketch_inputs))
    )


def find_frequent_values(
    df: DataFrame, value: Column, output_column: str, min_share: float
) -> DataFrame:
    """Find every value that occurs in at least ``min_share`` of the rows, and none below half that share.

    The sketch is sized for an error under a quarter of ``min_share``, and the filter threshold is three
    quarters of ``min_share``.
    """
    n_tracked = int(4 * FREQUENT_SKETCH_ERROR / min_share) + 1
    n_candidates = int(2 / min_share) + 1
    return (
        df.select(value.alias("value"))
        .selectExpr(
            f"approx_top_k(value, {n_candidates}, {n_tracked}) AS top",
            "count(*) AS n_total",
        )
        .select(F.inline("top").alias(output_column, "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= F.col("n_total") * (0.75 * min_share))
    )
