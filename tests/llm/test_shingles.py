"""Test that input is repartitioned before shingling only when most cores would otherwise be idle."""

from wardcast.llm.shingles import ensure_parallelism


def test_skips_repartition_for_evenly_distributed_input(spark):
    df = spark.range(10_000, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_repartitions_input_with_single_non_empty_partition(spark):
    n_cores = spark.sparkContext.defaultParallelism
    repartitioned_df = ensure_parallelism(
        spark.range(20_000, numPartitions=20).filter("id < 1000")
    )
    assert repartitioned_df.count() == 1000
    assert (
        2 * repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
        >= n_cores
    )
