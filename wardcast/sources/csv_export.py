"""Read CSV export files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardcast.operators.joins import lookup_join
from wardcast.runtime import materialize, register_cleanup

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files at ``path`` as lines, each with its source file path and block offset."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``read_text``, producing the ``crime_lines`` schema.

    Spark reads large files in blocks. The first pass counts the lines in each block. Later passes number lines
    within each block and offset them by the line counts of the preceding blocks. This avoids processing a whole
    file in a single task or copying the text.
    """
    # All passes must use the same block boundaries. Unless this is set, they depend on the current executor count.
    spark = raw_lines.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
        register_cleanup(lambda: spark.conf.unset(_MIN_PARTITIONS_CONF))

    lines = raw_lines.withColumn("line_id", F.monotonically_increasing_id() + 1)
    block_keys = ["file_name", "block_start"]
    cumulative_lines = F.sum(F.expr("last_id - first_id + 1")).over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = materialize(
        lines.groupBy(block_keys)
        .agg(F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id"))
        .withColumn("shift", cumulative_lines - F.col("last_id"))
    )
    line_no = F.when(
        F.expr("line_id BETWEEN first_id AND last_id"), F.expr("line_id + shift")
    ).otherwise(
        F.raise_error("the CSV files or their blocks changed while they were read")
    )
    return lookup_join(lines, offsets, block_keys).select(
        "line_id", "file_name", line_no.alias("line_no"), "line_text"
    )
