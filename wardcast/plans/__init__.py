"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, the warehouse directory in which they overwrite them. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
