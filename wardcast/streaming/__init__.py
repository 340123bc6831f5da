"""Structured Streaming jobs that incrementally update tables as new input files arrive.

Each job processes the files added since its last run in ``output_dir`` and returns the updated
table. There is no watermark, so late rows are always included.
"""
