"""Assign labelled rows to train, test and validation splits, and audit the splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.functions.draws import uniform_random, uniform_noise
from wardcast.operators.joins import lookup_join, find_duplicate_keys, union_all
from wardcast.operators.panel import SERIES_KEY, WeeklyPanel
from wardcast.sources.schemas import WEEKLY_CELL_COLUMNS

CELL_KEY = ("week_date", "ward_text", "primary_type")


def sample(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(F.col("sample_name").isin(*splits))


def weekly_samples(panel: WeeklyPanel, seed: int = settings.SEED) -> DataFrame:
    """Assign each of the panel's labelled cells to 'train', 'test' or 'valid'.

    The latest weeks are 'valid' and the rest are split at random. The training label
    ``n_next_noisy`` adds a small jitter, which smooths the many ties among small counts.
    """
    key_columns = ("week_date", *SERIES_KEY)
    split_name = (
        F.when(F.col("week_date") >= settings.VALID_FROM, "valid")
        .when(
            uniform_random(seed, "split", *key_columns) < settings.TRAIN_FRACTION,
            "train",
        )
        .otherwise("test")
    )
    return panel.inner_cells().select(
        F.col("cell_id").alias("row_id"),
        *WEEKLY_CELL_COLUMNS,
        (
            F.col("n_next") + uniform_noise(settings.LABEL_NOISE, seed, *key_columns)
        ).alias("n_next_noisy"),
        split_name.alias("sample_name"),
    )


def assign_daily_splits(series: DataFrame) -> DataFrame:
    """Assign days up to and including ``FORECAST_TRAIN_END`` to 'train' and later days to 'test'."""
    is_train = F.col("event_date") <= settings.FORECAST_TRAIN_END
    return series.withColumn("sample_name", F.when(is_train, "train").otherwise("test"))


def summarize_tables(tables: dict[str, DataFrame], date_column: str) -> dict[str, dict]:
    """Return the row count, first date and last date of each table."""
    table_dates = union_all(
        df.select(F.lit(name).alias("name"), F.col(date_column).alias("day"))
        for name, df in tables.items()
    )
    summary_rows = (
        table_dates.groupBy("name")
        .agg(F.count("*"), F.min("day"), F.max("day"))
        .collect()
    )
    summaries = dict.fromkeys(tables, (0, None, None)) | {
        name: stats for name, *stats in summary_rows
    }
    return {
        name: dict(zip(("n_rows", "first_date", "last_date"), stats))
        for name, stats in summaries.items()
    }


def audit_splits(cells: DataFrame) -> DataFrame:
    """Report each split's size, date range, validation cut-off violations, duplicate cells and label noise."""
    is_misplaced = (F.col("sample_name") == "valid") != (
        F.col("week_date") >= settings.VALID_FROM
    )
    duplicates, n_duplicates = find_duplicate_keys(cells, *CELL_KEY)
    flagged = lookup_join(
        cells,
        duplicates.withColumn("is_repeated", F.lit(True)),
        list(CELL_KEY),
        size=n_duplicates,
    )
    totals = flagged.groupBy("sample_name").agg(
        F.count("*").alias("n_records"),
        F.min("week_date").alias("first_date"),
        F.max("week_date").alias("last_date"),
        F.count_if(is_misplaced).alias("n_misplaced"),
        F.count("is_repeated").alias("n_repeated_cells"),
        F.avg("n_next").alias("n_next_mean"),
        F.max(F.abs(F.col("n_next_noisy") - F.col("n_next"))).alias("max_noise"),
    )
    share = F.col("n_records") / cells.agg(F.count("*")).scalar()
    return totals.select(
        "sample_name", "n_records", share.alias("share_of_rows"), *totals.columns[2:]
    )
