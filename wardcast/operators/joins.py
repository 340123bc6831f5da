"""Broadcast and salted lookup joins, for when the lookup size and key skew aren't known in advance."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.runtime import materialize

# Excluding strings, lookup rows hold only a few keys and numbers, so this limit amounts to about 100 MB at most.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
ROWS_PER_SALT = 2_000_000
SAMPLES_PER_SALT = 200
MAX_SALTED_KEYS = 10_000


def fits_in_broadcast(n_rows: int, text_bytes: int = 0) -> bool:
    """Return whether a narrow lookup table is within the broadcast limits for row count and string bytes."""
    return n_rows <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES


def sum_text_bytes(*string_cols: Column | str) -> Column:
    """Return an aggregate expression for the total size of the given string columns in bytes."""
    return F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", *string_cols))))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    size: int | None = None,
    text_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup`` table; ``how`` is left, inner, left_semi or left_anti.

    The lookup's row count and string bytes are computed unless ``size`` and ``text_bytes`` provide upper bounds.
    Small lookups are broadcast. Large ones use a shuffle join that salts the hot keys of ``df`` to reduce skew.
    """
    string_cols = [
        name
        for name, data_type in lookup.dtypes
        if data_type in ("string", "array<string>")
    ]
    if size is None or string_cols and text_bytes is None:
        size, text_bytes = lookup.agg(
            F.count("*"), sum_text_bytes(*string_cols)
        ).first()
    if fits_in_broadcast(size, text_bytes or 0):
        return df.join(F.broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Sampling only determines the number of salts per key; every row is joined. A key outside the top
    # MAX_SALTED_KEYS accounts for under 1 / MAX_SALTED_KEYS of the rows and is joined unsalted.
    hot_keys = materialize(
        df.select(keys)
        .sample(min(SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0), seed=0)
        .groupBy(keys)
        .agg(F.ceil(F.count("*") / SAMPLES_PER_SALT).cast("int").alias("_n_salts"))
        .filter("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    # Salting by partition ID distributes even identical rows and is stable across task retries.
    salted_df = df.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    replicated_lookup = lookup.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_n_salts")
        .join(replicated_lookup.drop("_n_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_duplicate_keys(df: DataFrame, *key: str) -> tuple[DataFrame, int]:
    """Return a lookup table of the duplicate ``key`` values and its row count."""
    duplicate_keys = materialize(
        df.groupBy(*key).count().filter("count > 1").select(*key)
    )
    return duplicate_keys, duplicate_keys.count()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
