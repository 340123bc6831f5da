"""Reproducible random samples of an exact size."""

from pyspark.sql import DataFrame

from wardcast.functions.draws import uniform_random
from wardcast.runtime import materialize

WIDENING_FACTOR = 16


def sample_rows(
    df: DataFrame, size: int, key: str, seed: int, population: int | None = None
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest random values, derived from their unique ``key``. A plain top-N would
    send ``size`` rows from every task to the final one, so rows are pre-filtered by a threshold, which is
    raised if too few pass. ``population`` is an approximate row count that sets the initial threshold;
    it has no effect on which rows are sampled.
    """
    random_value = uniform_random(seed, "sample", key)
    threshold = (2 * size + 100) / max(
        df.count() if population is None else population, 1
    )
    while True:
        sample = materialize(
            df.filter(random_value < threshold).orderBy(random_value, key).limit(size)
        )
        if threshold >= 1 or sample.count() == size:
            return sample
        threshold *= WIDENING_FACTOR
