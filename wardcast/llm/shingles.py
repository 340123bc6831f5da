"""Word shingles, MinHash probes and exact containment, using only built-in Spark functions.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.bit_tables import BitTable
from wardcast.llm.corpus import join_on_doc_id
from wardcast.operators.joins import fits_in_broadcast, lookup_join
from wardcast.runtime import evaluate_once, materialize

# monotonically_increasing_id starts each partition's ids at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer non-empty partitions than half the cores. Large tables avoid the shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = (n_cores + 1) // 2
    first_rows = df.select(F.monotonically_increasing_id().alias("id")).filter(
        F.col("id") % _IDS_PER_PARTITION == 0
    )
    return (
        df
        if len(first_rows.take(min_partitions)) == min_partitions
        else df.repartition(n_cores)
    )


def with_words(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a ``words`` array, which is empty for null text."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return evaluate_once(df, "words", words).drop("text")


def _runs(
    values: Column, width: int | Column, combine: Callable[[Column], Column]
) -> Column:
    starts = F.when(
        F.size(values) >= width, F.sequence(F.lit(1), F.size(values) - width + 1)
    )
    return F.transform(
        F.coalesce(starts, F.array()),
        lambda start: combine(F.slice(values, start, width)),
    )


def shingle_set(words: Column, width: int | Column) -> Column:
    """Return the distinct shingles of ``width`` words as strings."""
    return F.array_distinct(
        _runs(words, width, lambda shingle: F.concat_ws(" ", shingle))
    )


def shingle_hashes(words: Column, width: int | Column) -> Column:
    """Hash each shingle of ``width`` words, preserving order."""
    return _runs(
        words,
        width,
        lambda shingle: F.xxhash64(F.transform(shingle, lambda word: F.xxhash64(word))),
    )


def permute_hash(shingle_hash: Column, seed: Column) -> Column:
    """Rehash a shingle under the random permutation identified by ``seed``."""
    return F.xxhash64(shingle_hash.bitwiseXOR(seed))


def min_hash(hashes: Column, seed: Column) -> Column:
    """Return the MinHash of an array of shingle hashes under the permutation identified by ``seed``."""
    return F.array_min(
        F.transform(hashes, lambda shingle_hash: permute_hash(shingle_hash, seed))
    )


def least_of(columns: list[Column]) -> Column:
    """Return the row-wise minimum of one or more columns."""
    return F.least(*columns) if len(columns) > 1 else columns[0]


def project_values(
    df: DataFrame, exprs: Iterable[Column]
) -> tuple[DataFrame, list[Column]]:
    """Select doc_id and ``exprs``, and return the projected DataFrame with its value columns."""
    df = df.select(
        "doc_id", *(expr.alias(f"value_{n}") for n, expr in enumerate(exprs))
    )
    return df, [df[name] for name in df.columns[1:]]


def build_shingle_windows(
    texts: DataFrame, width: int, length: int, stride: int
) -> tuple[DataFrame, list[Column]]:
    """Return one row per window of ``length`` shingles in each (doc_id, text), and its ``shingle_hashes`` columns.

    Scalar columns let hashing and MinHash use codegen, which is many times faster than higher-order array functions.
    The last window may extend past the end of the text; its padding shingles match nothing.
    """
    tokenized = with_words(texts).filter(F.size("words") >= width)
    last_start = F.greatest(F.size("words") - width - (length - stride), F.lit(0))
    windows = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    n_words = length + width - 1
    hashed_windows, word_hashes = project_values(
        windows, (F.xxhash64(F.get("words", windows.start + n)) for n in range(n_words))
    )
    return project_values(
        hashed_windows, (F.xxhash64(*word_hashes[n : n + width]) for n in range(length))
    )


def probe_lsh_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join MinHash ``probes`` to an LSH ``index`` on the hash column ``key``.

    The probes are larger than the source texts, and almost none match. If the index is too large to broadcast, a
    Bloom filter of its keys is broadcast instead, and only the probes that pass it are shuffled.
    """
    index = materialize(index)
    n_entries = index.count()
    if not fits_in_broadcast(n_entries):
        probes = materialize(BitTable.bloom_filter(index, "key").keep(probes))
    return lookup_join(probes, index, ["key"], "inner", n_entries)


def compute_exact_containment(
    documents: DataFrame, patterns: DataFrame, candidates: DataFrame
) -> DataFrame:
    """For each candidate (doc_id, pattern), compute the fraction of the pattern's shingles found in the full text.

    ``patterns`` has one row per (pattern, width, words). Only candidate documents are shingled, once per width,
    and shingles are compared as strings. Rows with the same doc_id are aggregated to their maximum containment.
    """
    pattern_shingles = patterns.select(
        "pattern", shingle_set(F.col("words"), F.col("width")).alias("wanted")
    )
    patterns_by_doc = candidates.groupBy("doc_id", "width").agg(
        F.collect_set("pattern").alias("patterns")
    )
    texts = join_on_doc_id(
        documents.select("doc_id", "text"), patterns_by_doc, "patterns"
    )
    doc_shingles = evaluate_once(
        with_words(texts), "present", shingle_set(F.col("words"), F.col("width"))
    )
    pairs = doc_shingles.select(
        "doc_id", "present", F.explode("patterns").alias("pattern")
    )
    joined = lookup_join(pairs, pattern_shingles, ["pattern"], "inner")
    containment = 1 - F.size(F.array_except("wanted", "present")) / F.size("wanted")
    return joined.groupBy("doc_id", "pattern").agg(
        F.max(F.round(containment, 9)).alias("containment")
    )
