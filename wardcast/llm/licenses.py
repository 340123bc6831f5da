"""Detect license notices with MinHash LSH over sliding windows, using only built-in Spark functions.

Each template is indexed by all of its short passages. Document windows overlap enough that every passage fits in
a single window, which gives a lower bound on their Jaccard similarity. That bound determines the band size:
two rows if the allowed miss probability is still met, and one row for the shortest templates.
Candidate templates are verified by exact containment.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm import shingles
from wardcast.llm.license_templates import LICENSE_TEMPLATES, TEMPLATE_SCHEMA
from wardcast.operators.joins import lookup_join
from wardcast.runtime import materialize


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings. ``window`` and ``stride`` are measured in shingles of ``shingle_words`` words."""

    shingle_words: int = 3
    window: int = 8
    stride: int = 4
    min_containment: float = 0.8
    miss_probability: float = 1e-4

    @property
    def passage(self) -> int:
        """Maximum number of consecutive shingles guaranteed to fit in one window."""
        return self.window - self.stride + 1

    def least_similarity(self, size: int) -> float:
        """Return a lower bound on the Jaccard similarity between a passage and a window.

        Assumes the window contains at least ``min_containment`` of the passage's ``size`` distinct shingles.
        """
        min_overlap = math.ceil(round(self.min_containment * size, 9))
        return min_overlap / (self.window + size - min_overlap)

    @property
    def n_row_pairs(self) -> int:
        """Number of signature row pairs needed to meet ``miss_probability``.

        Covers both a single shingle with one-row bands and a full passage with two-row bands.
        """
        pair_miss_probability = max(
            (1 - self.least_similarity(1)) ** 2,
            1 - self.least_similarity(self.passage) ** 2,
        )
        return math.ceil(math.log(self.miss_probability, pair_miss_probability))

    def collision_probability(self, size: int, band_rows: int) -> float:
        """Return the minimum probability that a passage of ``size`` shingles shares a band with its window."""
        return 1 - (1 - self.least_similarity(size) ** band_rows) ** (
            2 * self.n_row_pairs // band_rows
        )

    def band_rows(self, size: int) -> int:
        """Return the rows per band for a passage of ``size`` shingles: 2 if ``miss_probability`` allows, else 1."""
        return (
            2 if self.collision_probability(size, 2) >= 1 - self.miss_probability else 1
        )


def detect_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Detect licenses in (doc_id, text) rows and return (doc_id, family, license, containment) for each match.

    ``templates`` (family, license, text) defaults to the common licenses. A document matches if it contains at least
    ``min_containment`` of a template's shingles. The best matches in each family are returned, including ties.
    Similar templates, such as a license's opening and its variants, are distinguished by the shingles that differ.

    Null texts, and texts or templates shorter than ``shingle_words`` words, never match. Results are deduplicated,
    documents with a null id are skipped, and other columns are ignored.
    """
    if templates is None:
        templates = documents.sparkSession.range(1, numPartitions=1).select(
            F.inline(_built_in_templates())
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    tokenized = shingles.with_words(templates.select("family", "license", "text"))
    tokenized = tokenized.filter(F.size("words") >= settings.shingle_words)
    tokenized = materialize(
        tokenized.withColumns(
            {"pattern": F.xxhash64("words"), "width": F.lit(settings.shingle_words)}
        )
    )
    patterns = tokenized.select("pattern", "width", "words").distinct()

    probes = _window_bands(shingles.ensure_parallelism(texts), settings)
    candidates = shingles.probe_lsh_index(probes, _passage_bands(patterns, settings))
    matches = shingles.compute_exact_containment(texts, patterns, candidates)
    matches = matches.filter(F.col("containment") >= settings.min_containment)
    matches = _select_best_variants(
        lookup_join(matches, _with_variants(tokenized, settings), ["pattern"], "inner")
    )
    max_containment = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    matches = matches.withColumn("closest", max_containment).filter(
        "containment = closest"
    )
    return matches.select("doc_id", "family", "license", "containment").distinct()


def _with_variants(templates: DataFrame, settings: ScanSettings) -> DataFrame:
    """List the same-family patterns that mostly overlap (``variants``) or fully contain (``part_of``) each template."""
    shingle_set = shingles.shingle_set(F.col("words"), settings.shingle_words)
    template_sets = templates.select(
        "pattern", "family", "license", shingle_set.alias("own")
    )
    other_sets = template_sets.selectExpr(
        "pattern AS other", "family AS other_family", "own AS theirs"
    )
    pairs = template_sets.join(other_sets, F.expr("family <=> other_family"))
    overlap = F.size(F.array_intersect("own", "theirs"))
    is_variant = (
        overlap / F.least(F.size("own"), F.size("theirs")) >= settings.min_containment
    )
    return materialize(
        pairs.groupBy(
            "pattern", "family", "license", F.size("own").alias("n_shingles")
        ).agg(
            F.collect_set(F.when(is_variant, F.col("other"))).alias("variants"),
            F.collect_set(F.when(overlap == F.size("own"), F.col("other"))).alias(
                "part_of"
            ),
        )
    )


def _select_best_variants(matches: DataFrame) -> DataFrame:
    """Drop matches that have a higher-scoring variant in the same document.

    The score (``evidence``) is matched minus missing shingles. Containment alone would favour the shortest template
    once a copyright holder's name is filled in. A complete match can only be superseded by a template that contains
    it, so two variants that are both quoted in full are both retained.
    """
    matches = matches.withColumn(
        "evidence", F.expr("round(n_shingles * (2 * containment - 1))")
    )
    family_matches = F.collect_list(F.struct("pattern", "evidence")).over(
        Window.partitionBy("doc_id", "family")
    )
    competing_patterns = F.expr("if(containment = 1, part_of, variants)")

    def is_better_match(other: Column) -> Column:
        return (other.evidence > F.col("evidence")) & F.array_contains(
            competing_patterns, other.pattern
        )

    return matches.withColumn("rivals", family_matches).filter(
        ~F.exists("rivals", is_better_match)
    )


def _built_in_templates() -> Column:
    rows = F.array(*(F.struct(*map(F.lit, template)) for template in LICENSE_TEMPLATES))
    return rows.cast(f"array<struct<{TEMPLATE_SCHEMA}>>")


def _passage_bands(patterns: DataFrame, settings: ScanSettings) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("hashes") - settings.passage + 1, F.lit(1))
    )
    passages = (
        patterns.withColumn(
            "hashes", shingles.shingle_hashes(F.col("words"), settings.shingle_words)
        )
        .withColumn("start", F.explode(starts))
        .withColumn(
            "hashes", F.array_distinct(F.slice("hashes", "start", settings.passage))
        )
        .withColumn(
            "number", F.explode(F.lit(list(range(0, 2 * settings.n_row_pairs, 2))))
        )
    )
    first_hash, second_hash = (
        shingles.min_hash(F.col("hashes"), F.col("number") + row) for row in (0, 1)
    )
    use_two_rows = F.size("hashes").isin(
        [n for n in range(1, settings.passage + 1) if settings.band_rows(n) == 2]
    )
    keys = F.when(use_two_rows, F.array(first_hash.bitwiseXOR(second_hash))).otherwise(
        F.array(first_hash, second_hash)
    )
    return passages.select(F.explode(keys).alias("key"), "pattern", "width").distinct()


def _window_bands(texts: DataFrame, settings: ScanSettings) -> DataFrame:
    windows, hashes = shingles.build_shingle_windows(
        texts, settings.shingle_words, settings.window, settings.stride
    )
    windows = windows.withColumn(
        "number", F.explode(F.lit(list(range(0, 2 * settings.n_row_pairs, 2))))
    )
    first_hash, second_hash = (
        shingles.least_of(
            [shingles.permute_hash(h, windows.number.bitwiseOR(row)) for h in hashes]
        )
        for row in (0, 1)
    )
    windows = windows.select(
        "doc_id", first_hash.alias("upper"), second_hash.alias("lower")
    )
    return windows.selectExpr(
        "doc_id", "explode(array(upper, lower, upper ^ lower)) AS key"
    )


def build_license_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize ``detect_licenses`` output per document row: doc_id, best license, its containment and all licenses.

    Ties are broken by ascending license name. Documents with no match get a null license, zero containment and an
    empty list.
    """
    best_license = F.min(F.struct(-F.col("containment"), "license"))["license"]
    matches = matches.groupBy("doc_id").agg(
        best_license.alias("license"),
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    report = (
        documents.select("doc_id")
        .join(matches, "doc_id", "left")
        .fillna({"containment": 0.0})
    )
    return report.withColumn("licenses", F.coalesce("licenses", F.array()))
