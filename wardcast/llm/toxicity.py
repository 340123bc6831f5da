"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token's toxic rate is smoothed with a Dirichlet prior centred on the rate of the other tokens with the same stem,
which is in turn smoothed toward the corpus rate. Tokens with high log-odds form a lexicon; all others get a constant
negative background score. A linear scan finds every maximal segment, so a short insult is detected even in a long text.
An extreme-value distribution fitted on clean texts gives each segment a length-adjusted p-value, and the significant
segments are aggregated into the text's evidence score.
"""

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.batches import (
    as_list,
    make_byte_mask,
    split_texts,
    prepare_workers,
    split_batches,
    iter_text_slices,
)
from wardcast.llm.bit_tables import BitTable
from wardcast.llm.corpus import (
    bounded_sample,
    rebalance_partitions,
    join_on_doc_id,
    text_or_empty,
)
from wardcast.llm.segments import ChanceSegments, find_maximal_segments
from wardcast.runtime import materialize, ensure_min_parallelism

STEM_CHARS = 5
MAX_TOKEN_CHARS = 40
# Calibration uses out-of-fold scores. No example is assigned to fold ALL_FOLDS, so that index holds nothing out.
N_FOLDS = ALL_FOLDS = 5

_WORD_BYTE_MASK = make_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
_WORD_STARTS = np.outer(~_WORD_BYTE_MASK, _WORD_BYTE_MASK)
_SEPARATORS = bytes(np.flatnonzero(~_WORD_BYTE_MASK).tolist()).decode() + "“”‘’«»„…¡¿–—"

_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
]
_SCAN_SCHEMA = "struct<n_tokens:long, segments:array<struct<start:long, stop:long, log_odds:double>>>"
_SEGMENT_TYPE = pa.struct(
    [("start", pa.int64()), ("stop", pa.int64()), ("log_odds", pa.float64())]
)


def _normalize_tokens(raw_tokens: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(raw_tokens, _SEPARATORS))


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by entry and held-out fold, zeroed below the threshold. An entry is a token, or a stem plus ``*``."""

    entries: pd.Index
    log_odds: np.ndarray
    background: float

    def scan(self, texts: pa.Array, folds: np.ndarray) -> pa.StructArray:
        """Return each text's token count and maximal segments, with offsets in code points."""
        vocab, token_ids, offsets = split_texts(texts, _WORD_STARTS)
        tokens = _normalize_tokens(vocab)
        stems = pc.utf8_slice_codeunits(tokens, 0, STEM_CHARS).dictionary_encode()
        stem_rows = self.entries.get_indexer(
            [f"{stem}*" for stem in as_list(stems.dictionary)]
        )[stems.indices]
        token_rows = self.entries.get_indexer(tokens.to_numpy(zero_copy_only=False))
        # Tokens missing from the lexicon map to row -1, which is all zeros.
        scores = self.log_odds[
            np.where(token_rows >= 0, token_rows, stem_rows)[token_ids],
            np.repeat(folds, np.diff(offsets)),
        ]
        hits = np.flatnonzero(scores)
        starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(vocab).to_numpy()[token_ids])]
        )
        stops = (
            starts[:-1]
            + pc.utf8_length(pc.utf8_rtrim(vocab, _SEPARATORS)).to_numpy()[token_ids]
        )
        segments = []
        for offset, (low, high) in zip(
            offsets.tolist(), pairwise(np.searchsorted(hits, offsets).tolist())
        ):
            text_hits = hits[low:high]
            spans = find_maximal_segments(
                zip((text_hits - offset).tolist(), scores[text_hits].tolist()),
                self.background,
            )
            text_start = starts[offset]
            segments.append(
                [
                    (
                        starts[offset + a] - text_start,
                        stops[offset + b - 1] - text_start,
                        s,
                    )
                    for a, b, s in spans
                ]
            )
        columns = [np.diff(offsets), pa.array(segments, pa.list_(_SEGMENT_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "segments"])


def _scan_text(lexicon: Broadcast, text: Column, fold: Column) -> Column:
    @F.arrow_udf(_SCAN_SCHEMA)
    def scan_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, folds in batches:
            yield from (
                lexicon.value.scan(texts[rows], folds[rows].to_numpy())
                for rows in iter_text_slices(texts)
            )

    return scan_segments(text, fold)


def _significant_passages(
    scan: Column, null_model: ChanceSegments, max_p_value: float
) -> Column:
    scored_segments = F.transform(
        scan.segments,
        lambda segment: segment.withField(
            "surprise", null_model.surprise(segment.log_odds, scan.n_tokens)
        ),
    )
    return F.filter(
        scored_segments, lambda segment: segment.surprise >= -math.log(max_p_value)
    )


def _evidence_score(
    scan: Column, null_model: ChanceSegments, max_p_value: float
) -> Column:
    """Return log1p of the total surprisal of the significant passages, or of the top segment if there are none."""
    total = F.aggregate(
        _significant_passages(scan, null_model, max_p_value),
        F.lit(0.0),
        lambda acc, x: acc + x.surprise,
    )
    return F.log1p(
        F.greatest(
            total,
            null_model.surprise(F.array_max(scan.segments.log_odds), scan.n_tokens),
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier fitted by ``fit_toxicity_model``."""

    lexicon: Broadcast
    chance: ChanceSegments
    max_p_value: float
    intercept: float
    slope: float

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` has a toxicity probability below 0.5. Keeps all columns; does not shuffle."""
        scan_col = f"scan_{uuid.uuid4().hex}"
        scanned = documents.withColumn(
            scan_col, _scan_text(self.lexicon, F.col("text"), F.lit(ALL_FOLDS))
        )
        return scanned.where(self._probability(F.col(scan_col)) < 0.5).drop(scan_col)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, score, predicted and all significant ``passages`` per (doc_id, text) row. Does not shuffle.

        Each passage has ``start`` and ``stop`` (zero-based code point offsets), ``log_odds`` and ``surprise`` (the
        negative log p-value). Null and empty texts get the minimum score and no passages. Duplicate rows and null ids
        are preserved, and other columns are ignored.
        """
        texts = ensure_min_parallelism(documents.select("doc_id", "text"))
        scanned = texts.select(
            "doc_id",
            _scan_text(self.lexicon, F.col("text"), F.lit(ALL_FOLDS)).alias("scan"),
        )
        passages = _significant_passages(
            F.col("scan"), self.chance, self.max_p_value
        ).alias("passages")
        scored = scanned.select(
            "doc_id", self._probability(F.col("scan")).alias("score"), passages
        )
        return scored.select(
            "doc_id",
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            "passages",
        )

    def _probability(self, scan: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -self.intercept
                - self.slope * _evidence_score(scan, self.chance, self.max_p_value)
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    prior_strength: float = 4.0,
    min_log_odds: float = 2.0,
    max_entries: int = 200_000,
    max_p_value: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` documents (doc_id, text) joined to ``labels`` (doc_id, toxic).

    The lexicon holds the ``max_entries`` most frequent tokens and stems whose own or stem-level log-odds reach
    ``min_log_odds``. Texts are deduplicated, null labels are dropped, and conflicting labels resolve to toxic.
    If either class is missing, every text gets the same score, which is below 0.5 if there are no toxic examples.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    labelled = join_on_doc_id(
        documents.select("doc_id", text_or_empty("text")),
        bounded_sample(doc_labels, max_examples, "doc_id"),
    )
    examples = _deduplicate_texts(labelled).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)).cast("int")
    )

    lexicon = spark.sparkContext.broadcast(
        _fit_lexicon(examples, prior_strength, min_log_odds, max_entries)
    )
    scanned = materialize(
        examples.select(
            "toxic", _scan_text(lexicon, F.col("text"), F.col("fold")).alias("scan")
        )
    )
    null_model = _fit_null_model(
        scanned.where("NOT toxic").select("scan.*"), min_log_odds
    )
    bins = (
        scanned.groupBy(
            F.round(_evidence_score(F.col("scan"), null_model, max_p_value), 2), "toxic"
        )
        .count()
        .collect()
    )
    return ToxicityModel(
        lexicon,
        null_model,
        max_p_value,
        *_fit_sigmoid(np.array(sorted(bins), float).reshape(-1, 3)),
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Return one (text, toxic) row per text, toxic if any duplicate is. Only hashes are shuffled to find duplicates."""
    # doc_id is not unique, so add a surrogate key. Materializing keeps it stable across passes.
    indexed = materialize(
        labelled.select(
            "text", "toxic", F.monotonically_increasing_id().alias("row_id")
        )
    )
    selected_ids = indexed.groupBy(F.unhex(F.sha2("text", 256))).agg(
        F.max_by("row_id", "toxic").alias("row_id")
    )
    return rebalance_partitions(
        BitTable.of_ids(materialize(selected_ids), "row_id")
        .keep(indexed)
        .drop("row_id")
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's document frequency by label and fold. Repeats within a text add no evidence and count once."""
    for batch in split_batches(batches):
        vocab, token_ids, offsets = split_texts(batch["text"], _WORD_STARTS)
        tokens = _normalize_tokens(vocab).cast(pa.string()).dictionary_encode()
        n_tokens = len(tokens.dictionary)
        pair_keys = np.sort(
            np.repeat(np.arange(len(batch)), np.diff(offsets)) * n_tokens
            + tokens.indices.to_numpy()[token_ids]
        )
        text_idx, token_idx = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(n_tokens, 1)
        )
        label_fold_idx = (
            batch["toxic"].to_numpy(zero_copy_only=False) * N_FOLDS
            + batch["fold"].to_numpy()
        )
        counts = np.bincount(
            label_fold_idx[text_idx] * n_tokens + token_idx,
            minlength=len(_LABEL_FOLD_COLUMNS) * n_tokens,
        )
        yield pa.record_batch(
            [tokens.dictionary, *counts.reshape(len(_LABEL_FOLD_COLUMNS), n_tokens)],
            ["token", *_LABEL_FOLD_COLUMNS],
        )


def _out_of_fold_counts(counts: np.ndarray) -> np.ndarray:
    """Convert rows of ``_LABEL_FOLD_COLUMNS`` to clean and toxic counts, indexed by row and held-out fold."""
    fold_counts = counts.reshape(-1, 2, N_FOLDS).swapaxes(0, 1)
    totals = fold_counts.sum(axis=2, keepdims=True)
    return np.concatenate([totals - fold_counts, totals], axis=2)


def _fit_lexicon(
    examples: DataFrame, prior_strength: float, min_log_odds: float, max_entries: int
) -> Lexicon:
    sum_exprs = [
        F.coalesce(F.sum(column), F.lit(0)).alias(column)
        for column in _LABEL_FOLD_COLUMNS
    ]
    counts = examples.mapInArrow(
        _count_tokens,
        "token string, "
        + ", ".join(f"{column} long" for column in _LABEL_FOLD_COLUMNS),
    )
    counts = materialize(
        counts.where(F.length("token").between(1, MAX_TOKEN_CHARS))
        .groupBy("token")
        .agg(*sum_exprs)
    )
    total_clean, total_toxic = (
        _out_of_fold_counts(np.array(counts.agg(*sum_exprs).first())) + 1
    )

    def compute_log_odds(*level_counts: np.ndarray) -> np.ndarray:
        toxic_rate = total_toxic / (total_toxic + total_clean)
        for n_clean, n_toxic in level_counts:
            toxic_rate = (n_toxic + prior_strength * toxic_rate) / (
                n_toxic + n_clean + prior_strength
            )
        return np.log(toxic_rate / (1 - toxic_rate) * total_clean / total_toxic)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts, stem_counts = (
                _out_of_fold_counts(batch[name].flatten().to_numpy())
                for name in ("own", "shared")
            )
            token_scores = compute_log_odds(stem_counts - token_counts, token_counts)
            stem_scores = compute_log_odds(stem_counts)
            # Include non-toxic tokens with a toxic stem so they don't fall back to the stem's score.
            selected = np.flatnonzero(
                np.maximum(token_scores, stem_scores).max(axis=1) >= min_log_odds
            )
            for name, (_, n_toxic), scores in (
                ("token", token_counts, token_scores),
                ("stem", stem_counts, stem_scores),
            ):
                fold_scores = pa.array(list(scores[selected]), pa.list_(pa.float64()))
                columns = [
                    batch[name].take(selected),
                    n_toxic[selected, ALL_FOLDS],
                    fold_scores,
                ]
                yield pa.record_batch(columns, ["entry", "uses", "log_odds"])

    # Derive the stem and array columns after repartitioning so that only tokens and counts are shuffled.
    stem = F.concat(F.left("token", F.lit(STEM_CHARS)), F.lit("*"))
    stemmed = (
        counts.repartition(stem)
        .withColumn("stem", stem)
        .withColumn(
            "shared",
            F.array(
                *[
                    F.sum(column).over(Window.partitionBy("stem"))
                    for column in _LABEL_FOLD_COLUMNS
                ]
            ),
        )
        .select("token", "stem", F.array(*_LABEL_FOLD_COLUMNS).alias("own"), "shared")
    )
    entries = stemmed.mapInArrow(
        generate_entries, "entry string, uses long, log_odds array<double>"
    )
    entries = (
        entries.dropDuplicates(["entry"])
        .orderBy(F.desc("uses"), "entry")
        .limit(max_entries)
        .collect()
    )

    scores = np.array([*(row.log_odds for row in entries), [0.0] * (N_FOLDS + 1)])
    scores[scores < min_log_odds] = 0
    n_lexicon_hits = sum(
        row.uses
        for row in entries
        if row.log_odds[ALL_FOLDS] >= min_log_odds and row.entry[-1] != "*"
    )
    # Background tokens make up nearly all clean text, so their score reduces to the log of their share of toxic text.
    background = math.log1p(-(n_lexicon_hits + 1) / (total_toxic[0, ALL_FOLDS] + 1))
    return Lexicon(
        pd.Index([row.entry for row in entries], dtype=object), scores, background
    )


def _fit_null_model(clean_scans: DataFrame, min_score: float) -> ChanceSegments:
    excesses = F.transform("segments.log_odds", lambda score: score - min_score)
    doc_excess = F.aggregate(excesses, F.lit(0.0), lambda acc, x: acc + x)
    n_tokens, n_peaks, total_excess = clean_scans.agg(
        F.sum("n_tokens"), F.sum(F.size("segments")), F.sum(doc_excess)
    ).first()
    return ChanceSegments.from_peaks(
        n_tokens or 0, min_score, n_peaks or 0, round(total_excess or 0.0, 3)
    )


def _fit_sigmoid(bins: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to (evidence, label, count) rows with Newton's method and return (intercept, slope).

    Targets are smoothed away from 0 and 1 as in Platt (1999). A clean pseudo-observation with zero evidence and
    weight 1/3 is added.
    """
    evidence, is_toxic, counts = np.vstack([bins, [0, 0, 1 / 3]]).T
    n_toxic = counts @ is_toxic
    n_clean = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(counts)), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
    return float(weights[0]), max(float(weights[1]), 0.0)
