"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    lower_start: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background_score: float
) -> list[tuple[int, int, float]]:
    """Return every maximal-scoring segment as (start, stop, score), in linear time (Ruzzo and Tompa, 1999).

    ``positive_scores`` holds (position, score) pairs sorted by position. All other positions score
    ``background_score``, which must be negative.
    """
    candidates: list[_Candidate] = []
    total, stop = 0.0, 0
    for position, score in positive_scores:
        start = position
        total_before = total + background_score * (position - stop)
        total, stop = total_before + score, position + 1
        index = len(candidates) - 1
        while True:
            while index >= 0 and candidates[index].total_before >= total_before:
                index = candidates[index].lower_start
            if index < 0 or candidates[index].total_after >= total:
                break
            start, _, total_before, _, previous_index = candidates[index]
            del candidates[index:]
            index = previous_index
        candidates.append(_Candidate(start, stop, total_before, total, index))
    return [
        (segment.start, segment.stop, segment.total_after - segment.total_before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class ChanceSegments:
    """Extreme-value distribution of segment scores (Karlin and Altschul, 1990).

    Under the null model, the number of segments scoring at least s in n tokens is Poisson distributed with mean
    rate * n * exp(-decay * s).
    """

    rate: float
    decay: float

    @classmethod
    def from_peaks(
        cls, n_tokens: int, threshold: float, n_peaks: int, total_excess: float
    ) -> "ChanceSegments":
        """Fit the distribution to the segments that reached ``threshold`` in ``n_tokens`` tokens of background text.

        Exact log-odds have a decay of 1. One pseudo-observation with that decay keeps the fit finite without peaks.
        """
        decay = min((n_peaks + 1) / (total_excess + 1), 1.0)
        return cls(
            (n_peaks + 1) / (n_tokens + 1) * math.exp(min(decay * threshold, 700)),
            decay,
        )

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the negative log p-value of a segment reaching ``score`` in background text of this length."""
        log_expected = math.log(self.rate) + F.log(n_tokens) - self.decay * score
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )
