"""Compute word shingles and one-permutation MinHash signatures for batches of texts."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardcast.llm.batches import WHITESPACE_MASK, as_list, split_texts
from wardcast.llm.hashing import splitmix64

_WORD_STARTS = np.outer(WHITESPACE_MASK, ~WHITESPACE_MASK)
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class MinHasher:
    """One-permutation MinHash with LSH banding over word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words.
    Shorter texts produce a single shingle, and texts with no words produce none.
    """

    shingle_words: int = 5
    n_bands: int = 40
    band_rows: int = 5

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share no band."""
        return (1 - similarity**self.band_rows) ** self.n_bands

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 encoded text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes. The hash acts as the single MinHash permutation."""
        vocab, token_ids, offsets = split_texts(texts, _WORD_STARTS)
        normalized = pc.ascii_lower(pc.ascii_rtrim_whitespace(vocab)).cast(
            pa.large_binary()
        )
        is_word = (pc.binary_length(normalized).to_numpy() > 0)[token_ids]
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(normalized)),
            np.uint64,
            len(normalized),
        )[token_ids]
        shingles = _hash_shingles(words, self.shingle_words)
        shingle_sets = []
        for start, stop in pairwise(offsets.tolist()):
            # Skip leading whitespace, the only case that produces an empty token.
            start += start < stop and not is_word[start]
            n_shingles = stop - start - self.shingle_words + 1
            hashes = (
                shingles[start : start + n_shingles]
                if n_shingles > 0
                else _hash_shingles(words[start:stop], stop - start)
            )
            hashes = np.sort(hashes)
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the minimum hash in each equal-width bin, or all zeros for an empty set.

        Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its
        own fixed, random probe sequence. Two sets then match in a bin with probability equal to their Jaccard
        similarity.
        """
        n_bins = self.n_bands * self.band_rows
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        bin_ids = np.repeat(
            np.arange(len(shingle_sets)) * n_bins, sizes
        ) + _assign_bins(hashes, n_bins)
        min_indices = np.flatnonzero(np.diff(bin_ids, prepend=-1))
        values = np.zeros(len(shingle_sets) * n_bins, np.uint64)
        is_filled = np.repeat(sizes == 0, n_bins)
        values[bin_ids[min_indices]], is_filled[bin_ids[min_indices]] = (
            hashes[min_indices],
            True,
        )
        empty_bins = np.flatnonzero(~is_filled)
        for attempt in count():
            if not len(empty_bins):
                return values.reshape(len(shingle_sets), n_bins)
            probes = _assign_bins(
                splitmix64(
                    np.arange(n_bins, dtype=np.uint64) + np.uint64(attempt * n_bins)
                ),
                n_bins,
            )
            source_bins = empty_bins + (probes - np.arange(n_bins))[empty_bins % n_bins]
            found = is_filled[source_bins]
            values[empty_bins[found]] = values[source_bins[found]]
            empty_bins = empty_bins[~found]

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band's index with its signature values."""
        keys = splitmix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in (
            self.signatures(shingle_sets)
            .reshape(len(shingle_sets), self.band_rows, self.n_bands)
            .swapaxes(0, 1)
        ):
            keys = splitmix64(keys ^ row)
        return keys.view(np.int64)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:n_shingles]
    for shift in range(1, width):
        combined = combined * _ODD_MULTIPLIER + word_hashes[shift : shift + n_shingles]
    return splitmix64(combined)


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).view(
        np.int64
    )
