"""Encode Arrow string arrays with a Hugging Face ``tokenizers`` tokenizer."""

import os
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
from tokenizers import Tokenizer

from wardcast.llm.batches import WHITESPACE_MASK, CachingEncoder, make_byte_mask

MAX_CACHED_WORDS = 500_000

_PARTS_PER_CALL = 512
_NO_SPLITS = np.zeros((256, 256), bool)
_WORD_ENDS = np.outer(~WHITESPACE_MASK, WHITESPACE_MASK) | np.outer(
    make_byte_mask(string.ascii_letters), make_byte_mask(".,")
)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, by_words: bool) -> CachingEncoder:
    """Build a text encoder without truncation or special tokens, cached per worker for reuse across tasks.

    Use ``by_words`` with tokenizers that drop whitespace and split punctuation from letters.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) if by_words else None
    word_end_ids = {
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    }

    def encode_batch(parts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        ]

    def encode_concatenated(words: list[str]) -> dict[str, list[int]]:
        """Encode words as one string to reduce call overhead, then split the ids at end-of-word tokens.

        Each word must have exactly one end-of-word token. Return an empty dict if the counts don't match.
        """
        (ids,) = encode_batch([" ".join(words)])
        end_offsets = [
            stop for stop, token_id in enumerate(ids, 1) if token_id in word_end_ids
        ]
        spans = (
            zip(words, [0, *end_offsets], end_offsets)
            if len(end_offsets) == len(words)
            else ()
        )
        return {word: ids[start:stop] for word, start, stop in spans}

    def encode_parts(parts: list[str]) -> Iterator[list[int]]:
        for batch in batched(parts, _PARTS_PER_CALL):
            ids_by_part = encode_concatenated(
                [part for part in batch if word_end_ids and part.strip().isalpha()]
            )
            remaining_parts = [part for part in batch if part not in ids_by_part]
            ids_by_part.update(zip(remaining_parts, encode_batch(remaining_parts)))
            yield from map(ids_by_part.get, batch)

    return CachingEncoder(
        _WORD_ENDS if by_words else _NO_SPLITS, encode_parts, MAX_CACHED_WORDS
    )
