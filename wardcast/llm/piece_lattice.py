"""Streaming Viterbi search over the pieces of a SentencePiece model.

Unigram encoding selects the path with the highest total piece score. BPE scores are merge ranks, so their sum is
not meaningful. However, a piece sequence is the BPE encoding of its text if and only if every adjacent pair encodes
to itself (Berglund and van der Merwe, 2023). Using this as the transition constraint leaves one valid path to each
position, so the same search produces the same ids as standard BPE merging.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_SYMBOL = "▁"
MAX_CACHED_TRANSITIONS = 80_000

_Piece = ModelProto.SentencePiece

# A node is the best path to one position. Nodes are lists because millions are allocated and backpointers are mutated.
_POSITION, _SCORE, _TEXT, _ID, _PREVIOUS = range(5)


class PieceLattice:
    """Encodes normalized text with a unigram or BPE model that has byte fallback and no normalization rules."""

    def __init__(self, serialized_model: bytes):
        model = ModelProto.FromString(serialized_model)
        _validate_model(model)
        self.adds_leading_space = model.normalizer_spec.add_dummy_prefix
        self.surfaces = [
            _piece_to_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        piece_types = list(enumerate(piece.type for piece in model.pieces))
        self._byte_ids = {
            self.surfaces[piece_id][0]: piece_id
            for piece_id, piece_type in piece_types
            if piece_type == _Piece.BYTE
        }
        vocab = {
            self.surfaces[piece_id].decode(): piece_id
            for piece_id, piece_type in piece_types
            if piece_type == _Piece.NORMAL
        }
        self.scores = {
            text: model.pieces[piece_id].score for text, piece_id in vocab.items()
        }
        self.max_piece_length = max(map(len, vocab))

        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._may_follow = (
            lru_cache(MAX_CACHED_TRANSITIONS)(self._stay_apart)
            if is_bpe
            else lambda left, right: True
        )
        self._pieces = ahocorasick.Automaton()
        for text, piece_id in vocab.items():
            self._pieces.add_word(
                text, (len(text), 0.0 if is_bpe else self.scores[text], text, piece_id)
            )
        self._pieces.make_automaton()

    def encode(self, text: str) -> Iterator[int]:
        """Yield the token ids of ``text`` incrementally.

        Only the best paths to the last ``max_piece_length`` positions can still be extended. Each time that window
        advances by its full length, the ids up to those paths' last common node are final and are emitted.
        """
        window_size = self.max_piece_length + 1
        window = [[0, 0.0, "", None, None]] * window_size
        is_valid_transition = self._may_follow
        position = 0
        next_commit = 2 * window_size
        best_score = -inf
        for end_index, (length, score, piece, piece_id) in self._pieces.iter(text):
            if end_index >= position:
                if end_index > position:
                    yield from self._spell_out(
                        window[position % window_size], text[position:end_index]
                    )
                    window = [[end_index, 0.0, "", None, None]] * window_size
                elif end_index >= next_commit:
                    yield from _commit(_find_last_common_node(window))
                    next_commit = end_index + window_size
                position, best_score = end_index + 1, -inf
            previous = window[(position - length) % window_size]
            if previous[_SCORE] + score > best_score and is_valid_transition(
                previous[_TEXT], piece
            ):
                best_score = previous[_SCORE] + score
                window[position % window_size] = [
                    position,
                    best_score,
                    piece,
                    piece_id,
                    previous,
                ]
        yield from self._spell_out(window[position % window_size], text[position:])

    def _spell_out(self, node: list, unknown_text: str) -> list[int]:
        """Commit the path to ``node`` and append byte fallback ids. Safe because no piece spans unknown characters."""
        return _commit(node) + [self._byte_ids[byte] for byte in unknown_text.encode()]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces produces the same two pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            ranks = [
                self.scores.get(first + second, -inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_rank := max(ranks)) == -inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


def _find_last_common_node(window: list[list]) -> list:
    """Return the lowest common ancestor of all nodes in the window."""
    frontier = {node[_POSITION]: node for node in window}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier))[_PREVIOUS]
        frontier[parent[_POSITION]] = parent
    return frontier.popitem()[1]


def _commit(boundary: list) -> list[int]:
    """Return the ids from the previous commit up to ``boundary``, and make it the new root of all paths."""
    ids, node = [], boundary
    while node[_PREVIOUS]:
        ids.append(node[_ID])
        node = node[_PREVIOUS]
    boundary[_PREVIOUS] = None
    return ids[::-1]


def _piece_to_bytes(piece: _Piece, unknown_surface: str) -> bytes:
    """Return the surface form of a piece as bytes."""
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: unknown_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_SYMBOL, " ")
    ).encode()


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
    ):
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError("models that rewrite their input are not supported")
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    pieces = {piece.piece for piece in model.pieces if piece.type == _Piece.NORMAL}
    if not pieces.issuperset("".join(pieces)):
        raise ValueError("every character of a piece must be a piece itself")
