"""A linear-chain conditional random field (CRF) with 0/1 labels and named binary features."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

LabelledSequence = tuple[Sequence[Sequence[str]], Sequence[int]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF whose score sums the feature ``weights`` at positions labelled 1 and ``transitions[previous][next]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, features: Iterable[Iterable[str]]) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0, best_1, backpointers = 0.0, 0.0, []
        for position, feature_names in enumerate(features):
            if position:
                backpointers.append(
                    (
                        best_1 + trans_10 > best_0 + trans_00,
                        best_1 + trans_11 > best_0 + trans_01,
                    )
                )
                best_0, best_1 = max(best_0 + trans_00, best_1 + trans_10), max(
                    best_0 + trans_01, best_1 + trans_11
                )
            else:
                backpointers.append((False, False))
            best_1 += sum([self.weights.get(name, 0.0) for name in feature_names])
        labels, label = [], best_1 > best_0
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[label]
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over padded rows of scores for label 1.

    Returns each position's marginal probability of label 1, and the expected transition counts over all sequences.
    """
    emission_prob = 0.5 + 0.5 * np.tanh(np.clip(scores, -30, 30).T / 2)
    emissions = np.stack([1 - emission_prob, emission_prob], axis=-1)
    exp_transitions = np.exp(transitions)
    valid_mask = (np.arange(len(emission_prob))[:, None] < lengths)[..., None]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for position in range(1, len(emission_prob)):
        forward_msg = forward[position - 1] @ exp_transitions * emissions[position]
        forward[position] = forward_msg / forward_msg.sum(axis=1, keepdims=True)
    for position in range(len(emission_prob) - 1, 0, -1):
        backward_msg = (backward[position] * emissions[position]) @ exp_transitions.T
        backward[position - 1] = np.where(
            valid_mask[position],
            backward_msg / backward_msg.sum(axis=1, keepdims=True),
            1,
        )
    state_scores = forward * backward
    backward_msg = (emissions * backward)[1:]
    backward_msg *= valid_mask[1:] / (
        forward[:-1] @ exp_transitions * backward_msg
    ).sum(axis=-1, keepdims=True)
    return (state_scores[..., 1] / state_scores.sum(axis=-1)).T, forward[:-1].reshape(
        -1, 2
    ).T @ backward_msg.reshape(-1, 2) * exp_transitions


def fit_crf(
    sequences: Sequence[LabelledSequence],
    prior: Mapping[str, float],
    l2_penalty: float = 1.0,
    n_steps: int = 100,
) -> LinearChainCRF:
    """Maximise the conditional likelihood of non-empty labelled sequences using ``n_steps`` of AdaGrad.

    Weights have a Gaussian prior with precision ``l2_penalty``, centred on ``prior`` where given and on zero otherwise.
    """
    if not sequences:
        return LinearChainCRF(dict(prior), [[0.0, 0.0], [0.0, 0.0]])
    lengths = np.array([len(labels) for _, labels in sequences])
    feature_index = {name: idx for idx, name in enumerate(prior)}
    labels = np.zeros((len(sequences), lengths.max()))
    observed_transitions = np.zeros((2, 2))
    occurrences = []
    for row, (features, sequence_labels) in enumerate(sequences):
        labels[row, : len(sequence_labels)] = sequence_labels
        np.add.at(
            observed_transitions,
            (np.array(sequence_labels[:-1], int), np.array(sequence_labels[1:], int)),
            1,
        )
        for flat_position, feature_names in enumerate(features, row * labels.shape[1]):
            occurrences += [
                (flat_position, feature_index.setdefault(name, len(feature_index)))
                for name in feature_names
            ]
    flat_positions, features = np.array(occurrences, int).reshape(-1, 2).T

    prior_mean = np.array(
        [*(prior.get(name, 0.0) for name in feature_index), 0, 0, 0, 0], float
    )
    weights = prior_mean.copy()
    squared_gradients = np.full(len(prior_mean), 1.0)
    for _ in range(n_steps):
        scores = np.bincount(flat_positions, weights[features], labels.size).reshape(
            labels.shape
        )
        marginals, expected_transitions = compute_marginals(
            scores, lengths, weights[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            features, (labels - marginals).ravel()[flat_positions], len(feature_index)
        )
        gradient = np.concatenate(
            [feature_gradient, (observed_transitions - expected_transitions).ravel()]
        ) - l2_penalty * (weights - prior_mean)
        squared_gradients += gradient**2
        weights += 0.5 * gradient / np.sqrt(squared_gradients)
    return LinearChainCRF(
        dict(zip(feature_index, weights.tolist())), weights[-4:].reshape(2, 2).tolist()
    )
