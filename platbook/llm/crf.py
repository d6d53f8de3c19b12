"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira 2001)."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from platbook.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with feature `weights` for label 1 and transition scores `transitions[previous][next]`."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, items: Iterable[Iterable[str]]) -> list[bool]:
        """Return the most likely labels for a sequence of feature lists (Viterbi decoding). Ties go to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0 = best_1 = 0.0
        backpointers = []
        for features in items:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            if len(backpointers) > 1:
                best_0, best_1 = max(best_0 + trans_00, best_1 + trans_10), max(
                    best_0 + trans_01, best_1 + trans_11
                )
            best_1 += sum(map(self.weights.get, features, repeat(0.0)))
        labels, label = [], best_1 > best_0
        for previous in reversed(backpointers):
            labels.append(label)
            label = previous[label]
        return labels[::-1]


def fit_crf(
    sequences: Sequence[Sequence[Sequence[str]]],
    labels: Sequence[Sequence[bool]],
    regularization: float = 1.0,
    steps: int = 120,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with full-batch Adam."""
    vocab: dict[str, int] = {}
    items = [
        [vocab.setdefault(name, len(vocab)) for name in item]
        for sequence in sequences
        for item in sequence
    ]
    if not items:
        return LinearChainCRF({}, ((0.0, 0.0), (0.0, 0.0)))
    feature_ids = np.array(
        [feature_id for item in items for feature_id in item], np.intp
    )
    item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
    targets = np.array(
        [label for sequence_labels in labels for label in sequence_labels], np.intp
    )
    lengths = np.array([len(sequence) for sequence in sequences])
    starts = lengths_to_offsets(lengths)[:-1]
    by_position = [
        starts[lengths > position] + position for position in range(1, lengths.max())
    ]
    successors = np.setdiff1d(np.arange(len(items)), starts)
    true_pairs = np.bincount(
        2 * targets[successors - 1] + targets[successors], minlength=4
    )

    params, momentum, second_moment = np.zeros((3, len(vocab) + 4))
    for step in range(1, steps + 1):
        emissions = np.bincount(item_ids, params[feature_ids], len(items))
        marginals, pairs = _forward_backward(
            emissions, params[-4:].reshape(2, 2), by_position, successors
        )
        gradient = np.append(
            np.bincount(feature_ids, (targets - marginals)[item_ids], len(vocab)),
            true_pairs - pairs,
        )
        gradient -= regularization * params
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params += (
            0.3 * (1 - step / (steps + 1)) * momentum / (np.sqrt(second_moment) + 1e-8)
        )
    return LinearChainCRF(
        dict(zip(vocab, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    by_position: Sequence[np.ndarray],
    successors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all sequences and return the label 1 marginals and expected transition counts.

    `successors` indexes the items that have a predecessor, and `by_position` groups them by sequence position.
    Messages are log odds of label 1.
    """
    forward = emissions.copy()
    backward = emissions.copy()

    def compute_message(logits: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(scores[0, 1], logits + scores[1, 1]) - np.logaddexp(
            scores[0, 0], logits + scores[1, 0]
        )

    for indices in by_position:
        forward[indices] += compute_message(forward[indices - 1], transitions)
    for indices in reversed(by_position):
        backward[indices - 1] += compute_message(backward[indices], transitions.T)
    joint = (
        transitions.ravel()
        + np.outer(forward[successors - 1], (0, 0, 1, 1))
        + np.outer(backward[successors], (0, 1, 0, 1))
    )
    joint = np.exp(joint - joint.max(axis=1, keepdims=True))
    marginals = np.exp(-np.logaddexp(0, emissions - forward - backward))
    return marginals, (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)
