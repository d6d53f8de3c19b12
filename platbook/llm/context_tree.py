"""Code lengths under prediction by partial matching (Cleary and Witten 1984; escape method C of Moffat 1990).

A node represents a byte string, encoded as an integer: a leading 1 bit followed by the bytes. The root is 1, and
`node >> 8` is the context that precedes the node's last byte.
"""

from dataclasses import dataclass

import numpy as np

# A node's leading 1 bit and its order + 1 bytes must fit in a signed 64-bit integer.
MAX_ORDER = 6


def suffix_nodes(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Return the node id for the last `length` bytes of each n-gram."""
    leading_bit = np.int64(1) << (8 * length)
    return (ngrams & (leading_bit - 1)) | leading_bit


@dataclass(frozen=True)
class _LookupTable:
    """Numeric columns indexed by sorted keys. Missing keys return zeros."""

    keys: np.ndarray
    columns: np.ndarray

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return self.columns[..., indices] * (self.keys[indices] == query_keys)


class ContextTree:
    """Immutable next-byte counts for contexts of up to `order` bytes.

    All suffixes of each node must also be present. Pruning by a count threshold preserves this invariant.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(nodes)
        nodes, counts = nodes[sort_indices], counts[sort_indices].astype(np.float64)
        self.order = order
        self._counts = _LookupTable(nodes, counts)
        context_lengths = np.searchsorted(
            1 << 8 * np.arange(2, order + 2), nodes, "right"
        )
        backoff_counts = self._counts[suffix_nodes(nodes, context_lengths)]
        contexts, context_indices = np.unique(nodes >> 8, return_inverse=True)
        sums = [
            np.bincount(context_indices, weights)
            for weights in (counts, None, backoff_counts)
        ]
        self._contexts = _LookupTable(contexts, np.array(sums))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each n-gram, given the preceding `order` bytes.

        The coder tries the longest context first and escapes to shorter ones. Bytes seen in a longer context
        are excluded from the shorter ones, so the 256 probabilities sum to one.
        """
        probability = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = n_excluded = np.zeros(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            nodes = suffix_nodes(ngrams[pending], length)
            count = self._counts[nodes]
            total, n_distinct, backoff_total = self._contexts[nodes >> 8]
            escape_count = n_distinct - n_excluded
            unseen = count == 0
            step_prob = np.where(unseen, escape_count, count) / np.maximum(
                total - excluded_total + escape_count, 1
            )
            probability[pending] *= np.where(escape_count > 0, step_prob, 1)
            pending = pending[unseen]
            excluded_total = backoff_total[unseen]
            n_excluded = n_distinct[unseen]
        probability[pending] /= 256 - n_excluded
        return -np.log2(probability)
