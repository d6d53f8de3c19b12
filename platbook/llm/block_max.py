"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel 2011)."""

from collections.abc import Sequence

import numpy as np

from platbook.llm.arrays import run_start_mask, ranges

# Term ids and their positive weights.
SparseVector = tuple[tuple[int, ...], tuple[float, ...]]


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks of adjacent vectors and stores their maximum weights.

    The maxima give an upper bound on the scores in a block. Blocks are scanned by descending bound until no
    remaining block can improve the top k. The bounds are tightest when similar vectors are adjacent in the input.
    """

    def __init__(self, vectors: Sequence[SparseVector], block_size: int = 32):
        terms = np.array(
            [term for row_terms, _ in vectors for term in row_terms], np.int64
        )
        term_order = np.argsort(terms, kind="stable")
        self._rows = np.repeat(
            np.arange(len(vectors)), [len(row_terms) for row_terms, _ in vectors]
        )[term_order]
        self._weights = np.array(
            [weight for _, row_weights in vectors for weight in row_weights]
        )[term_order]
        # A cell holds the postings of one term within one block.
        self._cell_starts = np.flatnonzero(
            run_start_mask(terms[term_order], self._rows // block_size)
        )
        self._cell_sizes = np.diff(self._cell_starts, append=len(terms))
        self._cell_terms = terms[term_order][self._cell_starts]
        self._cell_blocks = self._rows[self._cell_starts] // block_size
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_starts)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and scores of the top k vectors sharing a term with the query. Ties go to the earlier row."""
        terms, weights = query
        first_cells = np.searchsorted(self._cell_terms, terms)
        cell_counts = np.searchsorted(self._cell_terms, terms, "right") - first_cells
        cells = ranges(first_cells, cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        upper_bounds = np.bincount(
            self._cell_blocks[cells], query_weights * self._cell_maxima[cells]
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[self._cell_blocks[cells]]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        n_scanned = 0
        while n_scanned < len(upper_bounds) and (
            len(rows) < k or upper_bounds[block_order[n_scanned]] >= scores[-1]
        ):
            # Scan more blocks in each iteration to keep the number of NumPy calls logarithmic.
            in_batch = (n_scanned <= block_ranks) & (block_ranks < 4 * n_scanned + 4)
            n_scanned = 4 * n_scanned + 4
            sizes = self._cell_sizes[cells[in_batch]]
            postings = ranges(self._cell_starts[cells[in_batch]], sizes)
            sums = np.bincount(
                self._rows[postings],
                self._weights[postings] * np.repeat(query_weights[in_batch], sizes),
            )
            candidates = np.flatnonzero(sums >= scores[-1] if len(rows) == k else sums)
            rows = np.append(rows, candidates)
            scores = np.append(scores, sums[candidates])
            top_k = np.lexsort([rows, -scores])[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores
