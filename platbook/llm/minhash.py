"""Shingling, MinHash signatures, and candidate verification within a bounded-size block."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platbook.llm.arrays import (
    GOLDEN_GAMMA,
    SequenceHasher,
    lengths_to_offsets,
    run_start_mask,
    ranges,
    splitmix64,
)
from platbook.llm.batches import with_computed_columns
from platbook.llm.texts import Texts

# Number of hash values computed per NumPy operation, sized to fit in the CPU cache.
_VALUES_PER_BATCH = 100_000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near duplicates: texts whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. A pair at the threshold shares no band with probability `(1 - threshold ** band_rows) ** bands`.
    This false negative rate is three in a million by default, and drops sharply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError("The threshold must be in (0, 1], and all sizes positive.")
        if (1 - self.threshold**self.band_rows) ** self.bands > 0.01:
            raise ValueError(
                "These bands would miss over 1% of pairs at the threshold; use more or shorter ones."
            )

    def sketch(self, docs_df: DataFrame) -> DataFrame:
        """Add `n_shingles`, a 128-bit shingle set `digest`, and one key per band in `bands` (none for an empty set)."""
        return with_computed_columns(
            docs_df,
            "text",
            "n_shingles long, digest binary, bands array<long>",
            self._sketch,
        )

    def link_block(self, block: pa.Table) -> pa.Table:
        """Merge clusters in a block of (label, text, probe) rows by comparing each probe with the other clusters.

        Signatures filter out most pairs, and the rest are verified by exact Jaccard similarity. Already connected
        pairs are skipped, so a block of near duplicates costs about one comparison per row. Returns (node, parent)
        edges from each merged label to the minimum label in its cluster.
        """
        shingles, offsets = self._shingle_sets(block["text"].combine_chunks())
        signatures = self._signatures(shingles, offsets)
        sizes = np.diff(offsets)
        threshold = Fraction(str(self.threshold))
        initial_labels = block["label"].to_numpy()
        labels, pending = initial_labels.copy(), sizes > 0
        for probe in np.flatnonzero(block["probe"].to_numpy() & pending):
            pending[probe] = False
            candidates = np.flatnonzero(pending & (labels != labels[probe]))
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= self._least_agreement
            ]
            if not len(candidates):
                continue
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            candidate_shingles = shingles[
                ranges(offsets[candidates], sizes[candidates])
            ]
            in_probe = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            overlap = np.add.reduceat(
                in_probe, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                overlap * threshold.denominator
                >= (len(probe_shingles) + sizes[candidates] - overlap)
                * threshold.numerator
            ]
            merged_labels = labels[np.append(matches, probe)]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return pa.table(
            {
                "node": initial_labels[labels != initial_labels],
                "parent": labels[labels != initial_labels],
            }
        )

    @property
    def _least_agreement(self) -> float:
        """Minimum number of matching signature values: six standard deviations below the mean at the threshold."""
        expected = self.bands * self.band_rows * self.threshold
        return expected - 6 * math.sqrt(expected * (1 - self.threshold))

    def _sketch(self, column: pa.Array) -> dict[str, pa.Array]:
        shingles, offsets = self._shingle_sets(column)
        sizes = np.diff(offsets)
        digests = np.zeros((len(sizes), 2), np.uint64)
        digests[sizes > 0] = np.column_stack(
            [
                np.add.reduceat(values, offsets[:-1][sizes > 0])
                for values in (shingles, splitmix64(shingles))
            ]
        )
        banded_signatures = self._signatures(shingles, offsets)[sizes > 0].reshape(
            -1, self.bands, self.band_rows
        )
        band_keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.band_rows):
            band_keys = splitmix64(band_keys + banded_signatures[:, :, row])
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array([digest.tobytes() for digest in digests]),
            "bands": pa.ListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * self.bands),
                band_keys.view(np.int64).ravel(),
            ),
        }

    def _shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, plus per-text offsets."""
        texts = Texts.as_bytes(pc.ascii_lower(column))
        words = texts.words()
        lengths = np.clip(words.counts, 1, self.shingle_words)
        counts = words.counts - lengths + 1
        starts = ranges(words.bounds[:-1], counts)
        offsets = lengths_to_offsets(counts)
        shingles = SequenceHasher(texts.hashes(words))(
            starts, starts + np.repeat(lengths, counts)
        )
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using hash functions `a * x + b` modulo 2 ** 32, with odd `a`."""
        n_hashes = self.bands * self.band_rows
        coefficients = splitmix64(
            (
                np.arange(2 * n_hashes, dtype=np.uint64)
                + np.uint64(1 + 2 * n_hashes * self.seed)
            )
            * GOLDEN_GAMMA
        )
        multipliers, increments = coefficients.astype(np.uint32).reshape(2, n_hashes, 1)
        values = shingles.astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        min_hashes = np.zeros((n_hashes, len(non_empty)), np.uint32)
        batch_size = 1 + _VALUES_PER_BATCH // (1 + len(values))
        for start in range(0, n_hashes, batch_size):
            batch = slice(start, start + batch_size)
            hashed = (multipliers[batch] | 1) * values
            hashed += increments[batch]
            min_hashes[batch, non_empty] = np.minimum.reduceat(
                hashed, offsets[:-1][non_empty], axis=1
            )
        return np.ascontiguousarray(min_hashes.T)
