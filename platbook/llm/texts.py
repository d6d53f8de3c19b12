"""Vectorized splitting of texts into words and lines, without allocating a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platbook.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, ranges, splitmix64

LINE_FEED, SPACE = 0x0A, 0x20


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty spans over a batch of texts. The spans of text i are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer or boolean per span, for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def where(self, mask: np.ndarray) -> "Spans":
        return Spans(
            self.starts[mask], self.ends[mask], lengths_to_offsets(mask)[self.bounds]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of `length` spans within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


@dataclass(frozen=True)
class Texts:
    """Newline-terminated texts in one flat array of bytes or code points. Null texts are treated as empty."""

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def as_bytes(cls, texts: pa.Array) -> "Texts":
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return cls(
            np.frombuffer(b"\n".join([*encoded, b""]), np.uint8),
            lengths_to_offsets(lengths + 1),
        )

    @classmethod
    def as_code_points(cls, texts: pa.Array) -> "Texts":
        utf32 = cls.as_bytes(texts).units.tobytes().decode().encode("utf-32-le")
        return cls(
            np.frombuffer(utf32, np.uint32),
            lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1),
        )

    def alphabet(self) -> np.ndarray:
        """Return all characters up to the highest code point present, for building lookup tables indexed by `units`."""
        return np.arange(self.units.max(initial=0) + 1, dtype=np.uint32).view("U1")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the units in each text where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of units where `mask` is true. The mask must be false at line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs(
            (self.units != SPACE) & ((self.units < 0x09) | (self.units > 0x0D))
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's content, in eight-byte blocks."""
        padded = np.concatenate([self.units.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = (spans.ends - spans.starts) * self.units.itemsize
        n_blocks = (lengths + 7) >> 3
        bounds = lengths_to_offsets(n_blocks)
        byte_offsets = ranges(0, n_blocks) << 3
        blocks = uint64_view[
            np.repeat(spans.starts * self.units.itemsize, n_blocks) + byte_offsets
        ]
        blocks[bounds[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
        sums = np.add.reduceat(
            splitmix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            bounds[:-1],
        )
        return splitmix64(sums + lengths.view(np.uint64))
