"""NumPy helpers for ragged arrays: variable-length items concatenated into one flat array."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first item and every item that differs from the previous one in any key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each item's run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking the items in runs of length two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def run_min_mask(is_run_start: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a mask marking each run's minimum, including ties. Integer keys are compared lexicographically."""
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    is_min = np.ones(len(is_run_start), bool)
    for key in keys:
        is_min &= (
            key
            == np.minimum.reduceat(
                np.where(is_min, key, np.iinfo(key.dtype).max), starts
            )[run_ids]
        )
    return is_min


def stable_argsort(labels: np.ndarray) -> np.ndarray:
    """Return a stable argsort of labels in [0, 2**31), using the much faster `np.sort`."""
    return np.sort(labels.astype(np.int64) << 32 | np.arange(len(labels))) & 0xFFFFFFFF


class SequenceHasher:
    """A position-independent rolling hash that hashes any slice of a sequence of 64-bit hashes in constant time."""

    def __init__(self, hashes: np.ndarray, base: int = 0xD6E8FEB86659FD93):
        powers, self._inverses = (
            np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )
