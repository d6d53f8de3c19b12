"""Approximate substring matching of item passages, using a q-gram count filter and banded alignment.

By the q-gram lemma (Jokinen and Ukkonen 1991), a passage of m characters that matches with at most k edits shares
at least m - q + 1 - k * q of its q-grams with the match, all on k + 1 adjacent diagonals. Shared q-grams are
counted in diagonal bands that overlap by half, and only bands that reach this threshold are aligned. The filter
has no false negatives.

A passage may start at any offset. A matching passage of at least twice the minimum length always contains a shorter
one that matches at the same error rate. Items are therefore indexed in sections that overlap by twice the minimum
length, and the threshold is derived from the shorter passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from platbook.llm.arrays import lengths_to_offsets, run_start_mask, ranges
from platbook.llm.texts import SPACE, Texts

# Batch sizes that bound the intermediate arrays, even for highly repetitive texts and passages.
HITS_AT_ONCE = 1_000_000
BANDS_PER_BATCH = 4_000

_SENTINEL_CODE_POINT = 0x110000
_HASH_FACTOR = np.uint32(0x9E3779B1)
_UNREACHED = 1 << 62


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define a match.

    A passage is any substring of an item with at least `passage_chars` characters, or the whole item if it is shorter.
    A match allows up to `error_rate` edits per character. Items shorter than `min_chars` would match by chance at that
    rate, so they must match exactly and on word boundaries.
    """

    error_rate: float = 0.1
    gram: int = 7
    passage_chars: int = 50
    min_chars: int = 32

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, 2 * self.passage_chars)
        if (
            self.min_chars > self.passage_chars
            or (self.shared_grams(lengths) < 1).any()
        ):
            raise ValueError(
                "A passage could lose all its q-grams; shorten them or lower the error rate."
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths - self.gram + 1 - self.edits(lengths) * self.gram


@dataclass(frozen=True)
class _Folded:
    """Normalized texts: lowercased, with each run of non-alphanumeric characters collapsed to one space.

    Every text is surrounded by `gap` sentinel code points that match nothing, so an alignment cannot span two texts.
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, gap: int) -> "_Folded":
        texts = Texts.as_code_points(pc.utf8_lower(column))
        in_word = np.char.isalnum(texts.alphabet()).take(texts.units)
        retained = np.flatnonzero(in_word | np.roll(in_word, 1))
        bounds = np.searchsorted(retained, texts.offsets)
        codes = np.insert(
            np.where(in_word, texts.units, SPACE)[retained],
            np.repeat(bounds, gap),
            _SENTINEL_CODE_POINT,
        )
        source_offsets = retained - np.repeat(texts.offsets[:-1], np.diff(bounds))
        # Any text with at least one word has a trailing space, which is excluded from its length.
        lengths = np.maximum(np.diff(bounds) - 1, 0)
        return cls(
            codes,
            bounds[:-1] + gap * np.arange(1, len(bounds)),
            lengths,
            source_offsets,
        )


def _drop_nested_matches(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Drop matches contained in another match of the same item, which overlapping sections can produce."""
    order = np.lexsort(
        [found["edits"], -found["end"], found["start"], found["item"], found["text"]]
    )
    pair_ids = np.cumsum(run_start_mask(found["text"][order], found["item"][order]))
    outermost = order[
        run_start_mask(np.maximum.accumulate(pair_ids << 32 | found["end"][order]))
    ]
    return {name: values[outermost] for name, values in found.items()}


def _gram_hashes(codes: np.ndarray, gram: int, bits: int) -> np.ndarray:
    """Hash the q-gram at every position. Collisions only inflate the counts, so they cause no false negatives."""
    hashes = np.zeros(len(codes) - gram + 1, np.uint32)
    for shift in range(gram):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= _HASH_FACTOR
    return hashes >> np.uint32(32 - bits)


class ShortItemIndex:
    """Exact-match index for items that contain a word but are too short for `QGramIndex`.

    Items are grouped by length and sorted by normalized text.
    """

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        normalized = _Folded.of(items, gap=1)
        self._gap = max(tolerance.min_chars, 1)
        self._by_length = {}
        for length in np.intersect1d(
            normalized.lengths, np.arange(1, tolerance.min_chars)
        ):
            item_ids = np.flatnonzero(normalized.lengths == length)
            phrases = self._phrases(
                normalized.codes, normalized.starts[item_ids], length
            )
            self._by_length[length] = np.sort(phrases), item_ids[np.argsort(phrases)]

    def search(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Return the first exact whole-word match of each item in each text, in the format of `QGramIndex.search`."""
        matches = [
            np.empty((5, 0), np.int64),
            *(self._occurrences(column) if self._by_length else ()),
        ]
        return dict(
            zip(
                ("text", "item", "edits", "start", "end"),
                np.concatenate(matches, axis=1),
            )
        )

    def _occurrences(self, column: pa.Array) -> Iterator[np.ndarray]:
        normalized = _Folded.of(column, self._gap)
        in_word = (normalized.codes != SPACE) & (
            normalized.codes != _SENTINEL_CODE_POINT
        )
        word_starts = np.flatnonzero(in_word & ~np.roll(in_word, 1))
        for length, (phrases, item_ids) in self._by_length.items():
            starts = word_starts[normalized.codes[word_starts + length] == SPACE]
            candidates = self._phrases(normalized.codes, starts, length)
            left = np.searchsorted(phrases, candidates)
            hits = np.flatnonzero(phrases.take(left, mode="clip") == candidates)
            text_ids = np.searchsorted(normalized.starts, starts[hits], "right") - 1
            _, first_hits = np.unique(
                text_ids * len(phrases) + left[hits], return_index=True
            )
            hits = hits[first_hits]
            text_ids = text_ids[first_hits]
            counts = np.searchsorted(phrases, candidates[hits], "right") - left[hits]
            text_ids, positions = np.repeat(
                [text_ids, starts[hits] - self._gap * (text_ids + 1)], counts, axis=1
            )
            first = normalized.origins[positions]
            last = normalized.origins[positions + length - 1]
            yield np.array(
                [
                    text_ids,
                    item_ids[ranges(left[hits], counts)],
                    np.zeros_like(text_ids),
                    first,
                    last + 1,
                ]
            )

    @staticmethod
    def _phrases(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            sliding_window_view(codes, length)[starts]
            .ravel()
            .view(f"S{length * codes.itemsize}")
        )


class QGramIndex:
    """Inverted index from q-gram hashes to their positions in overlapping sections of the items."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        normalized = _Folded.of(items, gap=tolerance.gram)
        stride = 2 * tolerance.passage_chars
        counts = np.maximum((normalized.lengths - 1) // stride, 1) * (
            normalized.lengths >= tolerance.min_chars
        )
        self._items = np.repeat(np.arange(len(counts)), counts)
        section_offsets = ranges(0, counts) * stride
        self._codes, self._starts = (
            normalized.codes,
            normalized.starts[self._items] + section_offsets,
        )
        self._lengths = np.minimum(
            normalized.lengths[self._items] - section_offsets, 2 * stride
        )
        self._shortest, longest = (
            np.minimum(self._lengths, limit)
            for limit in (tolerance.passage_chars, stride - 1)
        )
        self._needed = tolerance.shared_grams(longest)
        for length in range(tolerance.passage_chars, stride):
            self._needed = np.minimum(
                self._needed, tolerance.shared_grams(np.minimum(longest, length))
            )
        self._tolerance = tolerance
        self._gram = tolerance.gram
        self._short_gram = (tolerance.gram + 1) // 2
        self._half_band = int(tolerance.edits(longest).max(initial=0)) + 1
        self._budget = int(tolerance.edits(self._lengths).max(initial=0))
        self._rows = int(self._lengths.max(initial=tolerance.passage_chars))
        self._reach = self._rows + self._half_band

        n_grams = self._lengths - self._gram + 1
        self._section_of = np.repeat(np.arange(len(n_grams)), n_grams)
        self._offset_of = ranges(0, n_grams)
        self._slot_bits = min(len(self._offset_of).bit_length() + 4, 23)
        slots = _gram_hashes(self._codes, self._gram, self._slot_bits)[
            ranges(self._starts, n_grams)
        ]
        self._postings = np.argsort(slots, kind="stable")
        self._slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._slot_used = np.diff(self._slot_bounds) > 0
        self._section_of, self._offset_of = self._section_of.astype(
            np.int32
        ), self._offset_of.astype(np.int32)
        self._short_hashes = self._hash_short_grams(
            self._codes, padding=(0, self._rows)
        )

    def search(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Return the passage match with the most unused edit budget for each text and section.

        The result holds the `text` and `item` indexes, the number of `edits`, and `start` and `end` as code point
        offsets into the text.
        """
        gap = max(self._budget + 1, self._gram)
        normalized = _Folded.of(column, gap)
        padding = 2 * self._reach
        short_hashes = self._hash_short_grams(normalized.codes, (padding, padding))
        matches = [np.empty((7, 0), np.int64)]
        for sections, diagonals in self._promising_bands(normalized.codes):
            is_dense = np.zeros(len(sections), bool)
            for first in range(0, len(sections), BANDS_PER_BATCH):
                batch = slice(first, first + BANDS_PER_BATCH)
                is_dense[batch] = self._has_dense_stretch(
                    short_hashes, sections[batch], diagonals[batch] + padding
                )
            matches.extend(
                self._occurrences(
                    normalized.codes, sections[is_dense], diagonals[is_dense]
                )
            )
        sections, costs, offsets, lengths, edits, starts, ends = np.concatenate(
            matches, axis=1
        )
        text_ids = np.searchsorted(normalized.starts, (starts + ends) // 2, "right") - 1
        order = np.lexsort([starts, -lengths, offsets, costs, sections, text_ids])
        best = order[run_start_mask(text_ids[order], sections[order])]
        text_ids, item_ids, endpoints = (
            text_ids[best],
            self._items[sections[best]],
            (starts[best], ends[best] - 1),
        )
        text_bounds = (
            normalized.starts[text_ids],
            normalized.starts[text_ids] + normalized.lengths[text_ids] - 1,
        )
        first, last = (np.clip(pos, *text_bounds) for pos in endpoints)
        endpoints = first + (normalized.codes[first] == SPACE), last - (
            normalized.codes[last] == SPACE
        )
        first, last = (
            normalized.origins[pos - gap * (text_ids + 1)] for pos in endpoints
        )
        return _drop_nested_matches(
            {
                "text": text_ids,
                "item": item_ids,
                "edits": edits[best],
                "start": first,
                "end": last + 1,
            }
        )

    def _hash_short_grams(
        self, codes: np.ndarray, padding: tuple[int, int]
    ) -> np.ndarray:
        return np.pad(
            _gram_hashes(codes, self._short_gram, 16).astype(np.uint16), padding
        )

    def _promising_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section and lowest diagonal of each candidate band that meets the q-gram threshold, in batches."""
        slots = _gram_hashes(codes, self._gram, self._slot_bits)
        positions = np.flatnonzero(self._slot_used.take(slots))
        posting_starts = self._slot_bounds[slots[positions]]
        counts = self._slot_bounds[slots[positions] + 1] - posting_starts
        hit_offsets, start = lengths_to_offsets(counts), 0
        while start < len(positions):
            stop = max(
                start + 1,
                np.searchsorted(hit_offsets, hit_offsets[start] + HITS_AT_ONCE, "right")
                - 1,
            )
            # Batches overlap by the maximum match length, so every match is fully contained in one of them.
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self._reach)
            )
            grams = self._postings[ranges(posting_starts[batch], counts[batch])]
            yield self._count_in_bands(
                grams,
                np.repeat(positions[batch], counts[batch]) - self._offset_of[grams],
            )
            start = stop

    def _count_in_bands(
        self, grams: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hits = np.sort((diagonals + self._reach) // self._half_band << 32 | grams)
        hits = hits[run_start_mask(hits)]
        cells = hits >> 32 << 32 | self._section_of[hits & 0xFFFFFFFF]
        run_starts = np.flatnonzero(run_start_mask(cells))
        cells, counts = cells[run_starts], np.diff(run_starts, append=len(hits))

        def lookup_counts(cell_keys: np.ndarray) -> np.ndarray:
            idx = np.minimum(np.searchsorted(cells, cell_keys), len(cells) - 1)
            return counts[idx] * (cells[idx] == cell_keys)

        # A band is two adjacent cells of one section, so at least one of them must reach half the threshold.
        candidate_cells = cells[2 * counts >= self._needed[cells & 0xFFFFFFFF]]
        bands = np.union1d(candidate_cells, candidate_cells - (1 << 32))
        lower_counts = lookup_counts(bands)
        upper_counts = lookup_counts(bands + (1 << 32))
        bands = bands[
            (lower_counts > 0)
            & (lower_counts + upper_counts >= self._needed[bands & 0xFFFFFFFF])
        ]
        return bands & 0xFFFFFFFF, (bands >> 32) * self._half_band - self._reach

    def _has_dense_stretch(
        self, short_hashes: np.ndarray, sections: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bands in which some passage also meets the threshold for half-length q-grams.

        Two shared words can meet the threshold for full-length q-grams, but leave far too many short ones unmatched.
        """
        gram = self._short_gram
        n_diagonals = 3 * self._half_band
        n_grams = self._rows - gram + 1
        min_grams = self._tolerance.passage_chars - gram + 1
        section_hashes = sliding_window_view(self._short_hashes, n_grams)[
            self._starts[sections]
        ].T.copy()
        text_hashes = sliding_window_view(short_hashes, n_grams + n_diagonals)[
            diagonals - self._half_band
        ].T.copy()
        missing = np.ones(section_hashes.shape, bool)
        missing[:min_grams] = (
            np.arange(min_grams)[:, None] <= self._lengths[sections] - gram
        )
        for shift in range(n_diagonals):
            missing &= section_hashes != text_hashes[shift : shift + n_grams]
        # An edit affects at most `gram` q-grams. `excess` is the prefix sum of missing q-grams minus the allowance.
        max_miss_rate = gram * self._tolerance.error_rate
        excess = np.zeros((n_grams + 1, len(sections)))
        max_prefix = np.zeros(len(sections))
        min_window_excess = np.full(len(sections), np.inf)
        for end in range(1, n_grams + 1):
            excess[end] = excess[end - 1] + missing[end - 1] - max_miss_rate
            if end >= min_grams:
                np.maximum(max_prefix, excess[end - min_grams], out=max_prefix)
                np.minimum(
                    min_window_excess, excess[end] - max_prefix, out=min_window_excess
                )
        return min_window_excess <= max_miss_rate * (gram - 1) + 1e-6

    def _occurrences(
        self, codes: np.ndarray, sections: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the `_align` results that are passages within their edit budget, including each band's best match.

        All start offsets are tried at once. If the best alignment is too short, it may mask a valid passage, so the
        range of start offsets is bisected and retried. A single start offset never yields a too-short alignment.
        """
        latest = (self._lengths - self._shortest)[sections]
        pending = np.array([sections, diagonals, np.zeros_like(latest), latest])
        while pending.size:
            batch = pending[:, :BANDS_PER_BATCH]
            pending = pending[:, BANDS_PER_BATCH:]
            alignments = self._align(codes, *batch)
            sections, costs, _, lengths = alignments[:4]
            long_enough = lengths >= self._shortest[sections]
            yield alignments[:, (costs <= 0) & long_enough]
            sections, diagonals, earliest, latest = batch[
                :, (costs <= 0) & ~long_enough
            ]
            middle = (earliest + latest) // 2
            halves = [sections, diagonals, earliest, middle], [
                sections,
                diagonals,
                middle + 1,
                latest,
            ]
            pending = np.concatenate([*halves, pending], axis=1)

    def _align(
        self,
        codes: np.ndarray,
        sections: np.ndarray,
        diagonals: np.ndarray,
        earliest: np.ndarray,
        latest: np.ndarray,
    ) -> np.ndarray:
        """Find each band's minimum-cost alignment that starts in [`earliest`, `latest`] and has a valid passage end.

        Returns rows of sections, costs, offsets and lengths within the section, edits, and starts and ends in `codes`.
        The cost is proportional to the edits used minus those allowed. Each band is widened by the edit budget on
        both sides. A dynamic programming cell stores `cost * cost_scale` plus the index of its path's first cell.
        """
        rate = Fraction(self._tolerance.error_rate).limit_denominator()
        width = self._half_band + 2 * self._budget
        cost_scale = self._rows * width
        edit_cost = rate.denominator * cost_scale
        char_credit = rate.numerator * cost_scale
        columns = np.arange(width)
        min_diags = diagonals - self._budget
        best = np.full(len(sections), _UNREACHED)
        end_rows = np.zeros_like(min_diags)
        ends = np.zeros_like(min_diags)
        active = np.arange(len(sections))
        rows = earliest
        cells = np.full((len(sections), width), _UNREACHED)
        while len(active):
            section_ids = sections[active]
            np.minimum(
                cells,
                np.where(rows <= latest[active], rows * width, _UNREACHED)[:, None]
                + columns,
                out=cells,
            )
            item_codes = self._codes[self._starts[section_ids] + rows]
            mismatches = (
                codes.take((min_diags[active] + rows)[:, None] + columns, mode="clip")
                != item_codes[:, None]
            )
            next_cells = cells + edit_cost * mismatches
            np.minimum(
                next_cells[:, :-1], cells[:, 1:] + edit_cost, out=next_cells[:, :-1]
            )
            cells = np.minimum.accumulate(next_cells - edit_cost * columns, axis=1) + (
                edit_cost * columns - char_credit
            )
            rows, row_min = rows + 1, cells.min(axis=1)
            improved = (rows - earliest[active] >= self._shortest[section_ids]) & (
                row_min // width <= best[active] // width
            )
            idx = active[improved]
            best[idx], end_rows[idx] = row_min[improved], rows[improved]
            ends[idx] = min_diags[idx] + rows[improved] + cells[improved].argmin(axis=1)
            remaining = self._lengths[section_ids] - rows
            still_active = (remaining > 0) & (
                (rows <= latest[active])
                | (row_min - char_credit * remaining < cost_scale)
            )
            active = active[still_active]
            rows = rows[still_active]
            cells = cells[still_active]
        costs, start_cells = np.divmod(best, cost_scale)
        offsets, start_cols = np.divmod(start_cells, width)
        edits = (costs + rate.numerator * (end_rows - offsets)) // rate.denominator
        return np.array(
            [
                sections,
                costs,
                offsets,
                end_rows - offsets,
                edits,
                min_diags + offsets + start_cols,
                ends,
            ]
        )
