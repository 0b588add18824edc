"""Approximate passage search using the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

If a window of n characters occurs with at most k edits, at least n + 1 - q(k + 1) of its q-grams match exactly,
and the alignment stays within k + 1 adjacent diagonals. The diagonals are grouped into strips of that width. Two
adjacent strips form a band, so bands overlap by half and one of them contains the whole alignment. Only bands
that reach the lemma's q-gram threshold are aligned; this filter produces no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import Ragged, hash_ngrams, expand_ranges

_SPACE = 32
_TEXT_SEPARATOR = 0
# Code points beyond the first two Unicode planes need no folding: they have no case and are not punctuation.
_FOLDED_CODE_POINTS = 0x20000
_MAX_SLOT_BITS = 24
_CHARACTERS_AT_ONCE = 1 << 19
_MAX_HITS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: a text matches a passage if it contains one of its windows with at most `edits` edits.

    Both are lowercased, and each run of punctuation and whitespace is collapsed to one space. Windows are
    `window` characters long and start every `stride` characters; the last is aligned to the end of the passage.
    A shorter passage is a single window with a proportionally smaller edit budget. Passages under `shortest`
    characters are ignored because they would match by chance. A `stride` above 1 skips windows, so only matches
    of at least `window + stride - 1` characters are guaranteed to be found.
    """

    window: int = 50
    edits: int = 3
    stride: int = 1
    gram: int = 10
    shortest: int = 20

    def __post_init__(self) -> None:
        lengths = np.arange(self.shortest, self.window + 1)
        if not len(lengths) or self.needed_grams(lengths).min() < 1:
            raise ValueError(
                "So many edits could destroy every q-gram of a window. Use shorter q-grams."
            )

    def budget(self, length: np.ndarray) -> np.ndarray:
        return length * self.edits // self.window

    def needed_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.gram * (self.budget(length) + 1)


class PassageIndex:
    """Index of passage windows and q-grams. Uses about 40 bytes per character plus up to 90 MB of overhead."""

    def __init__(self, passages: Sequence[bytes], rule: MatchRule):
        self._rule = rule
        self._strip = rule.edits + 1
        self._fold = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._fold[:_FOLDED_CODE_POINTS] = [
            ord(char.lower()[0]) if char.isalnum() else _SPACE
            for char in map(chr, range(_FOLDED_CODE_POINTS))
        ]
        self._characters, offsets = self._normalise(passages)

        sizes = np.diff(offsets) - self._strip
        last_window_offsets = np.maximum(sizes - rule.window, 0)
        self.window_counts = np.where(
            sizes >= rule.shortest, -(-last_window_offsets // rule.stride) + 1, 0
        )
        self.passage_of = np.repeat(np.arange(len(sizes)), self.window_counts)
        window_offsets = (
            expand_ranges(np.zeros_like(sizes), self.window_counts) * rule.stride
        )
        self._starts = offsets[self.passage_of] + np.minimum(
            window_offsets, last_window_offsets[self.passage_of]
        )
        self._lengths = np.minimum(sizes, rule.window)[self.passage_of]
        self._needed = rule.needed_grams(self._lengths)

        gram_counts = np.where(self.window_counts > 0, sizes - rule.gram + 1, 0)
        gram_positions = expand_ranges(offsets[:-1], gram_counts)
        hashes = hash_ngrams(self._characters, rule.gram)[gram_positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = gram_positions[order].astype(np.int32)
        slot_bits = min(len(gram_positions).bit_length() + 4, _MAX_SLOT_BITS)
        self._shift = np.uint32(32 - slot_bits)
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=1 << slot_bits)
        self._used = slot_sizes > 0
        self._slots = np.concatenate(([0], np.cumsum(slot_sizes)), dtype=np.int32)

    def search(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return sorted (text index, window index, minimum edit distance) rows for every window found in a text."""
        characters, offsets = self._normalise(texts)
        match_batches = [np.empty((0, 3), np.int64)]
        for text_pos, passage_pos in self._hits(characters, 0, len(characters)):
            windows, origins = self._bands_within_bound(text_pos, passage_pos)
            if len(windows):
                edits, ends = self._align(characters, windows, origins)
                text_idx = (
                    np.searchsorted(
                        offsets, ends - self._lengths[windows] // 2, "right"
                    )
                    - 1
                )
                matches = np.column_stack((text_idx, windows, edits))[
                    edits <= self._rule.budget(self._lengths[windows])
                ]
                match_batches.append(np.unique(matches, axis=0))
        matches = np.unique(np.concatenate(match_batches), axis=0)
        return matches[np.unique(matches[:, :2], axis=0, return_index=True)[1]]

    def _normalise(self, texts: Sequence[bytes]) -> Ragged:
        """Return each text's normalised code points, followed by a separator too wide to cross within the edit budget."""
        padded = [text.decode(errors="replace") + " " * self._strip for text in texts]
        raw = Ragged.with_sizes(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
            list(map(len, padded)),
        )
        folded = self._fold.take(raw.values)
        is_space = folded == _SPACE
        folded[(raw.offsets[1:, None] - 1 - np.arange(self._strip)).ravel()] = (
            _TEXT_SEPARATOR
        )
        folded = folded[(folded != _SPACE) | ~np.roll(is_space, 1)]
        separator_starts = np.flatnonzero(folded == _TEXT_SEPARATOR)[:: self._strip]
        has_trailing_space = folded[separator_starts - 1] == _SPACE
        ends = separator_starts + self._strip - np.cumsum(has_trailing_space)
        return Ragged(
            np.delete(folded, separator_starts[has_trailing_space] - 1),
            np.concatenate(([0], ends)),
        )

    def _hits(
        self, characters: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and passage positions of all shared q-grams, in bounded batches.

        A range that is too long or has too many hits is split in half. The halves overlap by the maximum alignment length.
        """
        overlap = self._rule.window + self._rule.edits
        if end - start <= _CHARACTERS_AT_ONCE:
            hashes = hash_ngrams(characters[start:end], self._rule.gram)
            text_pos = np.flatnonzero(self._used.take(hashes >> self._shift))
            slots = hashes[text_pos] >> self._shift
            slot_starts = self._slots[slots]
            slot_sizes = self._slots[slots + 1] - slot_starts
            if slot_sizes.sum() <= _MAX_HITS_PER_BATCH or end - start <= 4 * overlap:
                entries = expand_ranges(slot_starts, slot_sizes)
                text_pos = np.repeat(text_pos, slot_sizes)
                same_hash = self._hashes[entries] == hashes[text_pos]
                yield start + text_pos[same_hash], self._places[entries[same_hash]]
                return
        middle = (start + end) // 2
        yield from self._hits(characters, start, middle + overlap)
        yield from self._hits(characters, middle, end)

    def _bands_within_bound(
        self, text_pos: np.ndarray, passage_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows that reach the q-gram threshold in a band, and their text offsets on its first diagonal."""
        if not len(text_pos):
            return text_pos, text_pos
        strips = (text_pos - passage_pos) // self._strip
        strip_offset = strips.min() - 1
        strips -= strip_offset
        # Prefilter on hit counts over whole diagonals. This is cheap and leaves few hits to count per window.
        strip_hits = np.bincount(strips, minlength=strips.max() + 2)
        is_candidate = (
            strip_hits[strips]
            + np.maximum(strip_hits[strips - 1], strip_hits[strips + 1])
            >= self._needed.min()
        )
        strips = strips[is_candidate]
        passage_pos = passage_pos[is_candidate]

        first_windows = np.searchsorted(
            self._starts + self._lengths, passage_pos + self._rule.gram
        )
        window_counts = np.maximum(
            np.searchsorted(self._starts, passage_pos, "right") - first_windows, 0
        )
        cells = expand_ranges(first_windows, window_counts) * len(
            strip_hits
        ) + np.repeat(strips, window_counts)
        cells, cell_hits = np.unique(
            np.concatenate((cells, cells - 1)), return_counts=True
        )
        windows, bands = np.divmod(
            cells[cell_hits >= self._needed[cells // len(strip_hits)]], len(strip_hits)
        )
        return windows, (bands + strip_offset) * self._strip + self._starts[windows]

    def _align(
        self, characters: np.ndarray, windows: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's banded edit distance to its best-matching substring, and that substring's end offset."""
        diagonals = np.arange(2 * self._strip, dtype=np.int32)[:, None]
        starts = self._starts[windows]
        lengths = self._lengths[windows]
        costs = np.zeros((len(diagonals), len(windows)), np.int32)
        for row in range(lengths.max()):
            window_chars = self._characters.take(starts + row, mode="clip")
            # Wrapping makes the separator after the last text also precede the first text.
            row_costs = costs + (
                characters.take(origins + row + diagonals, mode="wrap") != window_chars
            )
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(row_costs - diagonals) + diagonals,
                costs,
            )
        return costs.min(axis=0), origins + lengths + costs.argmin(axis=0)
