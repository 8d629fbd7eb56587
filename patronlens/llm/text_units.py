"""Split texts into deduplication units and hash their normalized words.

Units are lines or paragraphs. A passage pasted into the middle of a line changes that line's
digest, so selected word n-grams ("runs") are also units. They are selected by content, using
winnowing (Schleimer, Wilkerson and Aiken, 2003), so all copies of a long enough passage yield the
same runs. These serve as anchors from which a match is extended to the passage boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.arrays import (
    Words,
    code_points,
    hash_words,
    to_list_array,
    normalize_words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_starts,
    to_struct_array,
)

UNITS_TYPE = (
    "array<struct<high bigint, low bigint, start int, end int, first_word int, end_word int,"
    " echo boolean, words array<bigint>, left_flank bigint, right_flank bigint>>"
)
WORD_RANGE = ("first_word", "end_word")
SIDES = ("left", "right")
WORD_COUNTS_SCHEMA = "word bigint, uses bigint"

_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


@dataclass(frozen=True)
class TextUnitConfig:
    """Configuration for splitting a text into deduplication units.

    Each non-blank line is a unit or, with `paragraphs`, each block between blank lines. A unit
    whose words fall below both `least_words` and `least_chars` is short and may repeat by chance.

    Duplicate passages of `passage_words` words are detected at any position, using runs of two
    thirds that length whose `extensions` cover the remainder. Set it to None to disable this.
    """

    paragraphs: bool = False
    least_words: int = 4
    passage_words: int | None = 50
    least_chars: int = 20

    @property
    def run_words(self) -> int:
        """The number of words in a run."""
        return -(-2 * self.passage_words // 3)

    @property
    def _reach(self) -> int:
        """The maximum distance in words from either end of a passage to a run all copies select."""
        return self.passage_words - self.run_words

    def of(self, texts: pa.Array) -> pa.Array:
        """Return each text's units as a list of structs.

        `high` and `low` are the digest's halves, `start` and `end` are code point offsets, and
        `echo` flags a duplicate of an earlier unit in the same text. `words` holds the word hashes
        of a short line and is empty for other units. `first_word` and `end_word` index the text's
        meaningful words (those with a letter or digit). For a run, `left_flank` and `right_flank`
        are digests of up to `_reach` words of context on each side.
        """
        words = _PlacedWords(texts)
        starts, ends = self._blocks(words)
        short_unit_hashes = self._short_words(words, starts, ends)
        if self.passage_words:
            runs = self._runs(words)
            starts = np.concatenate([starts, runs[0]])
            ends = np.concatenate([ends, runs[1]])
        return self._listed(words, starts, ends, short_unit_hashes)

    def loose_ends(
        self, removed_units: pa.ListArray, word_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Find the runs among each text's removed units whose match may extend `left` or `right`.

        A match may extend if a word within `_reach` of the run is not yet removed. Units must be
        sorted by `first_word`. `owner` is the index of the text containing the run.
        """
        runs = removed_units.flatten()
        text_ids = sizes_to_segment_ids(removed_units.value_lengths().to_numpy())
        text_starts = sizes_to_offsets(word_counts + 1)[text_ids]
        starts, ends = (
            runs.field(name).to_numpy() + text_starts for name in WORD_RANGE
        )
        max_ends = np.maximum.accumulate(ends)
        is_range_start = starts > np.insert(max_ends, 0, -1)[:-1]
        range_ids = np.cumsum(is_range_start) - 1
        merged_starts = starts[is_range_start][range_ids]
        merged_ends = max_ends[np.roll(is_range_start, -1)][range_ids]
        can_extend_left = merged_starts > np.maximum(starts - self._reach, text_starts)
        can_extend_right = merged_ends < np.minimum(
            ends + self._reach, text_starts + word_counts[text_ids]
        )
        fields = {name: runs.field(name) for name in ("high", "low", *WORD_RANGE)}
        candidates = pa.record_batch(
            {
                "owner": text_ids,
                **fields,
                "left": can_extend_left,
                "right": can_extend_right,
            }
        )
        return candidates.filter(
            (ends - starts == self.run_words) & (can_extend_left | can_extend_right)
        )

    def extensions(self, texts: pa.Array, anchors: pa.ListArray) -> pa.Array:
        """Extend each text's `anchors` word by word, `left` or `right`; return units as in `of`."""
        words = _PlacedWords(texts)
        runs = anchors.flatten()
        text_ids = sizes_to_segment_ids(anchors.value_lengths().to_numpy())
        text_starts = words.text_firsts[text_ids]
        text_ends = words.text_firsts[text_ids + 1]
        starts, ends = (
            runs.field(name).to_numpy() + text_starts for name in WORD_RANGE
        )

        extend_left, extend_right = (
            runs.field(side).to_numpy(zero_copy_only=False) for side in SIDES
        )
        max_left = np.minimum(starts - text_starts, self._reach)
        max_right = np.minimum(text_ends - ends, self._reach)
        left_ranges = _extend_runs(
            words, starts[extend_left], ends[extend_left], -max_left[extend_left]
        )
        right_ranges = _extend_runs(
            words, starts[extend_right], ends[extend_right], max_right[extend_right]
        )
        starts, ends = np.concatenate([left_ranges, right_ranges], axis=1)
        starts = words.meaningful[starts]
        ends = words.meaningful[ends - 1] + 1
        return self._listed(words, starts, ends, pa.array([[]], pa.list_(pa.int64())))

    def _listed(
        self,
        words: "_PlacedWords",
        starts: np.ndarray,
        ends: np.ndarray,
        short_unit_hashes: pa.Array,
    ) -> pa.Array:
        """Build per-text units from word ranges. Any past `short_unit_hashes` use its last list."""
        high, low = words.unit_digests(starts, ends)
        text_ids = words.owners[starts]
        order, is_duplicate = _find_intra_text_duplicates(text_ids, high, starts, ends)
        starts, ends, high, low, text_ids = np.stack(
            [starts, ends, high, low, text_ids]
        )[:, order]
        meaningful_starts = words.meaningful_before[starts]
        meaningful_ends = words.meaningful_before[ends]
        text_starts = words.text_firsts[text_ids]
        text_ends = words.text_firsts[text_ids + 1]
        context_size = (
            (meaningful_ends - meaningful_starts == self.run_words) * self._reach
            if self.passage_words
            else 0
        )
        units = to_struct_array(
            high=high,
            low=low,
            start=words.starts[starts],
            end=words.ends[ends - 1],
            first_word=(meaningful_starts - text_starts).astype(np.int32),
            end_word=(meaningful_ends - text_starts).astype(np.int32),
            echo=is_duplicate,
            words=short_unit_hashes.take(np.minimum(order, len(short_unit_hashes) - 1)),
            left_flank=words.digests(
                np.maximum(meaningful_starts - context_size, text_starts),
                meaningful_starts,
                halves=1,
            )[0],
            right_flank=words.digests(
                meaningful_ends,
                np.minimum(meaningful_ends + context_size, text_ends),
                halves=1,
            )[0],
        )
        return to_list_array(
            units, np.bincount(text_ids, minlength=len(words.text_firsts) - 1)
        )

    def _blocks(self, words: "_PlacedWords") -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of each line or paragraph."""
        breaks = np.diff(words.lines, prepend=0) > int(self.paragraphs)
        starts = np.flatnonzero(breaks | (np.diff(words.owners, prepend=-1) > 0))
        return starts, starts + np.diff(starts, append=len(words.owners))

    def _short_words(
        self, words: "_PlacedWords", starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return each block's word hashes (empty unless it is short), plus a final empty list."""
        sizes = words.meaningful_before[ends] - words.meaningful_before[starts]
        is_counted = words.is_meaningful | np.repeat(sizes == 0, ends - starts)
        sizes = np.where(sizes == 0, ends - starts, sizes)
        char_offsets = sizes_to_offsets(words.lengths * is_counted)
        char_counts = char_offsets[ends] - char_offsets[starts]
        is_short = (sizes < self.least_words) & (char_counts < self.least_chars)
        hashes = words.hashes[is_counted & np.repeat(is_short, ends - starts)]
        return to_list_array(hashes, np.append(sizes * is_short, 0))

    def _runs(self, words: "_PlacedWords") -> tuple[np.ndarray, np.ndarray]:
        """Return the word range of the minimum-digest run in each window of `passage_words`."""
        run_length = self.run_words
        text_ids = words.owners[words.meaningful]
        starts = np.arange(max(len(text_ids) - run_length + 1, 0))
        min_keys = (
            words.digests(starts, starts + run_length, halves=1)[0] >> 32 << 32
        ) | starts
        covered = 1
        window_size = self.passage_words - run_length + 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        min_keys = min_keys[
            text_ids[: len(min_keys)] == text_ids[self.passage_words - 1 :]
        ]
        anchor_starts = min_keys[run_starts(min_keys)] & (2**32 - 1)
        return (
            words.meaningful[anchor_starts],
            words.meaningful[anchor_starts + run_length - 1] + 1,
        )


def _extend_runs(
    words: "_PlacedWords", starts: np.ndarray, ends: np.ndarray, max_steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend runs of meaningful words by 1 to `max_steps` words; negative values extend left.

    A fully extended run that appeared earlier in its text is removed whole, so it needs no shorter
    extensions, and none at all if such runs cover it. This avoids a row explosion on periodic text.
    """

    def extend_by(
        run_ids: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts[run_ids] + np.minimum(steps, 0), ends[run_ids] + np.maximum(
            steps, 0
        )

    full_ranges = extend_by(np.arange(len(max_steps)), max_steps)
    [high] = words.digests(*full_ranges, halves=1)
    order, is_duplicate = _find_intra_text_duplicates(
        words.owners[words.meaningful[starts]], high, *full_ranges
    )
    duplicate_ids = order[is_duplicate]
    size = len(words.meaningful) + 1
    start_counts, end_counts = (
        np.bincount(bounds[duplicate_ids], minlength=size) for bounds in (starts, ends)
    )
    uncovered_before = sizes_to_offsets(np.cumsum(start_counts - end_counts) == 0)
    extension_counts = np.abs(max_steps)
    extension_counts[duplicate_ids] = (
        uncovered_before[full_ranges[1]] > uncovered_before[full_ranges[0]]
    )[duplicate_ids]
    run_ids = sizes_to_segment_ids(extension_counts)
    steps_below_max = (
        np.arange(len(run_ids)) - sizes_to_offsets(extension_counts)[run_ids]
    )
    return extend_by(
        run_ids, max_steps[run_ids] - np.sign(max_steps[run_ids]) * steps_below_max
    )


def _find_intra_text_duplicates(
    text_ids: np.ndarray, digests: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges' order by text and digest, and intra-text duplicate flags in that order."""
    order = np.lexsort((starts, digests, text_ids))
    is_group_start = (np.diff(text_ids[order], prepend=-1) != 0) | (
        np.diff(digests[order], prepend=0) != 0
    )
    return (
        order,
        starts[order] >= ends[order][is_group_start][np.cumsum(is_group_start) - 1],
    )


def count_word_hashes(texts: pa.Array) -> pa.RecordBatch:
    """Count the occurrences of each `word`, hashed the same way as a unit's `words`."""
    words = Words.of(texts)
    forms, codes, _ = _encode_word_forms(words)
    hashes = hash_words(forms, _HASH_BASES[0]).view(np.int64)
    return pa.record_batch(
        {"word": hashes, "uses": np.bincount(codes, minlength=len(forms))}
    )


def _encode_word_forms(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct forms, each word's dictionary code, and whether it has a letter or digit.

    Words with a letter or digit are normalized; all others are left unchanged.
    """
    normalized = normalize_words(words.vocabulary)
    is_meaningful = pc.binary_length(normalized).to_numpy() > 0
    forms = pc.if_else(is_meaningful, normalized, words.vocabulary).dictionary_encode()
    return (
        forms.dictionary,
        forms.indices.to_numpy()[words.codes],
        is_meaningful[words.codes],
    )


class _PlacedWords:
    """Word positions and hashes for a batch of texts. Meaningful words have a letter or digit."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.owners = sizes_to_segment_ids(words.counts)
        chars = code_points(f" {' '.join(texts.to_pylist())} ")
        is_whitespace = (chars == ord(" ")) | (
            (chars >= ord("\t")) & (chars <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        words_after_newlines = np.searchsorted(
            boundaries[::2], np.flatnonzero(chars == ord("\n"))
        )
        self.lines = np.cumsum(
            np.bincount(words_after_newlines, minlength=len(self.owners) + 1)
        )[:-1]
        text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[
            self.owners
        ]
        self.starts = (boundaries[::2] - text_starts).astype(np.int32)
        self.ends = (boundaries[1::2] - text_starts).astype(np.int32)

        forms, codes, self.is_meaningful = _encode_word_forms(words)
        self.meaningful = np.flatnonzero(self.is_meaningful)
        self.meaningful_before = sizes_to_offsets(self.is_meaningful)
        self.text_firsts = self.meaningful_before[sizes_to_offsets(words.counts)]
        self.lengths = pc.utf8_length(forms).to_numpy()[codes]
        hashes = [hash_words(forms, base)[codes] for base in _HASH_BASES]
        self.hashes = hashes[0].view(np.int64)
        self._halves, self._symbol_halves = (
            [
                _RollingHash(values[mask], base)
                for values, base in zip(hashes, _HASH_BASES)
            ]
            for mask in (self.is_meaningful, ~self.is_meaningful)
        )

    def unit_digests(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Return the digest of each range's meaningful words, or of its symbols if it has none."""
        meaningful_starts = self.meaningful_before[starts]
        meaningful_ends = self.meaningful_before[ends]
        return [
            np.where(
                meaningful_starts < meaningful_ends,
                digest,
                symbol_hash.of(starts - meaningful_starts, ends - meaningful_ends),
            )
            for digest, symbol_hash in zip(
                self.digests(meaningful_starts, meaningful_ends), self._symbol_halves
            )
        ]

    def digests(
        self, starts: np.ndarray, ends: np.ndarray, halves: int = 2
    ) -> list[np.ndarray]:
        """Return the digest of each range of meaningful words."""
        return [rolling_hash.of(starts, ends) for rolling_hash in self._halves[:halves]]


class _RollingHash:
    """Polynomial prefix hashes modulo 2^64, for hashing any range in constant time."""

    def __init__(self, values: np.ndarray, base: int):
        powers = np.cumprod(np.full(len(values), base, np.uint64))
        self._sums = np.insert(np.cumsum(values * powers), 0, 0)
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(base, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of `values[start:end]` for each (start, end) pair."""
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )
