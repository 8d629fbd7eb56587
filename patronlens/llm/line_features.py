"""Extract language-independent numeric features for each line of a text."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.arrays import (
    Words,
    count_distinct,
    map_characters,
    sizes_to_offsets,
    sizes_to_segment_ids,
)

_KINDS = _LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _OUTCRY, _SYMBOL = range(8)
# Smoothing terms added to ratio denominators, so very short lines contribute little signal.
_PRIOR_CHARACTERS, _PRIOR_WORDS = 10, 2
_SHORT_WORD, _LONG_WORD = 3, 20


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts.

    Text i has `counts[i]` non-blank lines. For each line, `numbers` holds its 0-based line number
    in the original text, `lengths` its length in characters, and `measures` its feature vector.
    """

    counts: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split `texts` into lines and extract their features. `texts` must not contain nulls."""
        split = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(split.flatten())
        sizes = split.value_lengths().to_numpy()
        lengths = pc.utf8_length(lines).to_numpy()
        non_blank = np.flatnonzero(lengths)
        lines = lines.take(non_blank)
        lengths = lengths[non_blank]
        text_ids = sizes_to_segment_ids(sizes)[non_blank]

        features = [
            np.ones(len(lines)),
            *_extract_char_features(lines, lengths),
            *_extract_word_features(lines),
        ]
        return cls(
            counts=np.bincount(text_ids, minlength=len(texts)),
            numbers=non_blank - sizes_to_offsets(sizes)[text_ids],
            lengths=lengths,
            measures=np.column_stack(features).astype(np.float32),
        )


def add_neighbor_features(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines.

    Lines form consecutive sequences of the given `sizes`, each zero-padded at both ends.
    """
    segment_ids = sizes_to_segment_ids(sizes)
    prev_features = (
        np.roll(features, 1, axis=0) * (np.diff(segment_ids, prepend=-1) == 0)[:, None]
    )
    next_features = (
        np.roll(features, -1, axis=0) * (np.diff(segment_ids, append=-1) == 0)[:, None]
    )
    return np.hstack([features, prev_features, next_features])


def _classify_char(char: str) -> int:
    if unicodedata.category(char)[0] in "LM":
        return _CAPITAL if char.isupper() else _LETTER
    if char.isnumeric():
        return _DIGIT
    if char.isspace():
        return _SPACE
    for kind, punctuation in (
        (_STOP, ".。"),
        (_PAUSE, ",;:'\"()-，、‘’“”"),
        (_OUTCRY, "!?！？"),
    ):
        if char in punctuation:
            return kind
    return _SYMBOL


def _extract_char_features(lines: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    kinds = map_characters("".join(lines.to_pylist()), _classify_char)
    flat_indices = sizes_to_segment_ids(lengths) * len(_KINDS) + kinds
    counts = np.bincount(flat_indices, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    ratios = counts.T / (lengths + _PRIOR_CHARACTERS)
    offsets = sizes_to_offsets(lengths)
    return [
        *ratios,
        *np.sqrt(ratios[[_CAPITAL, _OUTCRY, _SYMBOL]]),
        np.log(lengths) / 8,
        kinds[offsets[:-1]] == _CAPITAL,
        kinds[offsets[1:] - 1] == _STOP,
    ]


def _extract_word_features(lines: pa.Array) -> list[np.ndarray]:
    words = Words.of(lines)
    line_ids = sizes_to_segment_ids(words.counts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    line_word_keys = (line_ids << 32) | words.codes
    distinct_counts = np.bincount(
        count_distinct(line_word_keys)[0] >> 32, minlength=len(lines)
    )

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids[mask], minlength=len(lines))

    counts = [
        count_per_line((lengths <= _SHORT_WORD)[words.codes]),
        count_per_line((lengths >= _LONG_WORD)[words.codes]),
        count_per_line(~has_letter[words.codes]),
        count_per_line(np.diff(line_word_keys, prepend=-1) == 0),
        words.counts - distinct_counts,
    ]
    return [count / (words.counts + _PRIOR_WORDS) for count in counts]
