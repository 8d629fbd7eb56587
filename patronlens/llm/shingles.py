"""Convert texts to sets of hashed word shingles."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import ceil

from patronlens.llm.arrays import (
    Words,
    hash_words,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    to_struct_array,
)
from patronlens.llm.chunks import WORD_CHUNK_BYTES, apply_to_texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their `words`-grams is at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def is_reached(self, overlap, size, other_size):
        """Check if two sets sharing `overlap` items meet the threshold. Takes columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of `size` must share with a matching set."""
        return ceil(size * self.percent / 100)


def shingle_set(
    text: Column,
    shingle_size: int,
    select_shingles: Callable[[np.ndarray], np.ndarray] = lambda hashes: hashes,
) -> Column:
    """Return a struct with the `size`, 128-bit `digest` and `shingles` of the text's shingle set.

    `select_shingles` chooses which of the sorted hashes to include in `shingles`.
    """

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        shingle_sets = list(_shingle_sets(texts, shingle_size))
        subsets = list(map(select_shingles, shingle_sets))
        return to_struct_array(
            size=np.array([len(hashes) for hashes in shingle_sets]),
            digest=pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
            ),
            shingles=to_list_array(
                np.concatenate(subsets), [len(subset) for subset in subsets]
            ),
        )

    result_type = "size bigint, digest binary, shingles array<bigint>"
    return apply_to_texts(build_shingle_structs, text, result_type, WORD_CHUNK_BYTES)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than `shingle_size` words has one shingle; a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad short texts to the length of one shingle.
    pad_counts = np.maximum(shingle_size - words.counts, 0)
    pad_positions = np.repeat(sizes_to_offsets(words.counts)[1:], pad_counts)
    padded = np.insert(hash_words(words.vocabulary)[words.codes], pad_positions, 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    for start, count in zip(sizes_to_offsets(words.counts + pad_counts), words.counts):
        hashes = np.sort(
            shingles.view(np.int64)[
                start : start + max(count - shingle_size + 1, count > 0)
            ]
        )
        yield hashes[run_starts(hashes)]
