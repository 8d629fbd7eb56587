"""Represent batches of texts as flat character or word arrays, with one segment per text."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive segments of the given `sizes`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(text: str, func: Callable[[str], int]) -> np.ndarray:
    """Map `func` over the characters of `text`, calling it once per distinct character."""
    codes = code_points(text).astype(np.intp)
    lookup_table = np.bincount(codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table[codes]


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    strings = words.to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(word, seed) for word in strings)
    return np.fromiter(hashes, np.uint64, len(strings))


def normalize_words(words: pa.Array) -> pa.Array:
    """NFKC-normalize and lowercase each word, keeping only letters, marks and digits."""
    normalized = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    return pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class Words:
    """A batch of texts, tokenized on ASCII whitespace and dictionary-encoded with one vocabulary.

    Expensive per-word operations run once on `vocabulary`; index the result with `codes` to map it
    back to every occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = tokens.value_lengths().to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        text_indices = (
            np.searchsorted(sizes_to_offsets(counts), empty_indices, side="right") - 1
        )
        counts = counts - np.bincount(text_indices, minlength=len(counts))
        return cls(encoded.dictionary, np.delete(codes, empty_indices), counts)
