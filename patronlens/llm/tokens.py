"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from patronlens.llm.arrays import Words, to_list_array
from patronlens.llm.chunks import WORD_CHUNK_BYTES, Batches, split_batches, map_batches
from patronlens.llm.corpus import select_id_and_text

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256
# A rare word inserted between batched words, so that the token ids can be split per word.
_WORD_DELIMITER = "^"
# Normalizers that transform each word independently.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Give the tokenizer's folder, or name it in TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, *, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenize into one row per piece: `doc_id`, 0-based `piece`, `start`, `length` and `ids`.

    Each text is encoded without adding special tokens, then `end_id` is appended, so a null or
    empty text yields one piece of length 1. The result is split every `max_length` tokens. `ids`
    stores them as little-endian unsigned 32-bit integers. The tokenizer's JSON file only needs to
    exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _WordEncoder if _supports_per_word_encoding(tokenizer_json) else _TextEncoder
    )
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()
    piece_bytes = max_length * ID_TYPE.itemsize
    # Workers retain broadcast values between tasks, so the encoder's word cache is reused.
    worker_cache = documents.sparkSession.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> list[bytes]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = encoder_cls(tokenizer_json)
        return worker_cache.value["encoder"].encode(texts)

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_index, offset in enumerate(range(0, len(ids), piece_bytes)):
            piece_ids = ids[offset : offset + piece_bytes]
            yield doc_id, piece_index, piece_index * max_length, len(
                piece_ids
            ) // ID_TYPE.itemsize, piece_ids

    def tokenize_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, WORD_CHUNK_BYTES):
            encoded = zip(chunk["doc_id"].to_pylist(), encode(chunk["text"]))
            rows = [
                row
                for doc_id, ids in encoded
                for row in split_into_pieces(doc_id, ids + end_id_bytes)
            ]
            columns = list(map(pa.array, zip(*rows), _PIECE_TYPES))
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    return map_batches(select_id_and_text(documents), tokenize_batches, _PIECES_SCHEMA)


def _supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Check whether encoding each word separately gives the same ids as encoding the whole text.

    This holds if normalization never crosses word boundaries and the pre-tokenizer splits on
    whitespace and discards it.
    """
    normalizer = json.loads(tokenizer_json).get("normalizer") or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    if not all(
        step["type"] in _WORDWISE_NORMALIZERS or step == _WHITESPACE_NORMALIZER
        for step in steps
    ):
        return False
    pre_tokenizer = Tokenizer.from_str(tokenizer_json).pre_tokenizer

    def split(text: str) -> list[str]:
        return [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]

    probes = ("a", "1", ".", "'s")
    return pre_tokenizer is not None and all(
        split(left + space + right) == split(left) + split(right)
        for left in probes
        for space in " \t\n\v\f\r"
        for right in probes
    )


class _TextEncoder:
    """Encodes each text in a single tokenizer call."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as packed bytes."""
        return [self._ids_of(text).tobytes() for text in texts.to_pylist()]

    def _ids_of(self, text: str) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


class _WordEncoder(_TextEncoder):
    """Produces the same ids as `_TextEncoder` several times faster by caching them per word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.divider_ids = self._ids_of(_WORD_DELIMITER)
        self.known = pa.record_batch(
            [[], []], pa.schema({"word": pa.string(), "ids": pa.binary()})
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        cache_indices = np.array(
            pc.index_in(words.vocabulary, self.known["word"]).fill_null(-1)
        )
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(uncached_words)
        )
        new_entries = pa.record_batch(
            [uncached_words, list(self._each_alone(uncached_words))], self.known.schema
        )
        cache = pa.concat_batches([self.known, new_entries])
        # Frequent words tend to appear early, so evict the newest entries.
        self.known = cache.slice(0, _WORD_CACHE_SIZE)
        ids = cache["ids"].take(cache_indices).take(words.codes)
        return pc.binary_join(to_list_array(ids, words.counts), b"").to_pylist()

    def _each_alone(self, words: pa.Array) -> Iterator[bytes]:
        """Yield each word's ids, batching tokenizer calls unless a word contains the delimiter."""
        words = words.to_numpy(zero_copy_only=False)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ids_of(f" {_WORD_DELIMITER} ".join(batch))
            delimiter_positions = np.flatnonzero(
                np.isin(ids, self.divider_ids)
            ).tolist()
            if len(delimiter_positions) == len(batch) - 1:
                ids_per_word = (
                    ids[prev + 1 : end]
                    for prev, end in pairwise([-1, *delimiter_positions, len(ids)])
                )
            else:
                ids_per_word = map(self._ids_of, batch)
            yield from (token_ids.tobytes() for token_ids in ids_per_word)
