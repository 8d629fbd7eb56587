"""Language identification by sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of the character 1-, 2- and 3-grams of its words, hashed
into a fixed number of buckets. The weights are trained with FTRL-Proximal (McMahan et al., 2013),
whose L1 penalty leaves most of them at exactly zero. The softmax probabilities are then calibrated
by temperature scaling on held-out examples (Guo et al., 2017).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronlens.llm.arrays import (
    count_distinct,
    map_characters,
    sizes_to_offsets,
    to_struct_array,
)
from patronlens.llm.chunks import (
    CHARACTER_CHUNK_BYTES,
    Batches,
    apply_to_texts,
    split_batches,
    map_batches,
    text_chunks,
)
from patronlens.llm.corpus import select_id_and_text
from patronlens.llm.model_files import read_model, write_model
from patronlens.llm.training import SampleBound, labelled_sample

UNDETERMINED = "und"

# The remaining bits of each 32-bit key hold the text's index within its chunk.
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5
_MAX_EXCERPT_WORDS = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: learning rate, smoothing, elastic-net penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 2


class _Example(NamedTuple):
    buckets: np.ndarray
    values: np.ndarray
    language: int


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has one row per language and one column per hash bucket."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        fields = read_model(spark, path, "language")
        return cls(tuple(fields.pop("languages")), **fields)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_model(spark, path, "language", **vars(self))

    def predict(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely `language` and its probability `score`.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first.
        """
        result_type = "language string, score double"
        return apply_to_texts(self._predict, text, result_type, CHARACTER_CHUNK_BYTES)

    def _predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            text_ids, buckets, values = _tf_idf(texts, self.idf)
            logits = [
                np.bincount(text_ids, values * w[buckets], len(texts))
                for w in self.weights
            ]
            probs = _softmax(np.column_stack(logits) / self.temperature)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            class_ids[has_letter], scores[has_letter] = probs[has_letter].argmax(
                1
            ), probs[has_letter].max(1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(language=labels.take(class_ids), score=scores)


def train_language_model(
    documents: DataFrame,
    *,
    bound: SampleBound = SampleBound(),
    ftrl: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the `text` of the `documents` with a non-null `lang`.

    Document frequencies are computed over all labeled documents. The weights and temperature are
    fitted on a sample limited by `bound`, with an equal quota for each language.
    """
    labeled_docs = documents.filter(col("lang").isNotNull())
    idf = _inverse_document_frequencies(labeled_docs)
    labels = labeled_docs.select("doc_id", col("lang").alias("label"))
    sample = labelled_sample(labeled_docs, labels, bound, balanced=True).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("key", "ascending")])
    languages, class_ids = np.unique(sample["label"].to_pylist(), return_inverse=True)

    rng = np.random.default_rng(seed)
    is_calibration = np.arange(1, len(sample) + 1) % _CALIBRATION_STRIDE == 0
    training, calibration = (
        list(_generate_examples(sample["text"].filter(mask), class_ids[mask], idf, rng))
        for mask in (~is_calibration, is_calibration)
    )
    weights = _fit_ftrl(training, len(languages), ftrl, rng)
    temperature = _fit_temperature(weights, calibration)
    return LanguageModel(tuple(languages.tolist()), idf, weights, temperature)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and count of each distinct hashed n-gram, sorted by text."""
    codepoints = map_characters(f" {' '.join(texts.to_pylist())} ", _casefold_letter)
    is_letter = codepoints[1:-1] > 0
    lengths = pc.utf8_length(texts).to_numpy() + 1
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, lengths
    )
    text_bits = text_bits[:-1][is_letter]
    hashes = np.uint32(0)
    keys = []
    # Hash each letter (unigram), then add the previous character (bigram) and the next (trigram).
    for chars in (codepoints[1:-1], codepoints[:-2], codepoints[2:]):
        hashes = ((hashes ^ (hashes >> 15)) + chars[is_letter]) * _HASH_MULTIPLIER
        keys.append(text_bits | (hashes >> (32 - _BUCKET_BITS)))
    keys, counts = count_distinct(np.concatenate(keys))
    keys = keys.astype(np.intp)
    return keys >> _BUCKET_BITS, keys & (_BUCKETS - 1), counts


def _casefold_letter(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_ids, buckets, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    norms = np.sqrt(
        np.bincount(text_ids, values * values, len(texts)), dtype=np.float32
    )
    return text_ids, buckets, values / norms[text_ids]


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        # The extra bucket at the end holds the total document count.
        counts = np.zeros(_BUCKETS + 1, np.int64)
        for chunk in split_batches(batches, CHARACTER_CHUNK_BYTES):
            np.add.at(counts, _count_ngrams(chunk["text"])[1], 1)
            counts[-1] += len(chunk)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": buckets, "count": counts[buckets]})

    texts = select_id_and_text(documents).select("text")
    partial_counts = map_batches(
        texts, count_doc_frequencies, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_BUCKETS + 1)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _generate_examples(
    texts: pa.ChunkedArray,
    class_ids: np.ndarray,
    idf: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[_Example]:
    """Yield examples for each full text and for a short random excerpt of it.

    Excerpts are included because full texts alone are too easy to classify.
    """

    def sample_excerpt(text: str) -> str:
        words = text.split()
        start = rng.integers(max(len(words), 1))
        return " ".join(words[start : start + 1 + rng.integers(_MAX_EXCERPT_WORDS)])

    excerpts = pa.array([sample_excerpt(text.as_py()) for text in texts], pa.string())
    for variant in (texts, excerpts):
        languages = iter(class_ids)
        for chunk in text_chunks(variant, CHARACTER_CHUNK_BYTES):
            text_ids, buckets, values = _tf_idf(chunk, idf)
            spans = pairwise(
                sizes_to_offsets(np.bincount(text_ids, minlength=len(chunk)))
            )
            for (start, end), language in zip(spans, languages):
                if end > start:
                    yield _Example(
                        buckets[start:end].astype(np.int32), values[start:end], language
                    )


def _fit_ftrl(
    examples: list[_Example],
    language_count: int,
    ftrl: FtrlParams,
    rng: np.random.Generator,
) -> np.ndarray:
    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -ftrl.l1, ftrl.l1)
        return -soft_thresholded / ((ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2)

    # Per-weight state, as in the paper: z is the adjusted gradient sum, n the squared gradient sum.
    z_state, sqrt_n_state = np.zeros((2, _BUCKETS, language_count), np.float32)
    for _ in range(ftrl.epochs):
        for index in rng.permutation(len(examples)):
            buckets, values, language = examples[index]
            z, sqrt_n = z_state.take(buckets, 0), sqrt_n_state.take(buckets, 0)
            weights = compute_weights(z, sqrt_n)
            errors = _softmax(values @ weights)
            errors[language] -= 1
            gradient = np.outer(values, errors)
            new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
            z_state[buckets] = (
                z + gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights
            )
            sqrt_n_state[buckets] = new_sqrt_n
    return np.ascontiguousarray(compute_weights(z_state, sqrt_n_state).T)


def _fit_temperature(weights: np.ndarray, examples: list[_Example]) -> float:
    """Return the temperature that minimizes log loss, smoothing the targets as in Platt scaling."""
    if not examples:
        return 1.0
    logits = np.array(
        [weights[:, buckets] @ values for buckets, values, _ in examples], float
    )
    smoothing = 1 / (len(examples) + 2)
    one_hot = np.eye(len(weights))[[example.language for example in examples]]
    targets = (1 - smoothing) * one_hot + smoothing / len(weights)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(np.logaddexp.reduce(scaled, axis=1)) - np.sum(targets * scaled)

    return float(min(_TEMPERATURES, key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)
