"""Latent Dirichlet allocation using variational Bayes (Hoffman, Blei and Bach, 2010).

In each pass, tasks infer the topic distributions of their documents and Spark aggregates the
sufficient statistics per term. Only those aggregates are collected to the driver. The priors, update
steps and tolerance match MLlib's online LDA, which is several times slower because it runs inference
on one document at a time.

Each document is a row of term `indices` and their `values`, as in a sparse vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

_TOLERANCE = 1e-3
_LEARNING_OFFSET = 1e-3
_LEARNING_DECAY = 0.51
_TERMS_PER_BLOCK = 2**16
_TERMS_PER_BATCH = 2**21
# Up to this total term count per document, float32 rounding errors stay far below the tolerance.
_SINGLE_PRECISION_COUNT = 500
# Floor for log values, so that the product of two exponentiated values cannot underflow in float32.
_MIN_LOG_VALUE = -40.0


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: `weights` of shape (terms, topics) and the document-topic Dirichlet `prior`."""

    weights: np.ndarray
    prior: np.ndarray

    def mix(self) -> Column:
        """Return each document's topic distribution, or null if the document has no terms."""
        affinities = _compute_term_affinities(self.weights)
        prior = self.prior

        @arrow_udf("array<double>")
        def infer_distributions(indices: pa.Array, values: pa.Array) -> pa.Array:
            distributions = np.zeros((len(indices), len(prior)))
            for rows, term_ids, counts in _blocks(indices, values):
                posterior = _infer_topic_posteriors(
                    affinities.take(term_ids, axis=0).swapaxes(1, 2), counts, prior
                )
                distributions[rows] = posterior / posterior.sum(axis=1, keepdims=True)
            offsets = np.arange(0, distributions.size + 1, len(prior), dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, distributions.ravel(), mask=pa.array(~distributions.any(1))
            )

        return infer_distributions("indices", "values")


def fit_topics(
    documents: DataFrame, vocab_size: int, topic_count: int, passes: int
) -> TopicModel:
    """Fit LDA on all `documents` in each pass. They should be materialized and not all empty."""
    initial_weights = np.random.default_rng(1).gamma(
        100, 1 / 100, (vocab_size, topic_count)
    )
    model = TopicModel(initial_weights, np.full(topic_count, 1 / topic_count))
    documents = documents.select("indices", "values").filter(size("indices") > 0)
    document_count = documents.count()
    for iteration in range(1, passes + 1):
        expected_counts, log_share_sums = _compute_sufficient_stats(documents, model)
        learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        weights = (1 - learning_rate) * model.weights + learning_rate * (
            expected_counts + 1 / topic_count
        )
        prior = model.prior + learning_rate * _update_prior(
            model.prior, log_share_sums / document_count
        )
        model = TopicModel(weights, prior if (prior > 0).all() else model.prior)
    return model


def _compute_sufficient_stats(
    documents: DataFrame, model: TopicModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts and each topic's sum of expected log shares."""
    affinities = _compute_term_affinities(model.weights)
    prior = model.prior
    vocab_size = len(affinities)
    topic_cols = [f"topic_{n}" for n in range(len(prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Store the log shares as an extra term, so that the same aggregation sums them.
        sums = np.zeros((len(topic_cols), vocab_size + 1))
        for batch in _coalesce_batches(batches):
            for _, term_ids, counts in _blocks(*batch.columns):
                block_affinities = affinities.take(term_ids, axis=0).swapaxes(1, 2)
                posterior = _infer_topic_posteriors(block_affinities, counts, prior)
                shares = _compute_topic_shares(posterior).astype(block_affinities.dtype)
                ratios = _compute_count_ratios(block_affinities, counts, shares)
                for topic_sums, share in zip(sums, shares.T):
                    contributions = ratios * share[:, None]
                    topic_sums += np.bincount(
                        term_ids.ravel(), contributions.ravel(), len(topic_sums)
                    )
                sums[:, -1] += _dirichlet_expectation(posterior).sum(axis=0)
        observed_terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [observed_terms, *sums[:, observed_terms]], ["term", *topic_cols]
        )

    schema = ", ".join(["term bigint", *(f"{name} double" for name in topic_cols)])
    totals = (
        documents.mapInArrow(aggregate_partition, schema)
        .groupBy("term")
        .sum(*topic_cols)
    )
    observed_terms, *columns = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    sums = np.zeros((vocab_size + 1, len(topic_cols)))
    sums[observed_terms] = np.column_stack(columns)
    return sums[:-1] * affinities, sums[-1]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches into larger ones, so that each has more documents of the same length."""
    buffer, buffered_term_count = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_term_count += len(batch["indices"].values)
        if buffered_term_count >= _TERMS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_term_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _blocks(
    indices: pa.ListArray, values: pa.ListArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length, yielding row indices, term ids and zero-padded counts."""
    lengths = indices.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    term_ids = indices.flatten().to_numpy()
    counts = values.flatten().to_numpy()
    remaining_rows = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining_rows):
        columns = np.arange(lengths[remaining_rows[0]])
        rows = remaining_rows[: max(_TERMS_PER_BLOCK // len(columns), 1)]
        rows = rows[2 * lengths[rows] >= len(columns)]
        remaining_rows = remaining_rows[len(rows) :]
        is_term = columns < lengths[rows, None]
        positions = offsets[rows, None] + columns * is_term
        yield rows, term_ids[positions].astype(np.intp), counts[positions] * is_term


def _infer_topic_posteriors(
    affinities: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's topic posterior, iterating until that document converges."""
    result = np.empty((len(counts), len(prior)))
    dtype = (
        np.float32
        if counts.sum(axis=1).max() <= _SINGLE_PRECISION_COUNT
        else np.float64
    )
    affinities, counts, prior, posterior = (
        np.ascontiguousarray(array, dtype)
        for array in (affinities, counts, prior, np.ones_like(result))
    )
    rows, uniform_weights = np.arange(len(counts)), np.full_like(prior, 1 / len(prior))
    is_active = np.ones(len(rows), bool)
    while len(rows):
        shares = _compute_topic_shares(posterior)
        ratios = _compute_count_ratios(affinities, counts, shares)
        previous, posterior = (
            posterior,
            prior + shares * (affinities @ ratios[:, :, None])[:, :, 0],
        )
        exceeds_tolerance = np.abs(posterior - previous) @ uniform_weights > _TOLERANCE
        converged_idx = np.flatnonzero(is_active & ~exceeds_tolerance)
        result[rows[converged_idx]] = posterior[converged_idx]
        is_active &= exceeds_tolerance
        # Dropping converged documents copies the rest, so wait until enough have converged.
        if np.count_nonzero(is_active) <= 0.75 * len(rows):
            active_idx = np.flatnonzero(is_active)
            affinities, counts, posterior, rows, is_active = (
                array.take(active_idx, axis=0)
                for array in (affinities, counts, posterior, rows, is_active)
            )
    return result


def _compute_topic_shares(posterior: np.ndarray) -> np.ndarray:
    """Return each topic share's geometric mean, up to a per-document factor that cancels out."""
    return np.exp(np.maximum(_digamma(posterior), _MIN_LOG_VALUE))


def _compute_count_ratios(
    affinities: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Divide each term count by its likelihood. `affinities` has shape (documents, topics, terms)."""
    return counts / (shares[:, None] @ affinities)[:, 0]


def _update_prior(prior: np.ndarray, mean_log_shares: np.ndarray) -> np.ndarray:
    """Return the Newton step toward the maximum-likelihood Dirichlet prior (Minka, 2000)."""
    gradient = mean_log_shares - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _compute_term_affinities(weights: np.ndarray) -> np.ndarray:
    """Return each term's geometric mean probability per topic, relative to its maximum."""
    log_probs = _dirichlet_expectation(weights.T)
    relative_probs = np.exp(
        np.maximum(log_probs - log_probs.max(axis=0), _MIN_LOG_VALUE)
    )
    return np.ascontiguousarray(relative_probs.T, np.float32)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at x + 6.

    The recurrence terms 1/x through 1/(x + 5) are summed in pairs and subtracted.
    """
    shifted, product = x + 6, x * (x + 5)
    recurrence_sum = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    tail = inverse_sq * (1 / 12 - inverse_sq * (1 / 120 - inverse_sq * (1 / 252)))
    return np.log(shifted) - 0.5 * inverse - tail - recurrence_sum


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    series = (
        1 / shifted
        + shifted**-2 / 2
        + shifted**-3 / 6
        - shifted**-5 / 30
        + shifted**-7 / 42
    )
    return series + sum((x + i) ** -2 for i in range(6))
