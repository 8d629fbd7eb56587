"""Score document quality with a linear-chain conditional random field (CRF) over lines.

The CRF (Lafferty, McCallum and Pereira, 2001) labels each line good or bad, using features of the
line and its two neighbors along with the adjacent labels. Forward-backward gives each line's
probability of being good, and document quality is the mean probability weighted by line length.

Training labels are per document, so each line inherits its document's label. Training only on
constant-label chains would teach the model that labels never change, so it also trains on chains
spliced from short segments of different documents, which contain transitions between labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    to_struct_array,
)
from patronlens.llm.chunks import CHARACTER_CHUNK_BYTES, apply_to_texts, split_batches
from patronlens.llm.line_features import Lines, add_neighbor_features
from patronlens.llm.model_files import read_model, write_model
from patronlens.llm.training import (
    SampleBound,
    labelled_sample,
    minimize_preconditioned,
)

# Maximum lines per training chain. A document's total weight is capped at that of one full chain.
_CHAIN_LINES = 32
_SPLICED_CHAIN_LINES, _STRETCH_LINES = 12, 3
_CHUNK_BYTES = 4 * CHARACTER_CHUNK_BYTES


class Marginals(NamedTuple):
    """Per-line probabilities of being good, expected transition counts, and the sum of log Z."""

    good: np.ndarray
    pairs: np.ndarray
    log_partition: float


class _Chains(NamedTuple):
    """Per-line `features` and labels (`truths`), and per-chain `sizes` and weights (`importance`)."""

    features: np.ndarray
    truths: np.ndarray
    sizes: np.ndarray
    importance: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF for line quality.

    `weights` are the emission weights for the good label, and `transitions[a, b]` is the score for
    a transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a model written by `save`."""
        return cls(**read_model(spark, folder, "quality"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        write_model(spark, folder, "quality", **vars(self))

    def score(self, text: Column) -> Column:
        """Return the document quality score, from 0 to 1. Null, empty or blank text scores 0."""
        return apply_to_texts(self._score, text, "double", _CHUNK_BYTES)

    def judge_lines(self, text: Column) -> Column:
        """Return each non-blank line's zero-based `line` number and probability of being `good`."""
        result_type = "array<struct<line bigint, good double>>"
        return apply_to_texts(self._judge_lines, text, result_type, _CHUNK_BYTES)

    def _score(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        doc_indices = sizes_to_segment_ids(lines.counts)
        weighted_sums = np.bincount(
            doc_indices, self._good(lines) * lines.lengths, len(texts)
        )
        return pa.array(
            weighted_sums
            / np.maximum(np.bincount(doc_indices, lines.lengths, len(texts)), 1)
        )

    def _judge_lines(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        return to_list_array(
            to_struct_array(line=lines.numbers, good=self._good(lines)), lines.counts
        )

    def _good(self, lines: Lines) -> np.ndarray:
        emissions = np.einsum(
            "lf,f", add_neighbor_features(lines.measures, lines.counts), self.weights
        )
        return forward_backward(emissions, self.transitions, lines.counts).good


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    bound: SampleBound = SampleBound(),
    sample_lines: int = 100_000,
    l2: float = 0.1,
) -> QualityModel:
    """Train the CRF on the `documents` marked good (`label` 1) or bad (0) in `labels`.

    Training uses all lines from a sample of whole documents, limited by `bound` and by a total of
    `sample_lines` lines. Long documents are downweighted so they do not dominate. Rows with a null
    id or label are ignored, and duplicate rows count once. With no labeled lines, the model
    predicts 0.5 for every line.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    sample = (
        labelled_sample(documents, valid_labels, bound, balanced=False)
        .toArrow()
        .sort_by("key")
    )
    line_features, line_labels, line_counts = _extract_labeled_features(
        sample, sample_lines
    )
    line_weights = (
        _CHAIN_LINES
        / np.maximum(line_counts, _CHAIN_LINES)[sizes_to_segment_ids(line_counts)]
    )
    chain_sets = _build_document_chains(
        line_features, line_labels, line_counts, line_weights
    ), _sample_spliced_chains(line_features, line_labels, line_weights)
    return _fit(_Chains(*map(np.concatenate, zip(*chain_sets))), l2)


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    sizes: np.ndarray,
    chain_weights: np.ndarray | float = 1.0,
) -> Marginals:
    """Run exact inference on consecutive chains of `sizes` lines, vectorized across chains.

    `emissions` holds each line's score for label 1; the score for label 0 is zero. Transition
    counts and log Z are summed using `chain_weights`.
    """
    unary_scores = np.column_stack([np.zeros_like(emissions), emissions])
    offsets = sizes_to_offsets(sizes)
    first_indices = offsets[:-1][sizes > 0]
    last_indices = offsets[1:][sizes > 0] - 1
    starts_longest_first = offsets[:-1][np.argsort(-sizes)]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))
    steps = range(1, len(active_counts) - 1)

    def propagate(messages: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(messages[:, :1] + scores[0], messages[:, 1:] + scores[1])

    forward = unary_scores.copy()
    backward = np.zeros_like(unary_scores)
    for step in steps:
        indices = starts_longest_first[: active_counts[step]] + step
        forward[indices] += propagate(forward[indices - 1], transitions)
    for step in reversed(steps):
        indices = starts_longest_first[: active_counts[step]] + step
        backward[indices - 1] = propagate(
            backward[indices] + unary_scores[indices], transitions.T
        )

    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    next_indices = np.delete(np.arange(len(unary_scores)), first_indices)
    suffix_scores = (backward + unary_scores - log_z[:, None])[next_indices]
    pair_marginals = np.exp(
        forward[next_indices - 1, :, None] + transitions + suffix_scores[:, None, :]
    )
    line_weights = np.repeat(np.broadcast_to(chain_weights, sizes.shape), sizes)
    return Marginals(
        good=np.exp(forward[:, 1] + backward[:, 1] - log_z),
        pairs=np.einsum("l,lab", line_weights[next_indices], pair_marginals),
        log_partition=(line_weights * log_z)[last_indices].sum(),
    )


def _extract_labeled_features(
    sample: pa.Table, line_budget: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line features, line labels and line counts for documents that fit in `line_budget`."""
    empty = Lines.of(pa.array([], pa.string()))
    parts = [(empty.measures, empty.numbers, empty.counts)]
    for chunk in split_batches(sample.to_batches(), _CHUNK_BYTES):
        lines = Lines.of(chunk["text"])
        is_selected = np.zeros(len(chunk), bool)
        for doc_idx, count in enumerate(lines.counts):
            if count <= line_budget:
                is_selected[doc_idx], line_budget = True, line_budget - count
        line_counts = lines.counts[is_selected]
        labels = np.repeat(
            chunk["label"].to_numpy()[is_selected].astype(np.intp), line_counts
        )
        parts.append(
            (lines.measures[np.repeat(is_selected, lines.counts)], labels, line_counts)
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _build_document_chains(
    line_features: np.ndarray,
    labels: np.ndarray,
    line_counts: np.ndarray,
    line_weights: np.ndarray,
) -> _Chains:
    """Split each document into chains, taking neighbor features from the original document."""
    positions = (
        np.arange(len(labels))
        - sizes_to_offsets(line_counts)[sizes_to_segment_ids(line_counts)]
    )
    chain_starts = np.flatnonzero(positions % _CHAIN_LINES == 0)
    sizes = np.diff(chain_starts, append=len(labels))
    return _Chains(
        add_neighbor_features(line_features, line_counts),
        labels,
        sizes,
        line_weights[chain_starts],
    )


def _sample_spliced_chains(
    line_features: np.ndarray, labels: np.ndarray, line_weights: np.ndarray
) -> _Chains:
    """Build chains from shuffled short segments, using `line_weights` as sampling probabilities."""
    segment_ids = np.arange(len(labels)) // _STRETCH_LINES
    draws = np.random.default_rng(0).random(len(labels))[segment_ids] / line_weights
    sampled_indices = np.argsort(draws, kind="stable")[: np.count_nonzero(draws < 1)]
    sizes = np.bincount(np.arange(len(sampled_indices)) // _SPLICED_CHAIN_LINES)
    features = add_neighbor_features(line_features[sampled_indices], sizes)
    return _Chains(features, labels[sampled_indices], sizes, np.ones(len(sizes)))


def _fit(chains: _Chains, l2: float) -> QualityModel:
    """Maximize the weighted, L2-regularized conditional log-likelihood of the line labels.

    Sums over lines use `einsum`, whose rounding does not depend on the number of threads.
    """
    features, labels, sizes, chain_weights = chains
    features, line_weights = features.astype(float), np.repeat(chain_weights, sizes)
    next_indices = np.flatnonzero(np.diff(sizes_to_segment_ids(sizes), prepend=-1) == 0)

    def compute_sufficient_stats(
        good_probs: np.ndarray, pair_counts: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            [
                np.einsum("l,lf", line_weights * good_probs, features),
                pair_counts.ravel(),
            ]
        )

    def build_model(parameters: np.ndarray) -> QualityModel:
        return QualityModel(parameters[:-4], parameters[-4:].reshape(2, 2))

    def compute_marginals(parameters: np.ndarray) -> Marginals:
        model = build_model(parameters)
        emissions = np.einsum("lf,f", features, model.weights)
        return forward_backward(emissions, model.transitions, sizes, chain_weights)

    observed_pairs = np.bincount(
        2 * labels[next_indices - 1] + labels[next_indices],
        line_weights[next_indices],
        minlength=4,
    )
    observed_stats = compute_sufficient_stats(labels, observed_pairs)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        good_probs, pair_counts, log_partition = compute_marginals(parameters)
        loss = (
            log_partition
            - parameters @ observed_stats
            + l2 / 2 * parameters @ parameters
        )
        return (
            loss,
            compute_sufficient_stats(good_probs, pair_counts)
            - observed_stats
            + l2 * parameters,
        )

    def approximate_hessian(parameters: np.ndarray) -> np.ndarray:
        """Approximate the Hessian by treating the line labels as independent."""
        good_probs, pair_counts, _ = compute_marginals(parameters)
        hessian = np.diag(
            l2 + np.concatenate([np.zeros(features.shape[1]), pair_counts.ravel()])
        )
        variances = line_weights * np.abs(good_probs * (1 - good_probs))
        hessian[:-4, :-4] += np.einsum("lf,lg", variances[:, None] * features, features)
        return hessian

    return build_model(
        minimize_preconditioned(
            objective, approximate_hessian, np.zeros_like(observed_stats)
        )
    )
