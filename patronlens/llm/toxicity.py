"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. The voters (labeling functions) are those provided, plus lexicons mined from any available manual
   labels. The mined lexicons cover languages and slang that the provided ones miss.
2. Every voter is applied to every training document. The `LabelModel` needs only the count of each
   vote pattern to estimate the voters' accuracies and correlations.
3. A logistic regression on words, stems and votes is fitted to the label model's posteriors. It
   learns a separate weight for each term, including terms that no voter covers.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit

from patronlens.llm.arrays import to_list_array, to_struct_array
from patronlens.llm.chunks import (
    WORD_CHUNK_BYTES,
    Batches,
    apply_to_texts,
    split_batches,
    map_batches,
)
from patronlens.llm.label_model import LabelModel
from patronlens.llm.model_files import read_model, write_model
from patronlens.llm.training import SampleBound, labelled_sample, minimize, sigmoid
from patronlens.llm.voters import (
    BENIGN,
    ENGLISH_VOTERS,
    TOXIC,
    Lexicon,
    TermIndex,
    Voter,
    voter_of,
)
from patronlens.workspace import materialize

# Limits the number of distinct vote patterns, since their counts are collected to the driver.
MAX_VOTERS = 22

_FEATURES_TYPE = "array<struct<index bigint, value double>>"
# Significance threshold for a term; about 1 in 10,000 terms reaches it by chance.
_MIN_LIKELIHOOD_RATIO_STATISTIC = 14
# In a large sample even common words are significant, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3
# Minimum term precision for each mined lexicon.
_MINED_LEXICONS = {"sure_terms": 0.9, "likely_terms": 0.6, "suspect_terms": 0.3}


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. `weights` is ordered as `terms`, `voters`, then the intercept."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        params = read_model(spark, path, "toxicity")
        return cls(
            voters=tuple(map(voter_of, params["voters"])),
            label_model=LabelModel(params["joint"], params["parents"]),
            terms=pa.array(params["terms"], pa.string()),
            weights=params["weights"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its provided and mined voters, to a new directory."""
        params = {
            "voters": list(map(vars, self.voters)),
            "terms": self.terms.to_pylist(),
        }
        params |= vars(self.label_model)
        write_model(spark, path, "toxicity", weights=self.weights, **params)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores as benign."""
        return apply_to_texts(self._score, text, "double", WORD_CHUNK_BYTES)

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy when it fires, keyed by voter name."""
        accuracies = self.label_model.accuracies(
            np.array([voter.label for voter in self.voters])
        )
        return {
            voter.name: float(accuracy)
            for voter, accuracy in zip(self.voters, accuracies)
        }

    def _score(self, texts: pa.Array) -> pa.Array:
        features = _SparseRows(_extract_features(texts, self.terms, self.voters))
        return pa.array(sigmoid(features.times(self.weights)))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    bound: SampleBound = SampleBound(rows=12_000, text_bytes=64 * 2**20),
    l2: float = 0.5,
) -> ToxicityModel:
    """Train on `documents`, with optional `labels` marking some toxic (`label` 1) or benign (0).

    The label model is fitted on all documents. Lexicon mining and classifier training use samples
    limited by `bound`. A document with conflicting manual labels is treated as toxic. A model
    trained on no documents scores every text 0.5.
    """
    if labels is None:
        labels = documents.select("doc_id", lit(BENIGN).alias("label")).limit(0)
    manual_labels = labels.filter(col("label").isin(BENIGN, TOXIC))
    manual_labels = manual_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    mined_lexicons = _mine_lexicons(
        labelled_sample(documents, manual_labels, bound, balanced=True), voters
    )
    voters = _add_aggregate_voters([*voters, *mined_lexicons])
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"With the mined ones there are more than {MAX_VOTERS} voters."
        )

    votes = (
        documents.withColumn("ballot", _vote_bitmask(voters))
        .groupBy("doc_id", "ballot")
        .count()
    )
    votes = materialize(votes.join(manual_labels, "doc_id", "left"))
    label_model, posteriors = _fit_label_model(votes, voters)
    target = coalesce("label", "posterior")
    weak_labels = votes.join(broadcast(posteriors), "ballot").select(
        "doc_id", target.alias("target"), (target >= 0.5).alias("label")
    )

    sample = labelled_sample(documents, weak_labels, bound, balanced=True)
    terms = _select_predictive_terms(sample)
    return ToxicityModel(
        voters, label_model, terms, _fit_classifier(sample, terms, voters, l2)
    )


def _vote_bitmask(voters: Sequence[Voter]) -> Column:
    """Encode the votes on each row's text as a bitmask with one bit per voter."""
    bits = 1 << np.arange(len(voters))

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(TermIndex(texts).votes(voters) @ bits)

    return apply_to_texts(encode_votes, col("text"), "bigint", WORD_CHUNK_BYTES)


def _abusive_terms(voters: Sequence[Voter]) -> tuple[str, ...]:
    lexicons = (
        voter for voter in voters if isinstance(voter, Lexicon) and voter.label == TOXIC
    )
    return tuple(term for lexicon in lexicons for term in lexicon.terms)


def _add_aggregate_voters(voters: Sequence[Voter]) -> tuple[Voter, ...]:
    terms = _abusive_terms(voters)
    return (
        *voters,
        Lexicon("repeated_abuse", terms, least=2),
        Lexicon("no_abuse", terms, least=0, most=0, label=BENIGN),
    )


def _mine_lexicons(sample: DataFrame, seed_voters: Sequence[Voter]) -> list[Lexicon]:
    """Mine lexicons of toxic terms from the texts that match no toxic lexicon in `seed_voters`."""
    unmatched = sample.filter(
        _vote_bitmask([Lexicon("given", _abusive_terms(seed_voters))]) == 0
    )
    unmatched = materialize(unmatched.withColumn("target", col("label")))
    terms = _select_predictive_terms(unmatched)
    examples = _build_examples(unmatched, terms, ())
    return [
        Lexicon(
            name,
            tuple(
                terms[i].as_py()
                for i in _greedy_term_cover(examples, len(terms), min_precision)
            ),
        )
        for name, min_precision in _MINED_LEXICONS.items()
    ]


def _greedy_term_cover(
    examples: "_Examples", term_count: int, min_precision: float
) -> Iterator[int]:
    """Greedily yield the indices of the terms most predictive on the texts not yet covered.

    Only terms that reach `min_precision` qualify. Rare words in a heavily duplicated toxic text
    also look predictive, but only until a truly toxic term has covered the duplicates.
    """
    matrix, targets, weights = examples
    is_term = matrix.columns < term_count
    rows, term_ids = matrix.rows[is_term], matrix.columns[is_term]
    is_uncovered = np.ones(len(targets), bool)
    while len(rows) and 0 < (base_rate := targets[is_uncovered].mean()) < 1:
        text_count, toxic_count, total_weight, toxic_weight = (
            np.bincount(term_ids, values[rows]) + 1e-9
            for values in (np.ones(len(targets)), targets, weights, targets * weights)
        )
        scores = _likelihood_ratio_statistic(toxic_count, text_count, base_rate, np.log)
        scores *= (toxic_weight >= min_precision * total_weight) & (
            toxic_count > base_rate * text_count
        )
        if scores.max() < _MIN_LIKELIHOOD_RATIO_STATISTIC:
            return
        yield int(scores.argmax())
        is_uncovered[rows[term_ids == scores.argmax()]] = False
        rows, term_ids = rows[is_uncovered[rows]], term_ids[is_uncovered[rows]]


def _likelihood_ratio_statistic(
    toxic_count, text_count, base_rate: float, log: Callable
):
    """Compute the G-test statistic of the toxic rate against `base_rate`, on columns or arrays."""
    outcomes = ((toxic_count, base_rate), (text_count - toxic_count, 1 - base_rate))
    return 2 * sum(
        observed * log((observed + 1e-9) / (text_count * rate))
        for observed, rate in outcomes
    )


def _select_predictive_terms(sample: DataFrame) -> pa.Array:
    """Return the sorted terms with a strong, significant association with a high `target`."""
    base_rate = sample.agg(avg("target")).first()[0] or 0
    if not 0 < base_rate < 1:
        return pa.array([], pa.string())

    def count_terms(batches: Batches) -> Batches:
        for chunk in split_batches(batches, WORD_CHUNK_BYTES // 4):
            index = TermIndex(chunk["text"])
            terms = index.terms.unique()
            rows, term_ids, _ = index.counts(terms)
            toxic_count = np.bincount(
                term_ids, chunk["target"].to_numpy()[rows]
            ).astype(float)
            yield pa.record_batch(
                {"term": terms, "texts": np.bincount(term_ids), "toxic": toxic_count}
            )

    schema = "term string, texts bigint, toxic double"
    partial_counts = map_batches(sample.select("text", "target"), count_terms, schema)
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )
    text_count = col("texts")
    toxic_count = col("toxic")
    is_significant = (
        _likelihood_ratio_statistic(toxic_count, text_count, base_rate, F.log)
        >= _MIN_LIKELIHOOD_RATIO_STATISTIC
    )
    has_large_effect = (
        toxic_count * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (text_count - toxic_count) * base_rate
    )
    return (
        totals.filter(is_significant & has_large_effect)
        .toArrow()["term"]
        .combine_chunks()
        .sort()
    )


def _fit_label_model(
    votes: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and the `posterior` of each observed vote bitmask (`ballot`)."""
    pattern_counts = (
        votes.groupBy("ballot", "label").agg(F.sum("count").alias("count")).toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )

    def decode_votes(bitmasks: np.ndarray) -> np.ndarray:
        return (bitmasks[:, None] >> np.arange(len(voters))) & 1

    model = LabelModel.fit(
        decode_votes(pattern_counts["ballot"].to_numpy()),
        pattern_counts["count"].to_numpy(),
        pattern_counts["label"].to_numpy().astype(float),
        np.array([voter.label for voter in voters]),
    )
    patterns = pattern_counts["ballot"].unique().to_numpy()
    posteriors = pa.table(
        {"ballot": patterns, "posterior": model.posterior(decode_votes(patterns))}
    )
    return model, votes.sparkSession.createDataFrame(posteriors)


def _extract_features(
    texts: pa.Array, terms: pa.Array, voters: Sequence[Voter]
) -> pa.Array:
    """Return each text's nonzero features. A term's value grows from 1 toward 2 with its count."""
    index = TermIndex(texts)
    term_rows, term_ids, counts = index.counts(terms)
    votes_with_intercept = np.column_stack([index.votes(voters), np.ones(len(texts))])
    vote_rows, vote_columns = np.nonzero(votes_with_intercept)
    rows = np.concatenate([term_rows, vote_rows])
    entries = to_struct_array(
        index=np.concatenate([term_ids, len(terms) + vote_columns]),
        value=np.concatenate([2 - 1 / counts, np.ones(len(vote_columns))]),
    )
    return to_list_array(
        entries.take(np.argsort(rows, kind="stable")), np.bincount(rows)
    )


class _SparseRows:
    """The output of `_extract_features` as a sparse matrix in coordinate (COO) format."""

    def __init__(self, features: pa.ListArray):
        self.row_count = len(features)
        self.rows = features.value_parent_indices().to_numpy()
        self.columns, self.values = (
            field.to_numpy() for field in features.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.row_count
        )


class _Examples(NamedTuple):
    features: _SparseRows
    targets: np.ndarray
    weights: np.ndarray


def _build_examples(
    sample: DataFrame, terms: pa.Array, voters: Sequence[Voter]
) -> _Examples:
    features = apply_to_texts(
        lambda texts: _extract_features(texts, terms, voters),
        col("text"),
        _FEATURES_TYPE,
        WORD_CHUNK_BYTES,
    )
    table = sample.select(
        "key", "target", "weight", features.alias("features")
    ).toArrow()
    table = table.sort_by("key")
    matrix = _SparseRows(table["features"].combine_chunks())
    return _Examples(matrix, table["target"].to_numpy(), table["weight"].to_numpy())


def _fit_classifier(
    sample: DataFrame, terms: pa.Array, voters: Sequence[Voter], l2: float
) -> np.ndarray:
    """Return the weights that minimize L2-regularized cross-entropy against the soft `target`."""
    matrix, targets, sample_weights = _build_examples(sample, terms, voters)
    sample_weights = sample_weights / sample_weights.min(initial=np.inf)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matrix.times(weights)
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        errors = sample_weights * (sigmoid(logits) - targets)
        gradient = np.bincount(
            matrix.columns, matrix.values * errors[matrix.rows], len(weights)
        )
        return loss + l2 / 2 * weights @ weights, gradient + l2 * weights

    return minimize(objective, np.zeros(len(terms) + len(voters) + 1))
