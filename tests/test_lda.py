"""Tests for the LDA topic model against a per-document reference implementation."""

import math
import random

import numpy as np
import pytest

from patronlens.models.lda import TopicModel, fit_topics
from patronlens.models.topics import customer_topics
from tests.helpers import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "id int, indices array<int>, values array<double>"


def digamma(x):
    lgamma = np.vectorize(math.lgamma)
    return (lgamma(x * (1 + 1e-5)) - lgamma(x * (1 - 1e-5))) / (2e-5 * x)


def generate_random_documents():
    rng = random.Random(1)
    sizes = [0, 1, 900, *(rng.randint(2, 40) for _ in range(60))]
    return [
        (n, rng.sample(range(1000), size), rng.choices([0.1, 1.0, 2.0], k=size))
        for n, size in enumerate(sizes)
    ]


def test_topic_mixtures_match_per_document_inference(spark):
    weights = np.random.default_rng(1).gamma(1, 5, (1000, 4)) + 0.25
    prior = np.full(4, 0.25)
    exp_elog_beta = np.exp(digamma(weights) - digamma(weights.sum(axis=0)))

    def infer_mixture(indices, values):
        previous = 0
        posterior = np.ones(4)
        doc_beta = exp_elog_beta[indices]
        while np.abs(posterior - previous).mean() > 1e-3:
            exp_elog_theta = np.exp(digamma(posterior) - digamma(posterior.sum()))
            previous = posterior
            posterior = prior + exp_elog_theta * (
                values / (doc_beta @ exp_elog_theta) @ doc_beta
            )
        return posterior / posterior.sum()

    documents = generate_random_documents()
    mixtures_df = create_df(spark, documents, DOCUMENTS_SCHEMA).select(
        "id", TopicModel(weights, prior).mix()
    )
    for (_, indices, values), (_, mixture) in zip(
        documents, sorted(mixtures_df.collect()), strict=True
    ):
        assert mixture == (
            pytest.approx(infer_mixture(indices, values), abs=1e-4) if indices else None
        )


def test_single_pass_counts_each_document_term_once(spark):
    documents = generate_random_documents()
    term_counts = np.zeros(1000)
    for _, indices, values in documents:
        term_counts[indices] += values
    model = fit_topics(
        create_df(spark, documents, DOCUMENTS_SCHEMA), 1000, topic_count=4, passes=1
    )
    assert model.weights.sum(axis=1) == pytest.approx(term_counts + 1, abs=0.01)


def test_topics_are_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (str(n % 9), " ".join(f"theme{n % 3}_{rng.randrange(80)}" for _ in range(10)))
        for n in range(200)
    ]
    reviews_df = create_df(spark, rows, "cid string, review_str string")
    stop_words_df = create_df(spark, [("the",)], "word string")
    single_partition_result, multi_partition_result = (
        {
            row[:2]: row[3]
            for row in collect_sorted_rows(
                customer_topics(df, stop_words_df, 3, passes=2)
            )
        }
        for df in (reviews_df.repartition(1), reviews_df.repartition(3))
    )
    assert single_partition_result == pytest.approx(multi_partition_result, abs=1e-3)
