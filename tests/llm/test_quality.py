"""Tests for line-level quality scoring. The low-quality lines are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from patronlens.llm.quality import forward_backward, train_quality_model
from tests.helpers import create_df
from tests.llm.made_up_corpus import create_documents_df, generate_prose

LABELS_SCHEMA = "doc_id bigint, label int"


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    chain_lengths = np.array([3, 0, 1, 6, 2, 0])
    emissions = rng.normal(size=chain_lengths.sum()) * 3
    transitions = rng.normal(size=(2, 2))

    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in np.split(emissions, np.cumsum(chain_lengths)[:-1]):
        paths = list(product((0, 1), repeat=len(chain)))
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        path_weights = np.exp(np.array(paths) @ chain + transition_scores)
        marginals += list(path_weights @ np.array(paths) / path_weights.sum())
        log_partition += np.log(path_weights.sum())
        for path, weight in zip(paths, path_weights):
            for pair in pairwise(path):
                transition_counts[pair] += weight / path_weights.sum()

    actual = forward_backward(emissions, transitions, chain_lengths)
    assert actual.good == pytest.approx(marginals)
    assert actual.pairs == pytest.approx(transition_counts)
    assert actual.log_partition == pytest.approx(log_partition)


def test_doubling_sample_weight_equals_duplicating_chain():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    weighted = forward_backward(
        emissions, transitions, np.array([3, 4]), np.array([1.0, 2.0])
    )
    duplicated = forward_backward(
        np.append(emissions, emissions[3:]), transitions, np.array([3, 4, 4])
    )
    assert weighted.pairs == pytest.approx(duplicated.pairs)
    assert weighted.log_partition == pytest.approx(duplicated.log_partition)


def test_training_sample_contains_only_whole_documents(spark):
    def fit_weights(lines, **kwargs):
        documents_df = create_documents_df(
            spark, ["\n".join(lines), "BUY!! NOW!!\n" * 5, generate_prose("short")]
        )
        labels_df = create_df(spark, [(0, 1), (1, 0), (2, 1)], LABELS_SCHEMA)
        return train_quality_model(documents_df, labels_df, **kwargs).weights

    # Only the last line has digits, so the digit feature's weight stays at zero without it.
    lines = [*generate_prose("long", 199).split("\n"), "1234 5678"]
    assert np.count_nonzero(fit_weights(lines)) > np.count_nonzero(
        fit_weights(lines[:-1])
    )
    assert fit_weights(lines, sample_lines=100) == pytest.approx(fit_weights([]))
