"""Tests for the sampling and optimization utilities shared by the classifiers."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from patronlens.llm.training import (
    SampleBound,
    labelled_sample,
    minimize,
    minimize_preconditioned,
)


@pytest.fixture
def documents(spark):
    return spark.range(3000).select(
        col("id").alias("doc_id"), lit("0123456789").alias("text")
    )


def create_labels_df(documents_df):
    return documents_df.select(
        "doc_id", (col("doc_id") < 20).cast("int").alias("label")
    )


def test_balanced_sample_is_bounded_weighted_and_reproducible(documents):
    def collect_sample(df):
        sample_df = labelled_sample(
            df, create_labels_df(df), SampleBound(rows=200), balanced=True
        )
        return sorted(sample_df.select("doc_id", "label", "weight").collect())

    sample = collect_sample(documents)
    counts = Counter((row.label, row.weight) for row in sample)
    assert counts[1, 1.0] == 20 and 70 < counts[0, 29.8] < 130 and len(counts) == 2
    assert collect_sample(documents.repartition(5)) == sample


def test_sample_respects_byte_limit(documents):
    bound = SampleBound(rows=200, text_bytes=255)
    assert (
        labelled_sample(
            documents, create_labels_df(documents), bound, balanced=False
        ).count()
        == 25
    )


def test_optimizer_solves_least_squares():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 8)) * np.geomspace(1, 30, 8)
    targets = rng.normal(size=40)

    def objective(weights):
        residuals = matrix @ weights - targets
        return residuals @ residuals / 2, matrix.T @ residuals

    solution = minimize(objective, np.zeros(8), tolerance=1e-14)
    assert solution == pytest.approx(np.linalg.lstsq(matrix, targets)[0], abs=1e-5)


def test_preconditioned_optimizer_converges_on_ill_conditioned_problem():
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(200, 30))
        * np.geomspace(1, 10_000, 30)
        @ rng.normal(size=(30, 30))
    )
    targets = rng.normal(size=200)

    def objective(weights):
        residuals = matrix @ weights - targets
        return residuals @ residuals / 2, matrix.T @ residuals

    approx_hessian = matrix[:100].T @ matrix[:100]
    solution = minimize_preconditioned(
        objective, lambda _: approx_hessian, np.zeros(30)
    )
    assert solution == pytest.approx(np.linalg.lstsq(matrix, targets)[0], abs=1e-5)
