"""Shared fixtures for the corpus tests."""

import pytest

from patronlens.llm.corpus import Corpus
from tests.helpers import session_settings
from tests.llm.made_up_corpus import create_edge_case_documents_df


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Lower the default parallelism to reduce task overhead on tiny inputs."""
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus(spark, sample_dir):
    """Return a corpus backed by realistic sample data."""
    return Corpus(spark, sample_dir)


@pytest.fixture
def odd(spark):
    """Return edge-case documents: nulls, extreme texts, duplicates and conflicting column names."""
    return create_edge_case_documents_df(spark)


@pytest.fixture
def no_documents(spark):
    """Return an empty DataFrame with the same schema as the edge-case documents."""
    return create_edge_case_documents_df(spark, [])
