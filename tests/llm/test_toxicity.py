"""Tests for weakly supervised toxicity classification, using synthetic toxic text and slang."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from patronlens.llm.label_model import LabelModel
from patronlens.llm.toxicity import train_toxicity_model
from patronlens.llm.voters import ENGLISH_VOTERS, Lexicon, TermIndex
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    create_documents_df,
    get_sorted_ids,
    generate_phrase,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def scores(documents_df, model):
    return collect_sorted_rows(documents_df.select("doc_id", model.score(col("text"))))


def predict_toxicity(spark, model, texts):
    return [
        score >= 0.5
        for _, score in sorted(scores(create_documents_df(spark, texts), model))
    ]


def test_label_model_recovers_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.1], [0.05, 0.1, 0.02, 0.3, 0.6]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    # Add two voters that duplicate the least accurate one.
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]]).astype(int)
    polarities = np.array([1, 1, 1, 1, 0, 1, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), polarities)

    expected = [
        np.mean(true_labels[fired == 1] == label)
        for fired, label in zip(votes.T, polarities)
    ]
    assert model.accuracies(polarities) == pytest.approx(expected, abs=0.03)
    assert model.correlations()[3, 5] > 0.95 and abs(model.correlations()[0, 3]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1, 1]]))[0] < 0.1


def test_voters_match_whole_words_stems_and_patterns():
    texts = [
        "You are a MORON!",
        "oxymoron, scumble",
        "idiotic",
        "",
        "Thanks, but shut up",
    ]
    votes = TermIndex(pa.array(texts)).votes(ENGLISH_VOTERS)
    assert [
        {v.name for v, fired in zip(ENGLISH_VOTERS, row) if fired} for row in votes
    ] == [
        {"stupidity", "name_calling"},
        set(),
        {"stupidity"},
        set(),
        {"courtesy", "dismissal"},
    ]
    two_match_lexicon = Lexicon("twice", ("abc*", "abcd*", "abcde"), least=2)
    assert TermIndex(pa.array(["abcde abc", "abcde abcx"])).votes(
        [two_match_lexicon]
    ).tolist() == [[0], [1]]


def test_classifier_learns_out_of_lexicon_terms_without_manual_labels(spark):
    rng = random.Random(2)
    insults = ["idiot", "loser", "scum", "vile", "crap"]
    texts = [
        (
            f"{generate_phrase(n, 20)} {' '.join(rng.sample(insults, 2))} {'zorblat' * (n % 8 == 0)}"
            if n % 4 == 0
            else generate_phrase(n, 20)
        )
        for n in range(600)
    ]
    model = train_toxicity_model(create_documents_df(spark, texts))
    test_texts = [
        "what an idiot and a loser",
        generate_phrase("new", 20),
        f"{VERY_LONG_TEXT} vile scum",
        "",
        None,
    ]
    assert predict_toxicity(spark, model, test_texts) == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert model.weights[model.terms.to_pylist().index("zorblat")] > 0
    assert model.voter_accuracies()["stupidity"] > 0.9


def test_classifier_learns_unknown_slang_stems_from_manual_labels(spark):
    def generate_slang(seed):
        return " ".join(f"grokk{suffix}" for suffix in generate_phrase(seed, 2).split())

    texts = [
        f"{generate_phrase(n, 20)} {generate_slang(-n) * (n % 5 == 0)} grok"
        for n in range(500)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = train_toxicity_model(create_documents_df(spark, texts), labels_df)
    assert predict_toxicity(spark, model, ["so grokkzzz and grokkyyy", "a grok"]) == [
        True,
        False,
    ]


def test_training_and_scoring_handle_edge_case_rows(spark, odd):
    labels_df = create_df(
        spark,
        [(1, 0), (4, 0), (4, 0), (5, None), (None, 1), (6, 0), (6, 1)],
        LABELS_SCHEMA,
    )
    rows = scores(odd, train_toxicity_model(odd, labels_df))
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS)
    assert all(0 < score < 1 for _, score in rows)


def test_empty_training_set_gives_neutral_scores(odd, no_documents):
    model = train_toxicity_model(no_documents)
    assert {score for _, score in scores(odd, model)} == {0.5}
    assert scores(no_documents, model) == []
