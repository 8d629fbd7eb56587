"""Tests for language identification. The small tests use synthetic languages."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    split,
)
from patronlens.llm.corpus import is_held_out
from patronlens.llm.language import FtrlParams, _count_ngrams, train_language_model
from patronlens.llm.training import SampleBound
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.made_up_corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, get_sorted_ids


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.documents().filter(~is_held_out()))


def collect_predictions(documents_df, model, *extra_columns):
    return collect_sorted_rows(
        documents_df.select(*extra_columns, inline(array(model.predict(col("text")))))
    )


def test_short_text_scores_are_calibrated(corpus, model):
    held_out_df = corpus.documents().filter(is_held_out())
    starts = explode(sequence(lit(1), lit(40), lit(4)))
    snippets_df = held_out_df.withColumn("start", starts).withColumn(
        "text", array_join(F.slice(split("text", " "), col("start"), 2), " ")
    )
    rows = [
        row
        for row in collect_predictions(snippets_df, model, "lang")
        if row[1] != "und"
    ]
    accuracy = np.mean([label == prediction for label, prediction, _ in rows])
    assert 0.85 < accuracy < 1
    assert np.mean([score for *_, score in rows]) == pytest.approx(accuracy, abs=0.03)


def test_prediction_accounts_for_end_of_long_text(spark, corpus, model):
    text_by_lang = dict(
        corpus.documents().groupBy("lang").agg(max_by("text", "n_chars")).collect()
    )
    mixed_df = create_df(
        spark, [(text_by_lang["en"] * 3 + text_by_lang["de"] * 60,)], "text string"
    )
    assert collect_predictions(mixed_df, model)[0][0] == "de"


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["Ab ab", "", "c", "7", "éÉ!"]
    row_indices, buckets, counts = _count_ngrams(pa.array(texts))
    for index, text in enumerate(texts):
        _, expected_buckets, expected_counts = _count_ngrams(pa.array([text]))
        assert buckets[row_indices == index].tolist() == expected_buckets.tolist()
        assert counts[row_indices == index].tolist() == expected_counts.tolist()
    assert counts[row_indices == 0].tolist() == [2] * 6


def test_learns_rare_language_and_l1_makes_weights_sparse(spark):
    rng = random.Random(1)
    alphabets = {"hot": "abcdefg ", "rare": "абвгдеж "}
    languages = ["hot"] * 600 + ["rare"] * 6
    rows = [
        (doc_id, "".join(rng.choices(alphabets[lang], k=80)), lang, None, None)
        for doc_id, lang in enumerate(languages)
    ]
    documents_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    bound = SampleBound(rows=60)
    dense_model, sparse_model = (
        train_language_model(documents_df, bound=bound, ftrl=FtrlParams(l1=l1))
        for l1 in (0, 0.1)
    )
    assert all(
        label == prediction
        for label, prediction, _ in collect_predictions(
            documents_df, sparse_model, "lang"
        )
    )
    assert (
        np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(dense_model.weights) / 2
    )
    # The letter "a" occurs in all 600 majority-language texts, far more than the sample size.
    assert sparse_model.idf.min() == pytest.approx(1 + np.log(607 / 601), abs=0.01)


def test_predicts_language_for_every_edge_case_row(odd):
    rows = collect_predictions(odd, train_language_model(odd), "doc_id", "text")
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS)
    for _, text, language, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (language, score) == (("en", 1.0) if has_letter else ("und", 0.0))


def test_predicts_undetermined_when_training_set_is_empty(odd, no_documents):
    model = train_language_model(no_documents)
    assert set(collect_predictions(odd, model)) == {("und", 0.0)}
    assert collect_predictions(no_documents, model) == []
