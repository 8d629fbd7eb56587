"""Test tokenization, keyword matching and reviewer ID parsing against plain Python and Spark ML."""

import random
import re
import sys

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import array_join, col, size

from patronlens.analytics.classification import (
    classify_by_keyword_list,
    mentions_keyword,
)
from patronlens.analytics.vocabulary import remove_stop_words
from patronlens.functions import text
from patronlens.functions.customers import parse_customer_id
from patronlens.sources.dataset import Dataset
from tests.helpers import assert_same_rows, create_df
from tests.made_up_shop import WORDS

REVIEW_COLUMN = "review_str"


def evaluate(spark, expression, texts):
    reviews_df = create_df(
        spark, list(enumerate(texts)), f"number int, {REVIEW_COLUMN} string"
    )
    return [
        value for _, value in sorted(reviews_df.select("number", expression).collect())
    ]


def tokenize(review):
    return re.findall("[a-z0-9_]+", review.lower())


def generate_random_texts():
    rng = random.Random(3)
    fragments = [
        *WORDS,
        *"  .-_kKi\r\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}🎁",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(3000)]


def test_tokenize_preserves_order_and_duplicates(spark):
    texts = ["It's<br />Naïve", "dull, DULL_2 dull", " ... ", "", None]
    assert evaluate(spark, text.tokenize(col(REVIEW_COLUMN)), texts) == [
        ["it", "s", "br", "na", "ve"],
        ["dull", "dull_2", "dull"],
        [],
        [],
        None,
    ]


def test_token_text_matches_python_for_all_unicode_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "x".join(characters[i : i + 50_000]) for i in range(0, len(characters), 50_000)
    ]
    expected = [" ".join(tokenize(review)) for review in texts]
    assert evaluate(spark, text.token_text(col(REVIEW_COLUMN)), texts) == expected


def test_tokenization_and_stop_word_removal_match_spark_ml(spark, sample_dir):
    reviews_df = Dataset(spark, sample_dir).reviews().dropna(subset=REVIEW_COLUMN)
    tokenized_df = RegexTokenizer(
        inputCol=REVIEW_COLUMN, outputCol="all", pattern=r"\W"
    ).transform(reviews_df)
    expected_df = StopWordsRemover(inputCol="all", outputCol="kept").transform(
        tokenized_df
    )
    assert_same_rows(
        remove_stop_words(reviews_df).drop("cid"),
        expected_df.select(
            "review_id", array_join("kept", " "), size("all") - size("kept")
        ),
    )


@pytest.mark.parametrize("word", ["good", "k", "i", "ki", "_", "feel-good", ""])
def test_has_token_matches_token_list_membership(spark, word):
    texts = generate_random_texts()
    expected = [word in tokenize(review) for review in texts]
    assert evaluate(
        spark, text.has_token(col(REVIEW_COLUMN), word), [*texts, None]
    ) == [*expected, None]


def test_finds_keyword_at_end_of_long_review(spark):
    assert evaluate(spark, mentions_keyword(), ["goodness, " * 200_000 + "GOOD"]) == [
        True
    ]


def test_mentions_keyword_accepts_custom_keyword_stop_words_and_separator(spark):
    texts = ["a feel-good film", "Fine"]
    assert evaluate(spark, mentions_keyword("FINE"), texts) == [False, True]
    assert evaluate(spark, mentions_keyword("good", stop_words=["Good"]), texts) == [
        False,
        False,
    ]
    assert evaluate(spark, mentions_keyword("feel-good", separator=" "), texts) == [
        True,
        False,
    ]


def test_negation_applies_to_next_two_tokens(spark):
    cases = {
        "good": True,
        "not good": False,
        "wasn't very good": False,
        "no. Really? Good": False,
        "not all that good": True,
        "not good good good": True,
        "knot good": True,
    }
    assert evaluate(
        spark, text.has_unnegated_token(col(REVIEW_COLUMN), "good"), cases
    ) == [*cases.values()]


def test_parse_customer_id_returns_integer_or_null(spark):
    valid_cases = {"7": 7, "007": 7, " +7\t\n": 7, "-0": 0, str(-(2**63)): -(2**63)}
    invalid_cases = dict.fromkeys(
        ["7.0", "", "C-7", "7 7", "+", "\xa07", "٧", str(2**63), None]
    )
    cases = valid_cases | invalid_cases
    assert evaluate(spark, parse_customer_id(col(REVIEW_COLUMN)), cases) == [
        *cases.values()
    ]


def test_keyword_list_scores_are_independent_of_inline_limit(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    inputs = dataset.reviews(), dataset.keywords(), dataset.stop_words()
    assert_same_rows(
        classify_by_keyword_list(*inputs, inline_limit=0),
        classify_by_keyword_list(*inputs),
    )
