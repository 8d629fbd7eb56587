"""Tokenization, term frequencies, bigrams and TF-IDF for review text."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    log,
    octet_length,
    posexplode,
    replace,
    sort_array,
    split,
    when,
    zeroifnull,
)

from patronlens.analytics.activity import with_customer_id
from patronlens.functions import text
from patronlens.functions.numbers import as_double, safe_divide
from patronlens.operators.execution import with_computed_once
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import top_per_key
from patronlens.operators.word_lists import filter_stop_words
from patronlens.workspace import materialize


def review_tokens() -> Column:
    """Tokenize the `review_str` column."""
    return text.tokenize(col("review_str"))


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's space-separated tokens and token count."""
    tokens = col("tokens")
    space_count = octet_length(tokens) - octet_length(replace(tokens, lit(" ")))
    return with_computed_once(
        reviews, tokens=text.token_text(col("review_str"))
    ).select(
        "review_id",
        "cid",
        tokens,
        when(tokens != "", space_count + 1).otherwise(0).alias("token_count"),
    )


def remove_stop_words(
    reviews: DataFrame, stop_words: Collection[str] | None = None
) -> DataFrame:
    """Return each review's space-separated tokens without `stop_words` (English by default)."""
    stop_words = text.default_stop_words() if stop_words is None else stop_words
    return (
        with_computed_once(reviews, tokens=review_tokens())
        .withColumn("kept", text.remove_words(col("tokens"), stop_words))
        .select(
            "review_id",
            "cid",
            array_join("kept", " ").alias("filtered"),
            zeroifnull(array_size("tokens") - array_size("kept")).alias(
                "removed_count"
            ),
        )
    )


def term_counts(classified: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each token's occurrences, review count and lift over the overall positive rate."""
    in_positive_review = col("is_first") & (col("positive_review") == 1)
    counts = (
        _uses(classified, review_tokens(), "token")
        .groupBy("token")
        .agg(
            *_term_count_aggregates(),
            count_if(in_positive_review).alias("positive_count"),
        )
    )
    overall_positive_rate = classified.agg(avg("positive_review")).scalar()
    lift = safe_divide(
        safe_divide("positive_count", "review_count"), overall_positive_rate
    )
    return filter_stop_words(counts, stop_words, "token").withColumn(
        "positive_lift", lift
    )


def extract_bigram_phrases(
    reviews: DataFrame, stop_words: DataFrame, min_occurrences: int = 5
) -> DataFrame:
    """Extract bigrams containing no stop words, with their `lift` (observed / expected count).

    Unigrams and bigrams are counted together, so each review is read and tokenized once.
    """
    tokenized = with_computed_once(reviews, tokens=text.token_text(col("review_str")))
    unigrams = array_remove(split("tokens", " "), "")
    terms = concat(unigrams, text.bigrams(col("tokens")))
    counts = (
        _uses(tokenized, terms, "term").groupBy("term").agg(*_term_count_aggregates())
    )
    is_bigram = col("term").contains(" ")
    term_tokens = split("term", " ")
    counts = materialize(
        counts.filter(~is_bigram | (col("occurrences") >= min_occurrences))
    )

    frequent_bigrams = counts.filter(is_bigram).withColumns(
        {"first_token": get(term_tokens, 0), "second_token": get(term_tokens, 1)}
    )
    result = filter_stop_words(
        frequent_bigrams, stop_words, "first_token", "second_token"
    )
    unigram_counts = Lookup.of(counts.filter(~is_bigram).select("term", "occurrences"))
    for position in ("first", "second"):
        result = unigram_counts.select(
            col("term").alias(f"{position}_token"),
            as_double("occurrences").alias(f"{position}_uses"),
        ).join_onto(result, [f"{position}_token"])
    total_tokens = unigram_counts.rows.agg(F.sum("occurrences")).scalar()
    expected_count = col("first_uses") * col("second_uses") / total_tokens
    return result.select(
        "first_token",
        "second_token",
        "occurrences",
        "review_count",
        safe_divide("occurrences", expected_count).alias("lift"),
    )


def customer_top_terms(
    reviews: DataFrame, stop_words: DataFrame, count: int = 5
) -> DataFrame:
    """Return each customer's top tokens by TF-IDF, treating their reviews as one document."""
    customer_reviews = with_customer_id(reviews)
    tokens = customer_reviews.select(
        "customer_id", explode(review_tokens()).alias("token")
    )
    term_frequencies = materialize(
        filter_stop_words(tokens, stop_words, "token")
        .groupBy("customer_id", "token")
        .agg(F.count("*").alias("occurrences"))
    )
    customer_count = customer_reviews.agg(count_distinct("customer_id")).scalar()
    idf = log((customer_count + 1) / (col("count") + 1))
    idf_lookup = Lookup.of(
        term_frequencies.groupBy("token").count().select("token", idf.alias("rarity"))
    )
    scored = idf_lookup.join_onto(term_frequencies, ["token"]).withColumn(
        "score", col("occurrences") * col("rarity")
    )
    # Round so that floating-point error does not break ties between equal scores.
    order = [F.round("score", 9).desc(), "token"]
    top_terms = top_per_key(
        scored, count, keys=["customer_id"], order=order, rank="term_rank"
    )
    return top_terms.select("customer_id", "term_rank", "token", "occurrences", "score")


def _uses(reviews: DataFrame, terms: Column, output_column: str) -> DataFrame:
    """Explode `terms`, flagging each term's first occurrence in a review with `is_first`.

    The flag lets one aggregation count both occurrences and reviews, although reviews have no key.
    """
    with_sorted_terms = with_computed_once(reviews, terms=sort_array(terms))
    exploded = with_sorted_terms.select(
        "*", posexplode("terms").alias("position", output_column)
    )
    previous_term = get("terms", col("position") - 1)
    return exploded.withColumn(
        "is_first", ~previous_term.eqNullSafe(col(output_column))
    )


def _term_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("occurrences"),
        count_if("is_first").alias("review_count"),
    ]
