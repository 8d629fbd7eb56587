"""Keyword-based sentiment classification of reviews, and evaluation of the keyword rules."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    struct,
    when,
)

from patronlens.functions import text
from patronlens.functions.numbers import safe_divide
from patronlens.operators.joins import prefilter_by_join_keys
from patronlens.operators.word_lists import (
    INLINE_KEYWORD_LIMIT,
    normalize_keyword_weights,
    with_keyword_scores,
)

DEFAULT_KEYWORD = "good"


def mentions_keyword(
    keyword: str = DEFAULT_KEYWORD,
    stop_words: Collection[str] = (),
    separator: str | None = None,
) -> Column:
    """Check whether `keyword` is a token of `review_str`, excluding stop words.

    Stop words affect the result only if the keyword is one, so they are never actually removed.
    Returns null for null text.
    """
    keyword = keyword.lower()
    review = col("review_str")
    if keyword in {word.lower() for word in stop_words}:
        return when(review.isNotNull(), False)
    if separator:
        return array_contains(text.tokenize(review, separator), keyword)
    return text.has_token(review, keyword)


def classify_reviews(
    reviews: DataFrame, is_positive: Column | None = None
) -> DataFrame:
    """Add `positive_review`: 1 if the review has the token "good", else 0 (including null text).

    `is_positive` overrides the default rule, for example with a different `mentions_keyword`.
    """
    rule = mentions_keyword() if is_positive is None else is_positive
    return reviews.withColumn("positive_review", when(rule, 1).otherwise(0))


def classify_by_keyword_list(
    reviews: DataFrame,
    keywords: DataFrame,
    stop_words: DataFrame,
    inline_limit: int = INLINE_KEYWORD_LIMIT,
) -> DataFrame:
    """Label each review by the summed weights of the distinct keywords among its tokens.

    A keyword that is also a stop word never matches. A score above 0 is positive.
    """
    tokenized = reviews.select("review_id", "cid", _tokens_or_empty().alias("tokens"))
    scored = with_keyword_scores(
        tokenized, normalize_keyword_weights(keywords, stop_words), inline_limit
    )
    return classify_reviews(scored.drop("tokens"), col("keyword_score") > 0)


def add_default_keyword(keywords: DataFrame) -> DataFrame:
    """Return the distinct lowercased `keyword` values, always including the default "good"."""
    default = keywords.sparkSession.range(1, numPartitions=1).select(
        lit(DEFAULT_KEYWORD)
    )
    return keywords.select(lower("keyword").alias("keyword")).union(default).distinct()


def keyword_rule_accuracy(labeled_reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy for "good" and each positive-weight keyword."""
    labeled = labeled_reviews.filter(col("sentiment").isin(0, 1))
    positive = col("sentiment") == 1
    candidates = add_default_keyword(keywords.filter(col("weight") > 0))
    tokens = explode(array_distinct(_tokens_or_empty())).alias("keyword")
    match_counts = (
        prefilter_by_join_keys(
            labeled.select("sentiment", tokens), candidates, ["keyword"]
        )
        .groupBy("keyword")
        .agg(count_if(positive).alias("liked"), count_if(~positive).alias("disliked"))
    )
    totals = struct(
        count_if(positive).alias("liked"), count_if(~positive).alias("disliked")
    )
    keyword_counts = (
        candidates.join(match_counts, "keyword", "left")
        .fillna(0)
        .withColumn("total", labeled.agg(totals).scalar())
    )
    true_negatives = col("total.disliked") - col("disliked")
    labeled_count = col("total.liked") + col("total.disliked")
    return keyword_counts.select(
        "keyword",
        col("liked").alias("true_positives"),
        col("disliked").alias("false_positives"),
        (col("total.liked") - col("liked")).alias("false_negatives"),
        true_negatives.alias("true_negatives"),
        safe_divide(col("liked") + true_negatives, labeled_count).alias("accuracy"),
    )


def negated_keyword_audit(
    reviews: DataFrame, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Count positive reviews per `cid` where the keyword only appears negated, as in "not good"."""
    negated = ~text.has_unnegated_token(col("review_str"), keyword.lower())
    return (
        reviews.filter(mentions_keyword(keyword))
        .groupBy("cid")
        .agg(count("*").alias("review_score"), count_if(negated).alias("negated_count"))
        .withColumn("adjusted_score", col("review_score") - col("negated_count"))
    )


def _tokens_or_empty() -> Column:
    return text.tokenize(coalesce("review_str", lit("")))
