"""Machine learning plans. Most have no reference SQL and are tested on prediction quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens.analytics.classification import classify_reviews
from patronlens.models import (
    outlook,
    propagation,
    recommendations,
    segments,
    sentiment,
    synonyms,
    topics,
)
from patronlens.operators.execution import ensure_scan_parallelism
from patronlens.plans.common import make_scratch_table_name, load_purchases_and_reviews
from patronlens.plans.sql_parts import STOP_WORDS_SUBQUERY, TOKENS_EXPR
from patronlens.sources.catalog import replace_table
from patronlens.sources.dataset import Dataset
from patronlens.workspace import new_folder

# Predictions are made as of this date so the following quarter can be used for evaluation.
CUTOFF = date(2021, 10, 1)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a sentiment model, then score the holdout reviews."""
    labeled_reviews = Dataset(spark, data_dir).judged_reviews()
    model = sentiment.train_sentiment_model(labeled_reviews, new_folder(spark, "model"))
    return model.score(labeled_reviews.filter("holdout")).select(
        "label_id", "probability", "positive_review"
    )


def learned_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish positive review counts per `cid` from both the model and the keyword rule."""
    dataset = Dataset(spark, data_dir)
    model = sentiment.train_sentiment_model(
        dataset.judged_reviews(), new_folder(spark, "model")
    )
    classified = classify_reviews(ensure_scan_parallelism(dataset.reviews()))
    scores = sentiment.compare_model_and_keyword_scores(classified, model)
    return replace_table(scores, make_scratch_table_name(spark, "learned_review_score"))


def learned_keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn token sentiment weights from manually labeled reviews."""
    dataset = Dataset(spark, data_dir)
    return sentiment.learn_keyword_weights(
        dataset.judged_reviews(), dataset.stop_words()
    )


LEARNED_KEYWORD_WEIGHTS_SQL = f"""
WITH examples AS (SELECT * FROM labeled_review WHERE NOT holdout AND sentiment IN (0, 1)),
held AS (
    SELECT sentiment, unnest(list_distinct({TOKENS_EXPR})) AS token,
           sum(sentiment) OVER () AS p, sum(1 - sentiment) OVER () AS n
    FROM examples
)
SELECT token, sum(sentiment)::BIGINT AS liked_count, sum(1 - sentiment)::BIGINT AS disliked_count,
       ln(((liked_count + 1) * (n + 2)) / ((disliked_count + 1) * (p + 2))) AS weight
FROM held WHERE token NOT IN {STOP_WORDS_SUBQUERY} GROUP BY token, p, n HAVING count(*) >= 5
"""


def keyword_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonyms for each keyword from words used in similar review contexts."""
    dataset = Dataset(spark, data_dir)
    reviews = ensure_scan_parallelism(dataset.reviews())
    return synonyms.keyword_synonyms(reviews, dataset.keywords(), dataset.stop_words())


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all reviews and return each reviewer's topic distribution."""
    dataset = Dataset(spark, data_dir)
    return topics.customer_topics(
        ensure_scan_parallelism(dataset.reviews()), dataset.stop_words()
    )


def inferred_customer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's positive share, inferred from shared products for non-reviewers."""
    return propagation.inferred_customer_sentiment(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by spend, review count and positive share."""
    return segments.customer_segments(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of making no purchases in the quarter after the cutoff."""
    return outlook.churn_prediction(
        *load_purchases_and_reviews(Dataset(spark, data_dir)), CUTOFF
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each buyer's spend in the quarter after the cutoff."""
    return outlook.spend_forecast(Dataset(spark, data_dir).purchases(), CUTOFF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per buyer, training on all purchases before the cutoff."""
    history = Dataset(spark, data_dir).purchases().filter(col("invoice_date") < CUTOFF)
    return recommendations.recommend_products(history)
