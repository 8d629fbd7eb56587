"""Sentiment models trained on hand-labeled reviews. `holdout` rows are used only for evaluation."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    split,
)

from patronlens.analytics.vocabulary import review_tokens
from patronlens.functions import text
from patronlens.functions.numbers import sum_or_zero
from patronlens.operators.word_lists import filter_stop_words
from patronlens.workspace import materialize

log = logging.getLogger(__name__)

# The model is sent to every task. Feature hashing bounds its size without dropping any terms.
_NUM_HASH_BUCKETS = 2**18
_MIN_REVIEWS_PER_KEYWORD = 5
# Training runs, with no iteration limit, until the relative loss improvement falls below this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SentimentModel:
    """A logistic regression classifier over review terms."""

    fitted: PipelineModel

    @classmethod
    def load(cls, location: str) -> "SentimentModel":
        """Load a model saved by `train_sentiment_model`."""
        return cls(PipelineModel.load(location))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add the positive-class `probability` and the predicted `positive_review` label.

        The result is a drop-in replacement for keyword-classified reviews.
        """
        probability = vector_to_array("probability")[1]
        return self.fitted.transform(reviews.select("*", _terms())).select(
            *reviews.columns,
            probability.alias("probability"),
            (probability >= 0.5).cast("int").alias("positive_review"),
        )

    def holdout_accuracy(self, labeled_reviews: DataFrame) -> float | None:
        """Return the accuracy on labeled holdout rows, or None if there are none."""
        predictions = self.score(
            labeled_reviews.filter(col("holdout") & _has_valid_label())
        )
        is_correct = col("positive_review") == col("sentiment")
        return predictions.agg(avg(is_correct.cast("int"))).first()[0]


def train_sentiment_model(labeled_reviews: DataFrame, location: str) -> SentimentModel:
    """Fit a model to the labeled reviews, save it at `location` and log its holdout accuracy.

    The saved model is reloaded before it is evaluated and returned, to match what later runs load.
    """
    examples = _filter_training_rows(labeled_reviews).select("sentiment", "review_str")
    # Add one empty review per class as a prior, so that fitting succeeds on any sample.
    prior = examples.sparkSession.range(2, numPartitions=1)
    examples = examples.union(prior.select(col("id") % 2, lit("")))
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            binary=True,
            numFeatures=_NUM_HASH_BUCKETS,
        ),
        LogisticRegression(
            labelCol="sentiment",
            regParam=0.005,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=2**31 - 1,
        ),
    ]
    Pipeline(stages=stages).fit(
        materialize(examples.select("sentiment", _terms()))
    ).save(location)

    model = SentimentModel.load(location)
    accuracy = model.holdout_accuracy(labeled_reviews)
    log.info(
        "The sentiment model at %s has a holdout accuracy of %s.", location, accuracy
    )
    return model


def compare_model_and_keyword_scores(
    classified: DataFrame, model: SentimentModel
) -> DataFrame:
    """Count keyword-positive reviews, model-positive reviews and disagreements per `cid`.

    As in the metric, reviews with a null `cid` add to their group's scores but not to its count.
    """
    by_keyword = classified.withColumnRenamed("positive_review", "by_keyword")
    return (
        model.score(by_keyword)
        .groupBy("cid")
        .agg(
            count("cid").alias("review_count"),
            F.sum("by_keyword").alias("review_score"),
            F.sum("positive_review").alias("learned_score"),
            avg("probability").alias("mean_probability"),
            count_if(col("by_keyword") != col("positive_review")).alias(
                "disagreement_count"
            ),
        )
    )


def learn_keyword_weights(
    labeled_reviews: DataFrame,
    stop_words: DataFrame,
    min_reviews: int = _MIN_REVIEWS_PER_KEYWORD,
) -> DataFrame:
    """Compute each token's log-likelihood ratio of appearing in positive versus negative reviews.

    Both probabilities use Laplace smoothing, adding one review with the token and one without.
    """
    examples = _filter_training_rows(labeled_reviews)
    counts = [
        sum_or_zero("sentiment").alias("liked_count"),
        sum_or_zero(1 - col("sentiment")).alias("disliked_count"),
    ]
    positives = col("liked_count")
    negatives = col("disliked_count")
    class_ratio = (
        examples.agg(*counts).select((negatives + 2) / (positives + 2)).scalar()
    )
    tokens = (
        examples.select(
            "sentiment", explode(array_distinct(review_tokens())).alias("token")
        )
        .groupBy("token")
        .agg(*counts)
        .filter(positives + negatives >= min_reviews)
    )
    weight = F.log((positives + 1) / (negatives + 1) * class_ratio)
    return filter_stop_words(tokens, stop_words, "token").withColumn("weight", weight)


def _has_valid_label() -> Column:
    return col("sentiment").isin(0, 1)


def _filter_training_rows(labeled_reviews: DataFrame) -> DataFrame:
    return labeled_reviews.filter(~col("holdout") & _has_valid_label())


def _terms() -> Column:
    """Tokenize a review and mark negated tokens. A review with no tokens yields one empty term."""
    tokens = text.token_text(coalesce("review_str", lit("")))
    return split(text.mark_negated(tokens), " ").alias("terms")
