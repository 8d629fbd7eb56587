"""Behavioral customer segmentation using k-means."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from patronlens.analytics.activity import customer_events, customer_totals
from patronlens.functions.numbers import as_double, safe_divide
from patronlens.workspace import materialize

_FEATURES = ("spend", "reviews", "positive_share")


def customer_segments(
    purchases: DataFrame,
    classified: DataFrame,
    segment_count: int = 5,
    restarts: int = 3,
) -> DataFrame:
    """Assign each customer a `segment` based on spend, review count and positive share.

    Spend and review count are log-transformed, and all three features are standardized. k-means can
    converge to a poor local optimum, so the best of several runs with different seeds is used.
    """
    customers = materialize(
        customer_totals(customer_events(purchases, classified)).select(
            "customer_id",
            log1p(greatest(as_double("amount_spent"), lit(0.0))).alias("spend"),
            log1p(zeroifnull("review_count")).alias("reviews"),
            zeroifnull(safe_divide("review_score", "review_count")).alias(
                "positive_share"
            ),
        )
    )
    if customers.isEmpty():
        return customers.select("customer_id", lit(0).alias("segment"))
    features = _standardize_features(customers)

    @inheritable_thread_target(features.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(k=segment_count, seed=seed, maxIter=100, tol=0.01, solver="row")
        return kmeans.setPredictionCol("segment").fit(features)

    with ThreadPoolExecutor(restarts) as pool:
        best = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best.transform(features).select("customer_id", "segment")


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Build `features` vectors with zero mean and unit variance. Constant features become 0."""
    stats = customers.agg(
        *(array(avg(f), when(F.min(f) < F.max(f), stddev_pop(f))) for f in _FEATURES)
    ).first()
    scaled = (
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    )
    return customers.select(
        "customer_id", array_to_vector(array(*scaled)).alias("features")
    )
