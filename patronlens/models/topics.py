"""Topic modeling of reviews using latent Dirichlet allocation (LDA).

Every training iteration uses all reviews and all of their terms. The model size stays bounded
because terms are hashed into a fixed number of buckets.
"""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    posexplode,
    struct,
    unwrap_udt,
)

from patronlens.functions import text
from patronlens.functions.customers import parse_customer_id
from patronlens.models.lda import fit_topics
from patronlens.operators.execution import with_computed_once
from patronlens.workspace import materialize

_NUM_HASH_BUCKETS = 2**15
# Terms above this document frequency reflect writing style rather than topic.
# They are downweighted by the squared ratio of their frequency to the threshold.
_COMMON_TERM_THRESHOLD = 0.05
_TERMS_PER_LABEL = 6


def customer_topics(
    reviews: DataFrame, stop_words: DataFrame, topic_count: int = 10, passes: int = 12
) -> DataFrame:
    """Return the mean `share` of each `topic` per reviewing customer; their shares sum to 1.

    `topic_terms` labels a topic with its highest-weighted terms. A term is a token that contains a
    letter and is not a stop word. Reviews without terms are ignored. A customer with only such
    reviews gets the mean distribution of the other customers, or a uniform one if there are none.
    """
    stop_list = stop_words.agg(collect_set(lower("word"))).scalar()
    tokens = array_except(text.tokenize(coalesce("review_str", lit(""))), stop_list)
    documents = materialize(
        reviews.withColumn("tokens", tokens).select(
            parse_customer_id(col("cid")).alias("customer_id"),
            F.filter("tokens", lambda token: token.rlike("[a-z]")).alias("terms"),
        )
    )

    hasher = HashingTF(
        numFeatures=_NUM_HASH_BUCKETS, inputCol="terms", outputCol="counts"
    )
    top_terms, bucket_counts = _collect_bucket_terms_and_counts(documents, hasher)
    if not top_terms:
        null_mixes = documents.select(
            "customer_id", lit(None).cast("array<double>").alias("mix")
        )
        return _average_topic_shares(null_mixes, [""] * topic_count)

    freq_ratio = np.maximum(
        bucket_counts / (_COMMON_TERM_THRESHOLD * documents.count()), 1
    )
    scaler = ElementwiseProduct(
        scalingVec=freq_ratio**-2, inputCol="counts", outputCol="features"
    )
    scaled = scaler.transform(hasher.transform(documents))
    sparse = with_computed_once(scaled, vector=unwrap_udt("features"))
    vectors = materialize(
        sparse.select("customer_id", "vector.indices", "vector.values")
    )
    model = fit_topics(vectors, _NUM_HASH_BUCKETS, topic_count, passes)

    buckets = np.array(sorted(top_terms))
    labels = [
        " ".join(
            top_terms[bucket]
            for bucket in buckets[np.argsort(-weights)[:_TERMS_PER_LABEL]]
        )
        for weights in model.weights[buckets].T
    ]
    return _average_topic_shares(
        vectors.select("customer_id", model.mix().alias("mix")), labels
    )


def _collect_bucket_terms_and_counts(
    documents: DataFrame, hasher: HashingTF
) -> tuple[dict, np.ndarray]:
    """Collect the most frequent term in each non-empty bucket, and every bucket's total count."""
    terms = documents.select(explode("terms").alias("term")).groupBy("term").count()
    hashed = hasher.transform(terms.withColumn("terms", array("term")))
    buckets = hashed.groupBy(unwrap_udt("counts")["indices"][0].alias("bucket")).agg(
        F.max(struct("count", "term"))["term"].alias("name"),
        F.sum("count").alias("uses"),
    )
    collected = buckets.toArrow().to_pydict()
    bucket_counts = np.zeros(_NUM_HASH_BUCKETS)
    bucket_counts[collected["bucket"]] = collected["uses"]
    return dict(zip(collected["bucket"], collected["name"])), bucket_counts


def _average_topic_shares(topic_mixes: DataFrame, labels: list[str]) -> DataFrame:
    null_mix = array_repeat(lit(None), len(labels))
    shares = materialize(
        topic_mixes.filter(col("customer_id").isNotNull())
        .select(
            "customer_id", posexplode(coalesce("mix", null_mix)).alias("topic", "share")
        )
        .groupBy("customer_id", "topic")
        .agg(avg("share").alias("share"))
    )
    means = dict(shares.groupBy("topic").agg(avg("share")).dropna().collect())
    default_shares = lit(
        [means.get(topic, 1 / len(labels)) for topic in range(len(labels))]
    )
    return shares.select(
        "customer_id",
        "topic",
        lit(labels)[col("topic")].alias("topic_terms"),
        coalesce("share", default_shares[col("topic")]).alias("share"),
    )
