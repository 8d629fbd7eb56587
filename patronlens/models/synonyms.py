"""Find synonyms for the listed keywords by distributional similarity in reviews.

Each word is represented by a vector of its context words, weighted by positive pointwise mutual
information (PPMI), and words are compared by cosine similarity (Levy, Goldberg and Dagan, 2015).
Unlike word2vec, this needs only counts and joins, so the vocabulary need not fit on one machine.

Antonyms occur in the same contexts, so they are distinguished by the sentiment polarity of the rest
of their reviews (following Turney and Littman, 2003).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    log,
    posexplode,
    signum,
    sqrt,
    when,
)

from patronlens.analytics.classification import add_default_keyword
from patronlens.analytics.vocabulary import review_tokens
from patronlens.operators.execution import with_computed_once
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import top_per_key
from patronlens.operators.word_lists import (
    normalize_keyword_weights,
    with_keyword_scores,
    filter_stop_words,
)
from patronlens.workspace import materialize

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
# A word gets a polarity once its mean review score is this many standard errors from the average.
_POLARITY_THRESHOLD = 3


def keyword_synonyms(
    reviews: DataFrame,
    keywords: DataFrame,
    stop_words: DataFrame,
    count: int = 10,
    min_cooccurrences: int = 3,
) -> DataFrame:
    """Return the `count` most similar tokens for "good" and each listed keyword found in reviews.

    `leaning` is a token's polarity: 1 (positive), -1 (negative) or 0. Tokens with the opposite
    polarity to the keyword are excluded. `is_listed` flags existing keywords. Stop words are used
    only as context, and a context must occur with a word at least `min_cooccurrences` times.
    """
    tokenized = (
        with_computed_once(reviews, tokens=review_tokens()).select("tokens").dropna()
    )
    seed_keywords = filter_stop_words(
        add_default_keyword(keywords), stop_words, "keyword"
    )
    contexts = _compute_context_weights(tokenized, min_cooccurrences)
    context_vectors = materialize(filter_stop_words(contexts, stop_words, "token"))
    words = materialize(
        _compute_polarities(
            tokenized, normalize_keyword_weights(keywords, stop_words)
        ).join(seed_keywords, col("token") == col("keyword"), "left")
    )
    is_listed = col("keyword").isNotNull()
    keyword_polarities = words.filter(is_listed).select(
        "keyword", col("leaning").alias("wanted_leaning")
    )
    similarities = _compute_similarities(context_vectors, seed_keywords).join(
        words.select("token", "leaning", is_listed.alias("is_listed")), "token"
    )
    candidates = (
        Lookup.of(keyword_polarities)
        .join_onto(similarities, ["keyword"])
        .filter(col("leaning") * col("wanted_leaning") >= 0)
    )
    order = [desc("similarity"), "token"]
    ranked = top_per_key(
        candidates, count, keys=["keyword"], order=order, rank="synonym_rank"
    )
    return ranked.select(
        "keyword", "synonym_rank", "token", "similarity", "leaning", "is_listed"
    )


def _compute_similarities(context_vectors: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute the cosine `similarity` of each `keyword` to each other `token` sharing a context."""
    weight = col("weight")
    norms = context_vectors.groupBy("token").agg(sqrt(F.sum(weight**2)).alias("length"))
    keyword_vectors = Lookup.of(
        context_vectors.join(keywords, col("token") == col("keyword"))
        .join(norms, "token")
        .select("keyword", "context", (weight / col("length")).alias("keyword_weight"))
    )
    cosine = F.round(col("overlap") / col("length"), 9)
    return (
        keyword_vectors.join_onto(context_vectors, ["context"])
        .filter(col("token") != col("keyword"))
        .groupBy("keyword", "token")
        .agg(F.sum(weight * col("keyword_weight")).alias("overlap"))
        .join(norms, "token")
        .select("keyword", "token", cosine.alias("similarity"))
    )


def _compute_context_weights(tokenized: DataFrame, min_cooccurrences: int) -> DataFrame:
    """Compute the PMI `weight` of each `token` and `context` pair, keeping only positive values."""
    counts = materialize(
        _count_contexts(tokenized).filter(col("count") >= min_cooccurrences)
    )
    total = counts.agg(F.sum("count")).scalar()
    with_totals = counts
    for key in ("token", "context"):
        totals = counts.groupBy(key).agg(F.sum("count").alias(f"{key}_total"))
        with_totals = Lookup.of(totals).join_onto(with_totals, [key])
    pmi = log(col("count") / col("token_total") * total / col("context_total"))
    return with_totals.select("token", "context", pmi.alias("weight")).filter(
        "weight > 0"
    )


def _count_contexts(tokenized: DataFrame) -> DataFrame:
    """Count occurrences per token and `context` (an offset and a neighbor, such as "-1 very")."""
    neighbor = get("tokens", col("position") + col("offset")).alias("neighbor")
    return (
        tokenized.select("tokens", posexplode("tokens").alias("position", "token"))
        .withColumn("offset", explode(lit(list(_CONTEXT_OFFSETS))))
        .groupBy("token", "offset", neighbor)
        .count()
        .filter(col("neighbor").isNotNull())
        .select("token", concat_ws(" ", "offset", "neighbor").alias("context"), "count")
    )


def _compute_polarities(tokenized: DataFrame, weights: DataFrame) -> DataFrame:
    """Derive each `token`'s polarity (`leaning`) from its keyword weight, or else review scores."""
    score = col("keyword_score")
    review_count = col("reviews")
    moments = materialize(
        with_keyword_scores(tokenized, weights)
        .select(score, explode(array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count("*"), avg(score), avg(score**2))
        .toDF("token", "reviews", "mean", "mean_square")
    )
    mean = F.sum(review_count * col("mean")) / F.sum(review_count)
    mean_square = F.sum(review_count * col("mean_square")) / F.sum(review_count)
    deviation = col("mean") - moments.agg(mean).scalar()
    standard_error = sqrt(moments.agg(mean_square - mean**2).scalar() / review_count)
    # Below average does not imply negative, so the deviation must match the token mean's sign.
    is_significant = deviation * signum("mean") > _POLARITY_THRESHOLD * standard_error
    inferred_weight = when(is_significant, deviation).otherwise(0)
    return moments.join(weights, col("token") == col("keyword"), "left").select(
        "token",
        signum(coalesce("weight", inferred_weight)).cast("int").alias("leaning"),
    )
