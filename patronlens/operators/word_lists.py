"""Match tokens against manually maintained lists of stop words and weighted keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    col,
    count,
    explode_outer,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    size,
)

from patronlens.functions.numbers import sum_or_zero
from patronlens.operators.execution import with_computed_once
from patronlens.operators.joins import Lookup
from patronlens.workspace import materialize

# Keyword lists up to this size are inlined into the query as literals; longer lists are joined.
INLINE_KEYWORD_LIMIT = 500


def filter_stop_words(
    df: DataFrame, stop_words_df: DataFrame, *token_cols: str
) -> DataFrame:
    """Drop rows where any token column matches a stop word. Stop words are lowercased first.

    Spark knows the stored size of the list and broadcasts it only if it is small enough.
    """
    lowercased_df = stop_words_df.select(lower("word").alias("_stop_word"))
    for token_col in token_cols:
        df = df.join(lowercased_df, col(token_col) == col("_stop_word"), "left_anti")
    return df


def normalize_keyword_weights(
    keywords_df: DataFrame, stop_words_df: DataFrame
) -> DataFrame:
    """Return the maximum non-null `weight` per lowercased `keyword`, excluding stop words."""
    weights_df = (
        keywords_df.filter(col("weight").isNotNull())
        .groupBy(lower("keyword").alias("keyword"))
        .agg(F.max("weight").alias("weight"))
    )
    return filter_stop_words(weights_df, stop_words_df, "keyword")


def with_keyword_scores(
    df: DataFrame, weights_df: DataFrame, inline_limit: int = INLINE_KEYWORD_LIMIT
) -> DataFrame:
    """Add `keyword_count` and `keyword_score` from each row's `tokens`, which must not be null.

    The count is the number of distinct keywords matched, and the score is the sum of their weights.
    """
    entries = weights_df.limit(inline_limit + 1).collect()
    if len(entries) <= inline_limit:
        return _score_inline(df, dict(entries))
    return _score_by_join(df, weights_df)


def _score_inline(df: DataFrame, weights: dict[str, int]) -> DataFrame:
    keywords = lit(list(weights)).cast("array<string>")
    weight_map = map_from_arrays(
        keywords, lit(list(weights.values())).cast("array<bigint>")
    )
    score = aggregate(
        "found", lit(0).cast("bigint"), lambda acc, k: acc + weight_map[k]
    )
    return (
        with_computed_once(df, found=array_intersect(keywords, "tokens"))
        .withColumns({"keyword_count": size("found"), "keyword_score": score})
        .drop("found")
    )


def _score_by_join(df: DataFrame, weights_df: DataFrame) -> DataFrame:
    # The rows have no key, so add a surrogate key, materialized to stay stable across task retries.
    indexed_df = materialize(df.withColumn("row_no", monotonically_increasing_id()))
    tokens_df = indexed_df.select(
        "row_no", explode_outer(array_distinct("tokens")).alias("keyword")
    )
    scores_df = (
        Lookup.of(weights_df)
        .join_onto(tokens_df, ["keyword"], "left")
        .groupBy("row_no")
        .agg(
            count("weight").cast("int").alias("keyword_count"),
            sum_or_zero("weight").alias("keyword_score"),
        )
    )
    return indexed_df.join(scores_df, "row_no").drop("row_no")
