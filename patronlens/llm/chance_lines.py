"""Distinguish short lines that repeat by coincidence, such as "The.", from boilerplate.

Under the null hypothesis, lines of each length sample words from the corpus unigram distribution,
and a line's duplicate count is Poisson distributed. A line with significantly more duplicates than
expected is treated as copied.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log, size, when

from patronlens.llm.chunks import WORD_CHUNK_BYTES, Batches, split_batches, map_batches
from patronlens.llm.text_units import WORD_COUNTS_SCHEMA, count_word_hashes
from patronlens.operators.skew import salted_join
from patronlens.workspace import materialize

# Per-word probability multiplier, since words from the same language or topic tend to co-occur.
_AFFINITY = 4
# Family-wise error rate: the accepted risk of flagging any coincidental line in a corpus as copied.
_SIGNIFICANCE = 0.05


def find_coincidental_duplicates(
    short_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """The distinct rows of `short_lines` that recur, but no more often than chance explains.

    `short_lines` has a row for every short line of `documents`, with the hashes of its `words`.
    """
    line_counts = materialize(short_lines.groupBy(*short_lines.columns).count())
    duplicates = line_counts.filter(col("count") > 1)
    if duplicates.isEmpty():
        return duplicates.drop("count")
    counts_by_length = dict(
        line_counts.groupBy(size("words")).agg(F.sum("count")).collect()
    )
    partial_counts = map_batches(
        documents.select("text").dropna(), _count_words, WORD_COUNTS_SCHEMA
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    [total_words] = word_counts.agg(F.sum("uses")).first()

    # Exclude a line's own duplicates so they do not inflate its word frequencies.
    duplicate_count = col("count") - 1
    count_in_duplicates = duplicate_count * size(
        F.filter("words", lambda word: word == col("word"))
    )
    word_log_prob = log(_AFFINITY * (col("uses") - count_in_duplicates) / total_words)
    line_log_probs = (
        salted_join(
            duplicates.withColumn("word", explode("words")), word_counts, ["word"]
        )
        .groupBy(*line_counts.columns)
        .agg(F.sum(word_log_prob).alias("log_chance"))
    )
    trials_by_length = lit(
        [
            float(counts_by_length.get(length, 0))
            for length in range(max(counts_by_length) + 1)
        ]
    )
    log_tail = _log_poisson_tail(
        duplicate_count, log(trials_by_length[size("words")]) + col("log_chance")
    )
    is_coincidental = log_tail > math.log(
        _SIGNIFICANCE / sum(counts_by_length.values())
    )
    return line_log_probs.filter(is_coincidental).select(*short_lines.columns)


def _count_words(batches: Batches) -> Batches:
    return (
        count_word_hashes(chunk["text"])
        for chunk in split_batches(batches, WORD_CHUNK_BYTES)
    )


def _log_poisson_tail(count: Column, log_mean: Column) -> Column:
    """Return the Chernoff upper bound on log P(X >= count). `count` must be positive."""
    mean = exp(log_mean)
    return when(count > mean, count * (1 + log_mean - log(count)) - mean).otherwise(0.0)
