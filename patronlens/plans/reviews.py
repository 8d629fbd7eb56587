"""Plans for review text analysis: tokenization, keyword rules and vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics import classification, vocabulary
from patronlens.operators.execution import ensure_scan_parallelism
from patronlens.plans.sql_parts import REVIEWS_CTE, STOP_WORDS_SUBQUERY, TOKENS_EXPR
from patronlens.sources.dataset import Dataset

_TOKEN_OCCURRENCES_CTE = f"""{REVIEWS_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS review FROM reviews),
uses AS (
    SELECT review, cid, customer_id, positive_review, unnest(tokens) AS token,
           generate_subscripts(tokens, 1) AS place
    FROM numbered
)"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lowercase word tokens."""
    return vocabulary.tokenize_reviews(
        ensure_scan_parallelism(Dataset(spark, data_dir).reviews())
    )


TOKENIZE_REVIEWS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id, cid, array_to_string(tokens, ' ') AS tokens,
       coalesce(len(tokens), 0)::INT AS token_count
FROM reviews
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each review's tokens."""
    return vocabulary.remove_stop_words(
        ensure_scan_parallelism(Dataset(spark, data_dir).reviews())
    )


# Spark's English stop words, excluding those with apostrophes, which can never match a token.
_ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now cannot could ought would
""".split()

REMOVE_STOP_WORDS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id, cid, array_to_string(kept, ' ') AS filtered,
       coalesce(len(tokens) - len(kept), 0)::INT AS removed_count
FROM (
    SELECT *, list_filter(tokens, lambda t: t NOT IN {tuple(_ENGLISH_STOP_WORDS)}) AS kept
    FROM reviews
)
"""


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews containing the token "good". The flag is null if the text is missing."""
    flag = classification.mentions_keyword().alias("has_keyword")
    return Dataset(spark, data_dir).reviews().select("review_id", "cid", flag)


KEYWORD_FLAG_SQL = f"""
WITH {REVIEWS_CTE}
SELECT review_id, cid, list_contains(tokens, 'good') AS has_keyword FROM reviews
"""


def classify_by_keyword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reviews using the curated lists of weighted keywords and stop words."""
    dataset = Dataset(spark, data_dir)
    reviews = ensure_scan_parallelism(dataset.reviews())
    return classification.classify_by_keyword_list(
        reviews, dataset.keywords(), dataset.stop_words()
    )


CLASSIFY_BY_KEYWORD_LIST_SQL = f"""
WITH {_TOKEN_OCCURRENCES_CTE},
weights AS (
    SELECT lower(keyword) AS token, max(weight) AS weight
    FROM review_keywords WHERE weight IS NOT NULL GROUP BY ALL
),
found AS (SELECT DISTINCT review, token, weight FROM uses JOIN weights USING (token)
          WHERE token NOT IN {STOP_WORDS_SUBQUERY})
SELECT review_id, cid, count(weight)::INT AS keyword_count,
       coalesce(sum(weight), 0)::BIGINT AS keyword_score,
       (keyword_score > 0)::INT AS positive_review
FROM numbered LEFT JOIN found USING (review)
GROUP BY review, review_id, cid
"""


def keyword_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each positive keyword as a standalone classifier on manually labeled reviews."""
    dataset = Dataset(spark, data_dir)
    return classification.keyword_rule_accuracy(
        dataset.judged_reviews(), dataset.keywords()
    )


KEYWORD_RULE_ACCURACY_SQL = f"""
WITH judged AS (SELECT sentiment, {TOKENS_EXPR} AS tokens FROM labeled_review WHERE sentiment IN (0, 1)),
candidates(keyword) AS (
    SELECT lower(keyword) FROM review_keywords WHERE weight > 0 UNION SELECT 'good'
),
outcomes AS (
    SELECT keyword, sentiment, list_contains(coalesce(tokens, []), keyword)::INT AS predicted
    FROM candidates LEFT JOIN judged ON true
)
SELECT keyword,
       count(*) FILTER (predicted = 1 AND sentiment = 1) AS true_positives,
       count(*) FILTER (predicted = 1 AND sentiment = 0) AS false_positives,
       count(*) FILTER (predicted = 0 AND sentiment = 1) AS false_negatives,
       count(*) FILTER (predicted = 0 AND sentiment = 0) AS true_negatives,
       avg((predicted = sentiment)::INT) AS accuracy
FROM outcomes GROUP BY ALL
"""


def negated_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each `cid`'s score comes from negated keywords, such as "not good"."""
    reviews = ensure_scan_parallelism(Dataset(spark, data_dir).reviews())
    return classification.negated_keyword_audit(reviews)


NEGATED_KEYWORD_AUDIT_SQL = f"""
WITH {_TOKEN_OCCURRENCES_CTE},
marked AS (
    SELECT *, list_has_any([lag(token, 1) OVER w, lag(token, 2) OVER w],
                           ['not', 'no', 'never', 't']) AS negated
    FROM uses WINDOW w AS (PARTITION BY review ORDER BY place)
),
positives AS (
    SELECT review, cid, bool_and(negated) AS negated FROM marked WHERE token = 'good' GROUP BY ALL
)
SELECT cid, count(*) AS review_score, count(*) FILTER (negated) AS negated_count,
       count(*) FILTER (NOT negated) AS adjusted_score
FROM positives GROUP BY ALL
"""


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review term's frequency and its lift for the positive label."""
    dataset = Dataset(spark, data_dir)
    classified = classification.classify_reviews(
        ensure_scan_parallelism(dataset.reviews())
    )
    return vocabulary.term_counts(classified, dataset.stop_words())


REVIEW_TERM_COUNTS_SQL = f"""
WITH {_TOKEN_OCCURRENCES_CTE}
SELECT token, count(*) AS occurrences, count(DISTINCT review) AS review_count,
       count(DISTINCT review) FILTER (positive_review = 1) AS positive_count,
       positive_count / review_count / (SELECT nullif(avg(positive_review), 0) FROM numbered)
           AS positive_lift
FROM uses WHERE token NOT IN {STOP_WORDS_SUBQUERY} GROUP BY token
"""


def review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bigrams from reviews and score their association by lift."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.extract_bigram_phrases(
        ensure_scan_parallelism(dataset.reviews()), dataset.stop_words()
    )


REVIEW_PHRASES_SQL = f"""
WITH {_TOKEN_OCCURRENCES_CTE},
counts AS (SELECT token, count(*)::DOUBLE AS n FROM uses GROUP BY ALL),
phrases AS (
    SELECT a.token AS first_token, b.token AS second_token, count(*) AS occurrences,
           count(DISTINCT a.review) AS review_count
    FROM uses a JOIN uses b ON a.review = b.review AND a.place + 1 = b.place
    WHERE a.token NOT IN {STOP_WORDS_SUBQUERY} AND b.token NOT IN {STOP_WORDS_SUBQUERY}
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT phrases.*, occurrences * (SELECT sum(n) FROM counts) / (a.n * b.n) AS lift
FROM phrases JOIN counts a ON a.token = first_token JOIN counts b ON b.token = second_token
"""


def customer_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five review terms by TF-IDF."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.customer_top_terms(
        ensure_scan_parallelism(dataset.reviews()), dataset.stop_words()
    )


CUSTOMER_TOP_TERMS_SQL = f"""
WITH {_TOKEN_OCCURRENCES_CTE},
scored AS (
    SELECT customer_id, token, count(*) AS occurrences,
           count(*) * ln((SELECT count(DISTINCT customer_id) + 1 FROM numbered)
                         / (count(*) OVER (PARTITION BY token) + 1)) AS score
    FROM uses WHERE customer_id IS NOT NULL AND token NOT IN {STOP_WORDS_SUBQUERY}
    GROUP BY customer_id, token
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, token)::INT
           AS term_rank,
       token, occurrences, score
FROM scored QUALIFY term_rank <= 5
"""
