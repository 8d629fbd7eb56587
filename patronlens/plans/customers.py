"""Plans for customer profiling, scoring and behavior over time."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.analytics import activity, customers, timelines
from patronlens.plans.common import make_scratch_table_name, load_purchases_and_reviews
from patronlens.plans.sql_parts import EVENTS_CTE, LINES_CTE, REVIEWERS_CTE, REVIEWS_CTE
from patronlens.sources.catalog import replace_table
from patronlens.sources.dataset import Dataset

_SPENDERS_CTE = f"""{LINES_CTE},
spenders AS (
    SELECT customer_id, sum(amount) AS spend
    FROM lines WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)"""

_DATED_SALES_CTE = f"""{LINES_CTE},
sales AS (
    SELECT *, invoice_date::DATE AS day
    FROM lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
)"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile table, with one row per customer who has a purchase or review."""
    profiles = customers.customer_profile(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )
    return replace_table(profiles, make_scratch_table_name(spark, "customer_profile"))


CUSTOMER_PROFILE_SQL = f"""
WITH {LINES_CTE}, {REVIEWERS_CTE},
buyers AS (
    SELECT customer_id, sum(amount)::DOUBLE AS amount_spent,
           count(DISTINCT invoice_number) AS invoice_count,
           min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           first(country ORDER BY invoice_date DESC NULLS LAST, country)
               FILTER (country IS NOT NULL) AS country
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, amount_spent, coalesce(invoice_count, 0) AS invoice_count,
       first_purchase, last_purchase, country,
       coalesce(r.review_count, 0) AS review_count, coalesce(r.review_score, 0) AS review_score,
       r.review_score / r.review_count AS positive_share
FROM buyers FULL JOIN reviewers r USING (customer_id)
"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(Dataset(spark, data_dir).purchases())


CUSTOMER_RFM_SQL = f"""
WITH {_DATED_SALES_CTE},
buyers AS (
    SELECT customer_id, ((SELECT max(day) FROM sales) - max(day))::INT AS recency_days,
           count(DISTINCT invoice_number) AS invoice_count, coalesce(sum(amount), 0) AS spend,
           count(*) OVER () AS n
    FROM sales GROUP BY customer_id
)
SELECT customer_id, recency_days, invoice_count, spend::DOUBLE AS amount_spent,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
FROM buyers
"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute their cumulative share of revenue."""
    return customers.spend_concentration(Dataset(spark, data_dir).purchases())


SPEND_CONCENTRATION_SQL = f"""
WITH {_SPENDERS_CTE}
SELECT customer_id, spend::DOUBLE AS amount_spent, rank() OVER (ORDER BY spend DESC) AS spend_rank,
       spend::DOUBLE / sum(spend) OVER () AS spend_share,
       (sum(spend) OVER (ORDER BY spend DESC))::DOUBLE / sum(spend) OVER () AS cumulative_share
FROM spenders WHERE spend > 0
"""


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each country, with their review metrics."""
    return customers.top_customers_by_country(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH {LINES_CTE}, {REVIEWERS_CTE},
ranked AS (
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, customer_id)::INT
               AS spend_rank,
           customer_id, sum(amount)::DOUBLE AS amount_spent
    FROM lines WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY country, customer_id
)
SELECT * FROM ranked LEFT JOIN reviewers USING (customer_id) WHERE spend_rank <= 10
"""


def spend_band_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review activity and positive share by customer spend decile."""
    return customers.spend_band_sentiment(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


SPEND_BAND_SENTIMENT_SQL = f"""
WITH {_SPENDERS_CTE}, {REVIEWERS_CTE},
banded AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS band
    FROM spenders
)
SELECT band, count(*) AS customer_count, count(r.review_count) AS reviewer_count,
       sum(spend)::DOUBLE AS amount_spent,
       coalesce(sum(r.review_count), 0)::BIGINT AS review_count,
       coalesce(sum(r.review_score), 0)::BIGINT AS review_score,
       sum(r.review_score) / sum(r.review_count) AS positive_share
FROM banded LEFT JOIN reviewers r USING (customer_id) GROUP BY band
"""


def spend_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate customer spend with review count, review score and positive share."""
    return customers.spend_sentiment_correlation(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


SPEND_SENTIMENT_CORRELATION_SQL = f"""
WITH {_SPENDERS_CTE}, {REVIEWERS_CTE},
measures(measure) AS (VALUES ('review_count'), ('review_score'), ('positive_share')),
pairs AS (
    SELECT spend::DOUBLE AS x,
           unnest(['review_count', 'review_score', 'positive_share']) AS measure,
           unnest([review_count, review_score, review_score / review_count]) AS y
    FROM spenders JOIN reviewers USING (customer_id)
),
ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_rank,
              rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY measure ORDER BY x), by_y AS (PARTITION BY measure ORDER BY y)
)
SELECT measure, count(x) AS customer_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM measures LEFT JOIN ranked USING (measure) GROUP BY measure
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    return customers.cohort_retention(Dataset(spark, data_dir).purchases())


COHORT_RETENTION_SQL = f"""
WITH {_DATED_SALES_CTE},
members AS (SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month
            FROM sales GROUP BY ALL),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS amount_spent
FROM sales JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def customer_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day metrics for each customer on each of their active days."""
    return activity.rolling_activity(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


CUSTOMER_ROLLING_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE},
days AS (SELECT DISTINCT customer_id, occurred_at::DATE AS activity_date FROM events)
SELECT customer_id, activity_date, coalesce(sum(amount), 0)::DOUBLE AS amount_spent,
       count(review) AS review_count, coalesce(sum(positive), 0)::BIGINT AS review_score
FROM days JOIN events USING (customer_id)
WHERE occurred_at::DATE BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between each buyer's consecutive purchase dates."""
    return customers.purchase_gaps(Dataset(spark, data_dir).purchases())


PURCHASE_GAPS_SQL = f"""
WITH {_DATED_SALES_CTE},
gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM sales GROUP BY customer_id, day
)
SELECT customer_id, count(*) AS purchase_days, max(day) AS last_purchase_day,
       avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap)::INT AS max_gap
FROM gaps GROUP BY ALL
"""


def review_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the customer's latest purchase as of the review time."""
    return timelines.review_last_purchase(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


REVIEW_LAST_PURCHASE_SQL = f"""
WITH {REVIEWS_CTE},
sales AS (
    SELECT customer_id, invoice_date, max(invoice_number) AS invoice_number
    FROM user_purchase WHERE quantity > 0 GROUP BY ALL
)
SELECT review_id, r.customer_id, review_time, positive_review, invoice_number, invoice_date,
       date_sub('second', invoice_date, review_time) AS seconds_since
FROM reviews r
ASOF LEFT JOIN sales s ON r.customer_id = s.customer_id AND review_time >= invoice_date
"""


def spend_around_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reviewer's spend in the 30 days before and after each review."""
    return timelines.spend_around_reviews(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


SPEND_AROUND_REVIEWS_SQL = f"""
WITH {LINES_CTE}, {REVIEWS_CTE}
SELECT review_id, customer_id, review_time, positive_review,
       (SELECT coalesce(sum(amount), 0)::DOUBLE FROM lines l WHERE l.customer_id = r.customer_id
        AND invoice_date >= review_time - INTERVAL 30 DAY AND invoice_date < review_time)
           AS spend_before,
       (SELECT coalesce(sum(amount), 0)::DOUBLE FROM lines l WHERE l.customer_id = r.customer_id
        AND invoice_date >= review_time AND invoice_date < review_time + INTERVAL 30 DAY)
           AS spend_after
FROM reviews r WHERE customer_id IS NOT NULL AND review_time IS NOT NULL
"""
