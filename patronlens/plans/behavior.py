"""Plans that compute, stage and publish the user behavior metric and its components."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronlens.analytics import metric
from patronlens.analytics.classification import classify_reviews
from patronlens.functions import money
from patronlens.functions.numbers import as_double, safe_divide
from patronlens.jobs.erasure import erase_inactive_customers
from patronlens.jobs.metric_build import publish, stage_metric
from patronlens.jobs.refresh import refresh
from patronlens.plans.common import (
    RUN_TIMESTAMP,
    make_scratch_table_name,
    load_purchases_and_reviews,
)
from patronlens.plans.sql_parts import (
    AMOUNT_EXPR,
    LINES_CTE,
    CUSTOMER_ID_EXPR,
    POSITIVE_REVIEW_EXPR,
    PURCHASE_RECORDS_CTE,
    TIMESTAMPED_METRIC_QUERY,
    VENDOR_REVIEWS_CTE,
    build_metric_ctes,
)
from patronlens.sources.catalog import replace_table
from patronlens.sources.dataset import Dataset
from patronlens.sources.staging import (
    read_parquet_files,
    stage_parquet,
    write_purchase_csv,
)
from patronlens.workspace import new_folder

_METRIC_CTE = build_metric_ctes("user_purchase", "movie_review")
_SCHEMA_CHANGE_DATE = date(2022, 2, 3)
_RETENTION_CUTOFF = date(2021, 7, 1)


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of each purchase line."""
    amount = as_double(money.line_amount()).alias("amount_spent")
    purchases_df = Dataset(spark, data_dir).purchases()
    return purchases_df.select("invoice_number", "stock_code", "customer_id", amount)


LINE_AMOUNT_SQL = f"""
WITH {LINES_CTE}
SELECT invoice_number, stock_code, customer_id, amount::DOUBLE AS amount_spent FROM lines
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend in both exact and float32 arithmetic."""
    return metric.compare_spend_precision(Dataset(spark, data_dir).purchases())


CUSTOMER_SPEND_SQL = f"""
WITH {LINES_CTE}
SELECT customer_id, count(*) AS line_count, count(amount) AS priced_count,
       sum(amount)::DOUBLE AS amount_spent,
       sum((quantity::FLOAT * unit_price::VARCHAR::FLOAT)::DOUBLE) AS amount_spent_float32
FROM lines GROUP BY ALL
"""


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and positive review counts for each raw `cid` string."""
    return metric.review_stats(classify_reviews(Dataset(spark, data_dir).reviews()))


REVIEW_STATS_SQL = f"WITH {_METRIC_CTE} SELECT * FROM stats"


def behavior_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric rows with their source `cid`, keeping the IDs of review-only customers."""
    purchases_df, classified_df = load_purchases_and_reviews(Dataset(spark, data_dir))
    spend_df = metric.spend_per_customer(purchases_df)
    stats_df = metric.review_stats(classified_df)
    return metric.join_spend_and_review_stats(
        spend_df, stats_df, keep_reviewer_ids=True
    ).select(
        "customer_id", "cid", as_double("amount_spent"), "review_count", "review_score"
    )


BEHAVIOR_OUTER_JOIN_SQL = f"""
WITH {_METRIC_CTE}
SELECT coalesce(customer_id, {CUSTOMER_ID_EXPR}) AS customer_id, cid,
       amount_spent::DOUBLE AS amount_spent, review_count, review_score
FROM metric
"""


def user_behavior_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage purchases as CSV and reviews as Parquet, then build and stage the metric from them."""
    purchases_df, classified_df = load_purchases_and_reviews(Dataset(spark, data_dir))
    staging_dir = new_folder(spark, "staging")
    write_purchase_csv(purchases_df, f"{staging_dir}/purchases")
    stage_parquet(
        classified_df.select("cid", "positive_review"), f"{staging_dir}/reviews"
    )
    return stage_metric(
        spark,
        f"{staging_dir}/purchases",
        f"{staging_dir}/reviews",
        f"{staging_dir}/metric",
        RUN_TIMESTAMP,
    )


USER_BEHAVIOR_METRIC_SQL = f"WITH {_METRIC_CTE} {TIMESTAMPED_METRIC_QUERY}"


def parquet_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the labels of all delivered reviews as Parquet input for the metric job."""
    labels_df = classify_reviews(Dataset(spark, data_dir).reviews()).select(
        "cid", "positive_review"
    )
    return stage_parquet(labels_df, new_folder(spark, "classified"))


PARQUET_STAGE_SQL = (
    f"SELECT cid, {POSITIVE_REVIEW_EXPR} AS positive_review FROM movie_review"
)


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the metric and read back all its Parquet files to preview what would be published."""
    purchases_df, classified_df = load_purchases_and_reviews(Dataset(spark, data_dir))
    staging_dir = new_folder(spark, "metric")
    stage_parquet(
        metric.user_behavior_metric(purchases_df, classified_df, RUN_TIMESTAMP),
        staging_dir,
    )
    return read_parquet_files(spark, staging_dir)


PARQUET_GLOB_SCAN_SQL = USER_BEHAVIOR_METRIC_SQL


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after overwriting the mid-year metric with the current one."""
    purchases_df, classified_df = load_purchases_and_reviews(Dataset(spark, data_dir))
    midyear = datetime(2021, 7, 1, tzinfo=UTC)
    midyear_df = metric.user_behavior_metric(
        purchases_df.filter(col("invoice_date") < midyear.date()),
        classified_df.filter(col("delivery_date") < midyear.date()),
        midyear,
    )
    table = make_scratch_table_name(spark, "user_behavior_metric")
    for metric_df in (
        midyear_df,
        metric.user_behavior_metric(purchases_df, classified_df, RUN_TIMESTAMP),
    ):
        staging_dir = new_folder(spark, "metric")
        stage_parquet(metric_df, staging_dir)
        publish(spark, staging_dir, table)
    return spark.table(table)


WAREHOUSE_PUBLISH_SQL = USER_BEHAVIOR_METRIC_SQL


def warehouse_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after a schema change that adds, drops and retypes columns."""
    purchases_df, classified_df = load_purchases_and_reviews(Dataset(spark, data_dir))
    table = make_scratch_table_name(spark, "user_behavior_metric")
    staging_dir = new_folder(spark, "metric")
    initial_df = metric.user_behavior_metric(purchases_df, classified_df, RUN_TIMESTAMP)
    new_schema_df = stage_parquet(initial_df, f"{staging_dir}/first").select(
        "customer_id",
        "amount_spent",
        safe_divide("review_score", "review_count").alias("positive_share"),
        "review_count",
        lit(_SCHEMA_CHANGE_DATE).alias("insert_date"),
    )
    publish(spark, f"{staging_dir}/first", table)
    stage_parquet(new_schema_df, f"{staging_dir}/second")
    return publish(spark, f"{staging_dir}/second", table)


WAREHOUSE_SCHEMA_CHANGE_SQL = f"""
WITH {_METRIC_CTE}
SELECT customer_id, amount_spent::DOUBLE AS amount_spent,
       review_score / nullif(review_count, 0) AS positive_share, review_count,
       DATE '{_SCHEMA_CHANGE_DATE}' AS insert_date
FROM metric
"""


def inactive_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers inactive since mid-year from copies of the tables and return the metric."""
    dataset = Dataset(spark, data_dir)
    dfs_by_role = {
        "purchase_table": dataset.purchases(),
        "review_table": dataset.reviews(),
        "metric_table": metric.user_behavior_metric(
            *load_purchases_and_reviews(dataset), RUN_TIMESTAMP
        ),
    }
    tables = {role: make_scratch_table_name(spark, role) for role in dfs_by_role}
    for role, df in dfs_by_role.items():
        replace_table(df, tables[role])
    erase_inactive_customers(
        spark, **tables, cutoff=_RETENTION_CUTOFF, as_of=RUN_TIMESTAMP
    )
    return spark.table(tables["metric_table"])


INACTIVE_CUSTOMER_ERASURE_SQL = f"""
WITH erased AS (
    SELECT id FROM (
        SELECT customer_id AS id, invoice_date::DATE AS day FROM user_purchase
        UNION ALL
        SELECT {CUSTOMER_ID_EXPR}, delivery_date FROM movie_review
    ) GROUP BY id HAVING max(day) < '{_RETENTION_CUTOFF}'
),
anonymous AS (
    SELECT quantity, unit_price, nullif(customer_id, id) AS customer_id
    FROM user_purchase LEFT JOIN erased ON id = customer_id
),
kept AS (FROM movie_review ANTI JOIN erased ON id = {CUSTOMER_ID_EXPR}),
{build_metric_ctes("anonymous", "kept")}
{TIMESTAMPED_METRIC_QUERY}
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw purchase and review files and return the warehouse table."""
    dataset = Dataset(spark, data_dir)
    return refresh(
        spark,
        purchase_files=dataset.location("purchase_csv"),
        review_files=dataset.location("review_csv"),
        purchase_table=make_scratch_table_name(spark, "user_purchase"),
        staging=new_folder(spark, "staging"),
        metric_table=make_scratch_table_name(spark, "user_behavior_metric"),
        as_of=RUN_TIMESTAMP,
    ).metric


FULL_REFRESH_SQL = f"""
WITH {PURCHASE_RECORDS_CTE}, {VENDOR_REVIEWS_CTE}, {build_metric_ctes("accepted_records", "vendor_reviews")}
{TIMESTAMPED_METRIC_QUERY}
"""


def metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the metric's totals against its source tables."""
    return metric.metric_reconciliation(
        *load_purchases_and_reviews(Dataset(spark, data_dir))
    )


METRIC_RECONCILIATION_SQL = f"""
WITH {_METRIC_CTE},
unattributed AS (SELECT * FROM metric WHERE customer_id IS NULL),
totals(measure, in_source, in_metric, without_customer) AS (VALUES
    ('amount_spent', (SELECT sum({AMOUNT_EXPR}) FROM user_purchase),
     (SELECT sum(amount_spent) FROM metric), (SELECT sum(amount_spent) FROM unattributed)),
    ('review_count', (SELECT count(*) FROM movie_review),
     (SELECT sum(review_count)::BIGINT FROM metric),
     (SELECT sum(review_count)::BIGINT FROM unattributed)),
    ('review_score', (SELECT sum({POSITIVE_REVIEW_EXPR})::BIGINT FROM movie_review),
     (SELECT sum(review_score)::BIGINT FROM metric),
     (SELECT sum(review_score)::BIGINT FROM unattributed))
)
SELECT measure, coalesce(in_source, 0)::DOUBLE AS source_total,
       coalesce(in_metric, 0)::DOUBLE AS metric_total,
       coalesce(without_customer, 0)::DOUBLE AS unattributed_total,
       (coalesce(in_metric, 0) - coalesce(in_source, 0))::DOUBLE AS difference
FROM totals
"""
