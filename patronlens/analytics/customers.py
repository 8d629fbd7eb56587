"""Customer profiles, scores and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    covar_pop,
    datediff,
    desc,
    first,
    inline,
    lag,
    lit,
    median,
    months_between,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from patronlens.analytics.activity import (
    customer_events,
    review_summary_aggregates,
    reviews_per_customer,
    with_customer_id,
)
from patronlens.analytics.metric import spend_per_customer
from patronlens.analytics.sales import filter_complete_sales
from patronlens.functions.money import line_amount
from patronlens.functions.numbers import as_double, safe_divide, sum_or_zero
from patronlens.functions.times import month_start, interval_since_epoch
from patronlens.operators.joins import prefilter_by_join_keys
from patronlens.operators.ranking import (
    magnitude_block,
    top_per_key,
    compute_value_ranks,
    with_quantile_bands,
)
from patronlens.operators.running import with_running_aggregates
from patronlens.operators.skew import salted_join
from patronlens.workspace import materialize

_REVIEW_MEASURES = ("review_count", "review_score", "positive_share")


def customer_profile(purchases: DataFrame, classified: DataFrame) -> DataFrame:
    """Build one profile row per buyer or reviewer, with their latest known purchase country."""
    date = col("invoice_date")
    latest_first = struct(date.isNull(), -interval_since_epoch(date), "country")
    # Pre-aggregate by invoice to reduce input to the sort-based aggregation that picks the country.
    invoices = (
        customer_events(purchases, classified)
        .groupBy("customer_id", "invoice_number", "country")
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("invoice_date"),
            *(
                F.sum(name).alias(name)
                for name in ("amount_spent", "review_count", "review_score")
            ),
        )
    )
    return invoices.groupBy("customer_id").agg(
        as_double(F.sum("amount_spent")).alias("amount_spent"),
        count_distinct("invoice_number").alias("invoice_count"),
        F.min("first_date").alias("first_purchase"),
        F.max(date).alias("last_purchase"),
        F.min(when(col("country").isNotNull(), latest_first))["country"].alias(
            "country"
        ),
        sum_or_zero("review_count").alias("review_count"),
        sum_or_zero("review_score").alias("review_score"),
        safe_divide(F.sum("review_score"), F.sum("review_count")).alias(
            "positive_share"
        ),
    )


def customer_rfm(purchases: DataFrame, max_score: int = 5) -> DataFrame:
    """Score each buyer from 1 to `max_score` on recency, frequency and spend; returns are ignored.

    Recency is measured in days before the latest sale across all customers. Ties get equal scores.
    """
    customers = materialize(
        filter_complete_sales(purchases, "customer_id", "invoice_date")
        .groupBy("customer_id")
        .agg(
            F.max(col("invoice_date").cast("date")).alias("last_day"),
            count_distinct("invoice_number").alias("invoice_count"),
            sum_or_zero(line_amount()).alias("amount_spent"),
        )
    )
    scores = {
        "recency_score": unix_date("last_day"),
        "frequency_score": col("invoice_count"),
        "spend_score": col("amount_spent"),
    }
    latest_day = customers.agg(F.max("last_day")).scalar()
    return with_quantile_bands(customers, max_score, **scores).select(
        "customer_id",
        datediff(latest_day, "last_day").alias("recency_days"),
        "invoice_count",
        as_double("amount_spent"),
        *scores,
    )


def spend_concentration(purchases: DataFrame) -> DataFrame:
    """Rank customers with positive spend, with their individual and cumulative spend shares."""
    spend = col("amount_spent")
    customers = materialize(_exact_spend_per_customer(purchases).filter(spend > 0))
    spend_groups = customers.groupBy("amount_spent").agg(
        F.count("*").alias("ties"), F.sum(spend).alias("spend")
    )
    running_totals = with_running_aggregates(
        spend_groups.withColumn("descending", -spend),
        ["ties", "spend"],
        keys=[],
        order=["descending"],
        block=magnitude_block(col("descending")),
    )
    total = customers.agg(F.sum(spend)).scalar()
    return salted_join(customers, running_totals, ["amount_spent"]).select(
        "customer_id",
        as_double("amount_spent"),
        (col("running_ties") - col("ties") + 1).alias("spend_rank"),
        safe_divide(spend, total).alias("spend_share"),
        safe_divide("running_spend", total).alias("cumulative_share"),
    )


def top_customers_by_country(
    purchases: DataFrame, classified: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` spenders per country, with each customer's overall review totals."""
    spend = (
        purchases.filter(col("customer_id").isNotNull())
        .groupBy("country", "customer_id")
        .agg(F.sum(line_amount()).alias("amount_spent"))
        .filter(col("amount_spent").isNotNull())
    )
    order = [desc("amount_spent"), "customer_id"]
    top = materialize(
        top_per_key(spend, count, keys=["country"], order=order, rank="spend_rank")
    )
    filtered_reviews = prefilter_by_join_keys(
        with_customer_id(classified), top, ["customer_id"]
    )
    return top.join(
        reviews_per_customer(filtered_reviews), "customer_id", "left"
    ).select(
        "country",
        "spend_rank",
        "customer_id",
        as_double("amount_spent"),
        "review_count",
        "review_score",
    )


def spend_band_sentiment(
    purchases: DataFrame, classified: DataFrame, bands: int = 10
) -> DataFrame:
    """Summarize review volume and sentiment by spend quantile, with bands numbered low to high."""
    banded = with_quantile_bands(
        materialize(_exact_spend_per_customer(purchases)),
        bands,
        band=col("amount_spent"),
    )
    reviewer_count, *review_totals = review_summary_aggregates()
    return (
        banded.join(reviews_per_customer(classified), "customer_id", "left")
        .groupBy("band")
        .agg(
            F.count("*").alias("customer_count"),
            reviewer_count,
            as_double(F.sum("amount_spent")).alias("amount_spent"),
            *review_totals,
        )
    )


def spend_sentiment_correlation(
    purchases: DataFrame, classified: DataFrame
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between spend and each review measure.

    Only customers with both spend and reviews are included. Null if either column is constant.
    """
    customers = materialize(
        _exact_spend_per_customer(purchases)
        .join(reviews_per_customer(classified), "customer_id")
        .withColumn("positive_share", safe_divide("review_score", "review_count"))
    )
    ranked = _with_mean_ranks(customers, ["amount_spent", *_REVIEW_MEASURES])

    def build_report(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            F.count("*").alias("customer_count"),
            _correlation("amount_spent", measure).alias("pearson"),
            _correlation("amount_spent_rank", f"{measure}_rank").alias("spearman"),
        )

    reports = ranked.agg(array(*map(build_report, _REVIEW_MEASURES)).alias("reports"))
    return reports.select(inline("reports"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    customer_months = (
        filter_complete_sales(purchases, "customer_id", "invoice_date")
        .groupBy("customer_id", month_start(col("invoice_date")).alias("month"))
        .agg(F.sum(line_amount()).alias("amount_spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        F.sum("amount_spent").alias("amount_spent"),
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        as_double("amount_spent"),
    )


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum number of days between each buyer's purchase dates."""
    purchase_days = (
        filter_complete_sales(purchases, "customer_id", "invoice_date")
        .select("customer_id", col("invoice_date").cast("date").alias("day"))
        .distinct()
    )
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        purchase_days.withColumn("gap", datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.max("day").alias("last_purchase_day"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def _exact_spend_per_customer(purchases: DataFrame) -> DataFrame:
    """Return exact decimal spend per customer, excluding null ids and null totals."""
    spend = spend_per_customer(purchases.filter(col("customer_id").isNotNull()))
    return spend.filter(col("amount_spent").isNotNull())


def _with_mean_ranks(customers: DataFrame, measures: list[str]) -> DataFrame:
    """Return each measure as a double with its `<measure>_rank` per customer, averaging ties."""
    wide_df = customers.select("customer_id", *map(as_double, measures))
    long_df = wide_df.unpivot("customer_id", measures, "measure", "value")
    ranked = salted_join(
        long_df,
        compute_value_ranks(long_df, "value", ["measure"]),
        ["measure", "value"],
    )
    mean_rank = col("below") + (col("ties") + 1) / 2

    def pivot_measure(measure: str, value: Column) -> Column:
        return F.max(when(col("measure") == measure, value))

    return ranked.groupBy("customer_id").agg(
        *(pivot_measure(measure, col("value")).alias(measure) for measure in measures),
        *(
            pivot_measure(measure, mean_rank).alias(f"{measure}_rank")
            for measure in measures
        ),
    )


def _correlation(x: str, y: str) -> Column:
    # `corr` fails in ANSI mode when either column is constant.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
