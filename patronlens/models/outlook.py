"""Customer churn and spend predictions for the quarter after a cutoff date.

To prevent data leakage, predictions use no data from the cutoff onward. Each model is trained on a
customer snapshot from one quarter earlier, whose outcomes are already known, and then applied to
the snapshot at the cutoff. The actual outcome is returned with the prediction for evaluation.

If the training set is empty or its outcomes are all equal, no model can be fitted and every
customer gets the same prediction.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from patronlens.analytics.activity import customer_events, purchase_events
from patronlens.analytics.sales import filter_complete_sales
from patronlens.functions.numbers import as_double, sum_or_zero
from patronlens.workspace import materialize

_HORIZON_MONTHS = 3
_REGULARIZATION = 0.01
# Added to customer tenure, so that a single purchase yesterday does not imply one purchase per day.
_SMOOTHING_DAYS = 30


def churn_prediction(
    purchases: DataFrame, classified_reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Return `churn_probability` and the actual `churned` label for each existing customer.

    A customer has churned if they buy nothing in the quarter after `cutoff`.
    """
    events = customer_events(
        filter_complete_sales(purchases, "invoice_date"),
        classified_reviews,
        "delivery_date",
    )
    review_count, positive_count = (
        _past_total(measure) for measure in ("review_count", "review_score")
    )
    features = [
        *_purchase_features(),
        log1p(review_count),
        (positive_count + 1) / (review_count + 2),
    ]
    churned = count_if(_is_in_forecast_window() & col("line_count").isNotNull()) == 0
    daily_totals = _aggregate_daily(
        events, "line_count", "amount_spent", "review_count", "review_score"
    )
    train_df, scoring_df = _build_snapshots(
        daily_totals, cutoff, features, churned.cast("int")
    )

    customer_count, churned_count = train_df.agg(
        count("*"), sum_or_zero("outcome")
    ).first()
    if 0 < churned_count < customer_count:
        model = LogisticRegression(labelCol="outcome", regParam=_REGULARIZATION).fit(
            train_df
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((churned_count + 1) / (customer_count + 2))
    return scoring_df.select(
        "customer_id",
        col("outcome").alias("churned"),
        probability.alias("churn_probability"),
    )


def spend_forecast(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return next quarter's `predicted_spend` and `actual_spend` for each existing customer.

    The regression uses log spend, so that a few wholesalers do not dominate the fit.
    """
    events = purchase_events(filter_complete_sales(purchases, "invoice_date"))
    spend = as_double(sum_or_zero(when(_is_in_forecast_window(), col("amount_spent"))))
    daily_totals = _aggregate_daily(events, "line_count", "amount_spent")
    train_df, scoring_df = _build_snapshots(
        daily_totals, cutoff, _purchase_features(), spend
    )

    train_df = train_df.withColumn("label", log1p("outcome"))
    mean_label, has_variance = train_df.agg(
        avg("label"), F.min("label") < F.max("label")
    ).first()
    if has_variance:
        scoring_df = (
            LinearRegression(regParam=_REGULARIZATION)
            .fit(train_df)
            .transform(scoring_df)
        )
    else:
        scoring_df = scoring_df.withColumn("prediction", lit(mean_label or 0.0))
    predicted_spend = expm1(greatest("prediction", lit(0.0)))
    return scoring_df.select(
        "customer_id",
        col("outcome").alias("actual_spend"),
        predicted_spend.alias("predicted_spend"),
    )


def _aggregate_daily(events: DataFrame, *measures: str) -> DataFrame:
    """Sum `measures` per customer and day. Only positive amounts count as spend."""
    amount = col("amount_spent")
    return (
        events.withColumn("amount_spent", when(amount > 0, amount))
        .groupBy("customer_id", col("occurred_at").cast("date").alias("day"))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def _build_snapshots(
    daily_totals: DataFrame, cutoff: date, features: list[Column], outcome: Column
) -> tuple[DataFrame, DataFrame]:
    """Build the training snapshot (a quarter before `cutoff`) and scoring snapshot (at `cutoff`).

    Each holds the `features` and next quarter's `outcome` of every customer with a prior purchase.
    """
    as_of = explode(array(add_months(lit(cutoff), -_HORIZON_MONTHS), lit(cutoff)))
    snapshots = materialize(
        daily_totals.withColumn("as_of", as_of)
        .groupBy("customer_id", "as_of")
        .agg(
            bool_or(_is_past_purchase()).alias("has_bought"),
            array(*map(as_double, features)).alias("values"),
            outcome.alias("outcome"),
        )
        .filter("has_bought")
    ).withColumn("features", array_to_vector("values"))
    return snapshots.filter(col("as_of") < cutoff), snapshots.filter(
        col("as_of") == cutoff
    )


def _purchase_features() -> list[Column]:
    days_ago = when(_is_past_purchase(), datediff("as_of", "day"))
    is_recent = _is_past_purchase() & (
        col("day") >= add_months("as_of", -_HORIZON_MONTHS)
    )
    recency = F.min(days_ago)
    purchase_days = greatest(count(days_ago), lit(1))
    purchase_rate = purchase_days / (F.max(days_ago) + _SMOOTHING_DAYS)
    return [
        log1p(recency),
        log(purchase_rate),
        log1p(recency * purchase_rate),
        log1p(count_if(is_recent)),
        log1p(sum_or_zero(when(is_recent, col("amount_spent")))),
        log1p(as_double(_past_total("amount_spent")) / purchase_days),
    ]


def _past_total(measure: str) -> Column:
    return sum_or_zero(when(col("day") < col("as_of"), col(measure)))


def _is_past_purchase() -> Column:
    return (col("day") < col("as_of")) & col("line_count").isNotNull()


def _is_in_forecast_window() -> Column:
    day = col("day")
    return (day >= col("as_of")) & (day < add_months("as_of", _HORIZON_MONTHS))
