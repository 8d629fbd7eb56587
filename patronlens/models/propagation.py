"""Estimate sentiment for buyers without reviews, from reviewers who buy the same products."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit

from patronlens.analytics.activity import reviews_per_customer
from patronlens.analytics.sales import distinct_customer_products
from patronlens.functions.numbers import safe_divide, sum_or_zero
from patronlens.operators.joins import Lookup
from patronlens.workspace import materialize, materialize_step


def inferred_customer_sentiment(
    purchases: DataFrame,
    classified: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each buyer's `positive_share`: `observed` if they have reviews, otherwise estimated.

    A product's value is the mean share of its buyers. An estimate is a weighted average of the mean
    value of the buyer's products (weight `damping`) and the mean of all observed shares. This
    linear system has a unique solution, which is computed to within `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1.")
    edges = materialize(distinct_customer_products(purchases))
    shares = reviews_per_customer(classified).select(
        "customer_id", safe_divide("review_score", "review_count").alias("share")
    )
    buyers = Lookup.of(
        edges.select("customer_id").distinct().join(shares, "customer_id", "left")
    )
    is_observed = col("share").isNotNull()
    prior = buyers.rows.agg(coalesce(avg("share"), lit(0.5))).first()[0]

    # From here on, shares are centered on the prior, which removes its term from the equations.
    edges = buyers.join_onto(edges, ["customer_id"])
    products = Lookup.of(
        edges.groupBy("stock_code").agg(
            (damping / F.count("*")).alias("reach"),
            sum_or_zero(col("share") - prior).alias("observed_total"),
        )
    )
    unobserved_edges = materialize(
        products.join_onto(edges.filter(~is_observed).drop("share"), ["stock_code"])
    )
    join_buyer_values = buyers.joiner(unobserved_edges, ["customer_id"])
    join_product_values = products.joiner(unobserved_edges, ["stock_code"])

    def propagate(values: DataFrame) -> DataFrame:
        totals = (
            join_buyer_values(values)
            .groupBy("stock_code")
            .agg(F.sum("value").alias("total"))
        )
        received = avg(col("reach") * col("total")).alias("received")
        return join_product_values(totals).groupBy("customer_id").agg(received)

    equations = unobserved_edges.groupBy("customer_id").agg(
        F.count("*").alias("weight"),
        avg(col("reach") * col("observed_total")).alias("constant"),
    )
    estimates = _solve_conjugate_gradient(
        equations, propagate, max_residual=tolerance * (1 - damping)
    )
    observed = buyers.rows.filter(is_observed).select(
        "customer_id", lit(True).alias("observed"), col("share").alias("positive_share")
    )
    return observed.union(
        estimates.select("customer_id", lit(False), col("solution") + prior)
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    max_residual: float,
) -> DataFrame:
    """Compute the `solution` of x = `constant` + propagate(x) with the conjugate gradient method.

    The method applies because the operator is symmetric when each customer is weighted by their
    product count (`weight`). It needs far fewer scans of the purchases than fixed-point iteration.
    """
    solution, residual, direction = map(col, ("solution", "residual", "direction"))
    matvec = direction - col("received")

    def dot(left: Column, right: Column) -> Column:
        return F.sum(col("weight") * left * right)

    convergence_aggs = [
        dot(residual, residual),
        bool_or(F.abs(residual) > max_residual),
    ]
    state = materialize(equations).withColumns(
        {
            "solution": lit(0.0),
            "residual": col("constant"),
            "direction": col("constant"),
        }
    )
    sq_norm, exceeds_tolerance = state.agg(*convergence_aggs).first()
    iterations = count()
    while exceeds_tolerance:
        received = propagate(state.select("customer_id", direction.alias("value")))
        state = state.drop("received").join(received, "customer_id")
        state = materialize_step(state, next(iterations))
        step = sq_norm / state.agg(dot(direction, matvec)).first()[0]
        state = state.withColumns(
            {
                "solution": solution + step * direction,
                "residual": residual - step * matvec,
            }
        )
        prev_sq_norm = sq_norm
        sq_norm, exceeds_tolerance = state.agg(*convergence_aggs).first()
        state = state.withColumn(
            "direction", residual + sq_norm / prev_sq_norm * direction
        )
    return state
