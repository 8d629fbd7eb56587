"""Test that every plan with a reference SQL query returns the same result as that query."""

import re

import pytest

from patronlens.plans import get_all_plans, get_reference_sql
from tests.helpers import assert_matches_sql, get_physical_plan

PLANS_WITH_SQL = [
    pytest.param(plan, id=name)
    for name, plan in get_all_plans().items()
    if get_reference_sql(plan)
]
# Plans that switch join strategy when a table is too large to broadcast.
PLANS_WITH_LOOKUPS = [
    "basket_pairs",
    "customer_top_terms",
    "price_outliers",
    "product_buyer_sentiment",
    "product_families",
    "purchase_bulk_load",
    "return_matching",
    "review_phrases",
]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("plan", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, request, plan, tables):
    data_dir = request.getfixturevalue(tables)
    result = plan(spark, data_dir)
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin", get_physical_plan(result)
    )
    assert_matches_sql(result, get_reference_sql(plan), data_dir)


@pytest.mark.parametrize("name", PLANS_WITH_LOOKUPS)
def test_plan_matches_reference_sql_without_broadcasts(
    spark, awkward_dir, nothing_broadcast, name
):
    plan = get_all_plans()[name]
    assert_matches_sql(plan(spark, awkward_dir), get_reference_sql(plan), awkward_dir)
