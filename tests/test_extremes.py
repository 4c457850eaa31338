"""Test that jobs handle values at the limits of their data types."""

import math

import pytest

from tallyhouse.plans import all_plans
from tallyhouse.retail.validation import validate
from tests.support.compare import collect_sorted_rows
from tests.support.tables import customer, fact, order, product

PLANS = all_plans()


@pytest.mark.parametrize(
    "name",
    [
        "customer_value_summary",
        "product_revenue_classes",
    ],
)
def test_jobs_handle_extreme_values(spark, datasets, name):
    assert PLANS[name](spark, datasets["extreme"]).collect()


@pytest.mark.parametrize(
    "amounts", [[math.inf], [math.inf, -math.inf], [1.5e308, 1.5e308]]
)
def test_non_finite_total_fails_validation(spark, amounts):
    sales = spark.createDataFrame(
        list(enumerate(amounts)), "order_id int, sales_amount double"
    )
    assert validate(sales, sales).first().status == "FAIL"


def test_revenue_ranks_and_shares_handle_very_large_amounts(spark, tables):
    amounts_by_product = {
        "big": [3 * 2.0**200, 2.0**900, -(2.0**900)],
        "less": [2.0**200],
        "tiny": [1.0],
    }
    facts = [
        fact(f"{product_id}{i}", product_id=product_id, sales_amount=amount)
        for product_id, amounts in amounts_by_product.items()
        for i, amount in enumerate(amounts)
    ]
    assert collect_sorted_rows(
        PLANS["product_revenue_classes"](spark, tables(stored_sales=facts))
    ) == [
        ("big", 3 * 2.0**200, 1, 0.75, "A"),
        ("less", 2.0**200, 2, 1, "A"),
        ("tiny", 1, 3, 1, "C"),
    ]


def test_very_long_names_are_matched(spark, datasets):
    pairs = PLANS["match_similar_customers"](spark, datasets["extreme"])
    assert collect_sorted_rows(pairs) == [("C1", "\U0010ffff", 1)]
