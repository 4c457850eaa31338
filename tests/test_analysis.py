"""Test the analysis functions directly on DataFrames, with non-default thresholds."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.analysis import audits, quality, reports
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.orders import valid_paid_orders
from tests.support.compare import collect_sorted_rows
from tests.support.tables import customer, fact, order, product

NOON = datetime(2025, 1, 15, 12)


@pytest.fixture
def frame(spark, tables):
    """Return a factory that builds a DataFrame for the named table from the given rows."""
    return lambda table, rows: RetailData(spark, tables(**{table: rows})).read(table)


@pytest.fixture
def facts(frame):
    amounts = {"P1": 50.0, "P2": 20.0, "P3": 20.0, "P4": 10.0}
    rows = [
        fact(key, product_id=key, sales_amount=x, discount_pct=x)
        for key, x in amounts.items()
    ]
    return frame("stored_sales", rows)


def test_best_sellers_break_ties_by_product_id(frame, facts):
    best_sellers = reports.rank_best_sellers(facts, frame("stored_products", []), top=2)
    assert collect_sorted_rows(best_sellers, "rank_no", "product_id") == [
        (1, "P1"),
        (2, "P2"),
    ]


def test_revenue_class_ends_at_cumulative_share_threshold(facts):
    classes = reports.classify_products_by_revenue(facts, {"head": 70, "tail": 100})
    assert [row[-1] for row in collect_sorted_rows(classes)] == [
        "head",
        "head",
        "tail",
        "tail",
    ]


def test_discount_band_upper_bound_is_inclusive(frame, facts):
    bands = reports.summarise_discount_bands(
        facts, frame("stored_products", []), {"small": 10, "large": 20}
    )
    assert collect_sorted_rows(bands, "band", "order_count") == [
        ("invalid", 1),
        ("large", 2),
        ("small", 1),
    ]


def test_cohort_month_offset_spans_year_boundary(frame):
    days = [date(2023, 11, 30), date(2024, 2, 1)]
    purchases = frame("stored_sales", [fact(str(day), order_date=day) for day in days])
    retention = reports.compute_cohort_retention(purchases)
    assert collect_sorted_rows(retention, "cohort_month", "month_no") == [
        ("2023-11", 0),
        ("2023-11", 3),
    ]


def test_price_at_threshold_is_not_an_outlier(frame):
    rows = [
        order(f"at {price}", unit_price=price)
        for price in ("4.9", "5", "10", "20", "20.1")
    ]
    outliers = audits.find_price_outliers(
        valid_paid_orders(frame("raw_orders", rows)), factor=2
    )
    assert collect_sorted_rows(outliers, "order_id", "direction") == [
        ("at 20.1", "high"),
        ("at 4.9", "low"),
    ]


def test_duplicate_window_is_measured_from_previous_sale(frame):
    rows = [
        order(f"O{n}", sent_at=NOON + timedelta(seconds=n)) for n in (0, 30, 60, 91)
    ]
    sales = valid_paid_orders(frame("raw_orders", rows))
    duplicates = audits.find_duplicate_sales(sales, within=timedelta(seconds=30))
    assert collect_sorted_rows(duplicates, "order_id", "previous_order_id") == [
        ("O30", "O0"),
        ("O60", "O30"),
    ]


def test_alert_requires_data_in_baseline_window(frame):
    quantities = {0: "1", 1: "0", 3: "0"}
    rows = [
        order("O", sent_at=NOON + timedelta(day), qty=qty)
        for day, qty in quantities.items()
    ]
    alerts = quality.compute_daily_alerts(frame("raw_orders", rows), baseline_days=1)
    assert [row[-2:] for row in collect_sorted_rows(alerts)] == [
        (None, False),
        (0, True),
        (None, False),
    ]


def test_alias_is_suggested_only_within_max_edit_distance(frame):
    rows = [customer(province=spelling) for spelling in ("Rayon", "Rayo", "RAYONG")]
    suggestions = quality.alias_suggestions(frame("raw_customers", rows), max_edits=1)
    expected = [("rayo", None), ("rayon", "Rayong")]
    assert (
        collect_sorted_rows(suggestions, "spelling", "suggested_province") == expected
    )


def test_cleaning_effects_distinguish_filled_from_lost_values(spark, tables):
    emails = [None, "", "N/A", "  ", " a@b", "a@b"]
    provinces = [None, "None", "Phuket", "Unknown", "bkk", " "]
    data_dir = tables(
        raw_customers=[
            customer(email=email, province=province)
            for email, province in zip(emails, provinces)
        ],
        raw_products=[
            product(category=name, price="free") for name in (None, "", "None", "Toys")
        ],
    )
    effects = quality.summarise_cleaning_effects(RetailData(spark, data_dir).feeds())
    counts = {row.column_name: row[3:] for row in effects.collect()}
    assert [counts[name] for name in ("email", "province", "category", "price")] == [
        (1, 4, 0),
        (1, 3, 1),
        (0, 3, 0),
        (0, 0, 4),
    ]


def test_all_defaulted_values_count_as_filled(spark, datasets):
    effects = quality.summarise_cleaning_effects(
        RetailData(spark, datasets["medium"]).feeds()
    )
    filled_counts = dict(collect_sorted_rows(effects, "column_name", "filled_count"))
    assert (filled_counts["email"], filled_counts["category"]) == (205, 158)
