"""Test that estimates and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallyhouse.functions.text import MISSING_TOKENS
from tallyhouse.operators.sketches import build_bloom_table
from tallyhouse.plans import estimates
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.schema import ORDER_KEYS
from tests.support.compare import read_rows, collect_sorted_rows, select

MISSING = {None, *MISSING_TOKENS}


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


def test_distinct_key_counts_are_within_five_percent(spark, data_dir):
    values_by_group = {(None, key): set() for key in ORDER_KEYS}
    for row in read_rows(data_dir, "raw_orders"):
        for key in ORDER_KEYS:
            values_by_group[None, key].add(row[key])
            values_by_group.setdefault((row["batch_date"], key), set()).add(row[key])
    exact_counts = {
        group: len(values - MISSING) for group, values in values_by_group.items()
    }
    rows = collect_sorted_rows(estimates.approx_distinct_keys(spark, data_dir))
    approx_counts = {(batch_date, key): n for batch_date, key, n in rows}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    orders = read_rows(data_dir, "raw_orders")
    key_value_pairs = ((key, row[key]) for row in orders for key in ORDER_KEYS)
    exact_counts = Counter(pair for pair in key_value_pairs if pair[1] not in MISSING)
    rows = collect_sorted_rows(estimates.approx_hot_keys(spark, data_dir))
    approx_counts = {(key, value): n for key, value, n in rows}
    assert {
        pair for pair, n in exact_counts.items() if n >= len(orders) / 1000
    } <= approx_counts.keys()
    for pair, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[pair])
            <= len(orders) / 2000
            <= exact_counts[pair]
        )


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for category, amount in select(
        data_dir, "labelled_facts", "category", "sales_amount"
    ):
        if amount is not None:
            amounts[category].append(amount)
    result = collect_sorted_rows(estimates.approx_sales_quantiles(spark, data_dir))
    expected = [
        (category, pct) for category in sorted(amounts) for pct in (25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in result] == expected
    for category, percentile, count, amount in result:
        values = sorted(amounts[category])
        ranks = range(bisect_left(values, amount) + 1, bisect_right(values, amount) + 1)
        assert count == len(values)
        assert any(
            abs(rank - count * percentile / 100) <= 0.002 * count + 1 for rank in ranks
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_ids = {row["order_id"] for row in read_rows(data_dir, "stored_sales")}
    incoming_ids = {
        row["order_id"] for row in read_rows(data_dir, "raw_orders")
    } - MISSING
    result = collect_sorted_rows(estimates.approx_stored_order_check(spark, data_dir))
    flagged_ids = {order_id for order_id, maybe_stored in result if maybe_stored}
    assert [order_id for order_id, _ in result] == sorted(incoming_ids)
    assert incoming_ids & stored_ids <= flagged_ids
    assert len(flagged_ids - stored_ids) <= 0.02 * len(incoming_ids - stored_ids) + 5


def test_bloom_filter_is_smaller_than_ids_on_disk(spark, datasets, tmp_path):
    def measure_parquet_bytes(df, output_dir: Path) -> int:
        df.write.parquet(str(output_dir))
        return sum(part.stat().st_size for part in output_dir.glob("*.parquet"))

    ids = RetailData(spark, datasets["large"]).read("stored_sales").select("order_id")
    bloom_table = build_bloom_table(ids, "order_id")
    assert measure_parquet_bytes(
        bloom_table, tmp_path / "summary"
    ) < measure_parquet_bytes(ids, tmp_path / "ids")
