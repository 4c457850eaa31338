"""Test operators against brute-force implementations on generated data with a skewed key."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, zeroifnull

from tallyhouse.operators import joins, merge, ordered, rules
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import keep_first, compute_key_statistics
from tallyhouse.operators.frames import flatten
from tallyhouse.operators.reconcile import reconcile
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.operators.similarity import pairs_within_one_edit
from tests.support.brute_force import edit_distance_up_to_one, find_connected_components
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            seq,
            rng.randrange(40),
        )
        for seq in rng.sample(range(10**6), 900)
    ]
    df = spark.createDataFrame(rows, "key string, seq long, value long")
    return df.withColumn("value", nullif("value", lit(0))).cache()


@pytest.mark.parametrize("partitions", [1, 13])
def test_keep_first_keeps_lowest_seq_per_key(events, partitions):
    expected = {
        row.key: row for row in sorted(events.collect(), key=lambda row: -row.seq)
    }
    assert_same_rows(
        keep_first(events.repartition(partitions), "key", ["seq"]), expected.values()
    )


def test_key_statistics_distinguish_duplicate_keys_from_duplicate_rows(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("a",), ("b",), (None,), (None,)], "key string"
    )
    assert collect_sorted_rows(compute_key_statistics(df, "key")) == [(6, 3, 2, 3, 3)]


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("blocks", [1, 7, 50])
def test_blockwise_running_aggregates_match_window_functions(events, by, blocks):
    value, order_by = col("value"), [desc("seq")]
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = [zeroifnull(F.sum(value).over(window)), F.max(value).over(window)]
    expected = events.select("*", *running_aggs)
    result = ordered.with_preceding_aggregates(
        events, by, order_by, sums={"s": value}, maxima={"m": value}, block_count=blocks
    )
    assert_same_rows(result, expected.collect())


def test_order_statistics_are_exact(events):
    values = defaultdict(list)
    for key, _, value in events.dropna(subset="value").collect():
        values[key].append(value)
    result = ordered.order_statistics(
        events, "key", "value", {"mid": ordered.percentile_rank(50)}
    )
    assert_same_rows(
        result, [(k, len(v), statistics.median_low(v)) for k, v in values.items()]
    )


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    dimension = spark.createDataFrame([("a",), (None,)], "key string")
    assert collect_sorted_rows(joins.filter_matched(df, dimension, "key")) == [
        ("a",),
        ("a",),
    ]
    assert collect_sorted_rows(joins.filter_unmatched(df, dimension, "key")) == [
        (None,),
        ("b",),
    ]
    flagged_df = joins.flag_matched(df, dimension, "key", "known")
    assert collect_sorted_rows(flagged_df) == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_upsert_overwrites_existing_keys_and_filter_new_rows_skips_them(spark):
    existing_df = spark.createDataFrame(
        [(1, "old"), (2, "old")], "id int, value string"
    )
    incoming_df = spark.createDataFrame([(2, None), (3, "new")], existing_df.schema)
    assert collect_sorted_rows(merge.upsert(existing_df, incoming_df, "id")) == [
        (1, "old"),
        (2, None),
        (3, "new"),
    ]
    assert collect_sorted_rows(
        merge.filter_new_rows(incoming_df, existing_df, "id")
    ) == [(3, "new")]


def test_null_condition_fails_rule(spark):
    df = spark.createDataFrame([(None,), (-1,), (1,), (2,)], "n int")
    checks = {"negative": col("n") >= 0, "odd": col("n") % 2 == 0}
    assert collect_sorted_rows(
        df.select("n", rules.passes_all(checks), rules.first_failure(checks))
    ) == [
        (None, False, "negative"),
        (-1, False, "negative"),
        (1, False, "odd"),
        (2, True, None),
    ]
    failures = collect_sorted_rows(rules.list_failures(df, "n", checks, "rule"))
    assert failures == [*itertools.product([None, -1], ["negative", "odd"]), (1, "odd")]


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    schema = "`a.b` int, box struct<size: struct<cm: int>, tags: array<string>>"
    flat_df = flatten(spark.createDataFrame([(1, ((2,), ["x"])), (3, None)], schema))
    assert flat_df.columns == ["a.b", "box.size.cm", "box.tags"]
    assert collect_sorted_rows(flat_df) == [(1, 2, ["x"]), (3, None, None)]


@pytest.mark.parametrize(
    ("stored", "status"),
    [
        ([("a", 1.0), ("b", 2.004)], "PASS"),
        ([("a", 1.0), ("b", 2.005)], "FAIL"),
        ([("a", 3.0)], "FAIL"),
        ([("a", 1.0), ("a", 2.0)], "FAIL"),
    ],
    ids=["same to the cent", "total differs", "count differs", "key repeats"],
)
def test_reconciliation_checks_fail_independently(spark, stored, status):
    source_df = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0)], "id string, amount double"
    )
    report = reconcile(
        source_df, spark.createDataFrame(stored, source_df.schema), "id", "amount"
    )
    assert collect_sorted_rows(report, "status") == [(status,)]


def test_sample_is_independent_of_partitioning(events):
    sample = sample_per_group(events, "key", "seq", 4)
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        sample_per_group(events.repartition(3), "key", "seq", 4)
    )
    expected = {
        key: (min(n, 4), n) for key, n in events.groupBy("key").count().collect()
    }
    sample_stats = sample.groupBy("key").agg(F.count("*"), F.sum("weight")).collect()
    assert {key: (count, weight) for key, count, weight in sample_stats} == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(rng.sample(range(1000, 1300), 300)),
        *((2500, spoke) for spoke in range(2000, 3000)),
        *((rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(220)),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    roots = find_connected_components(edges)
    assert_same_rows(
        result, [(node, root) for node, root in roots.items() if node != root]
    )


def test_finds_all_one_edit_pairs_for_short_long_and_duplicate_strings(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaก🌿", k=rng.randrange(5))) for _ in range(150)]
    for length in (63, 64, 65, 128, 3000):
        base = "".join(rng.choices("abก", k=length))
        for pos in (0, 62, 63, 64, length - 1, length):
            texts += [
                base,
                f"{base[:pos]}x{base[pos:]}",
                f"{base[:pos]}x{base[pos + 1 :]}",
            ]
    rows = [
        (key, text, rng.choice(["g", "g", "g", None])) for key, text in enumerate(texts)
    ]
    rows += [(1000 + key, "copy" if key else "cope", "g") for key in range(520)]
    expected = [
        (a[0], b[0], distance)
        for a, b in itertools.combinations(rows, 2)
        if a[2] == b[2]
        and (distance := edit_distance_up_to_one(a[1], b[1])) is not None
    ]
    df = spark.createDataFrame(
        [*rows, (-1, None, "g")], "key int, text string, lot string"
    )
    assert_same_rows(pairs_within_one_edit(df, "key", "text", by="lot"), expected)
