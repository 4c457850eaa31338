"""Infer validation rules for text columns from historical values and check new values for drift.

Each rule type checks one trait of a value, such as its format or length. Trait frequencies are
computed once. A rule is the set of traits it accepts, and any other trait is a violation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    greatest,
    grouping,
    inline,
    length,
    lit,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    translate,
    when,
)

from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import fold
from tallyhouse.operators.frames import ColumnNames, to_name_list, union_all
from tallyhouse.operators.sizing import limit_task_size
from tallyhouse.storage.scratch import materialise

# Minimum fraction of historical values that must satisfy a rule for it to be proposed.
MIN_SUPPORT = 0.95
# Minimum frequency of an allowed value or format, which caps an allowlist at 200 entries.
MIN_SHARE = 0.005
# Maximum fraction of historical values trimmed from each tail of a range.
TAIL_SHARE = 0.005
# Flag drift when the violation rate rises by this factor and the rise is statistically significant.
DRIFT_FACTOR = 1.5
DRIFT_STANDARD_ERRORS = 4


def discover_rules(value_counts: DataFrame, by: ColumnNames) -> DataFrame:
    """Return one row per rule inferred from a column's history, with its results on new values.

    ``value_counts`` has one row per column (identified by ``by``) and ``value``, with the counts
    ``past`` and ``new``. The rule types are ``required``, ``allowed_values``, ``strict_format``,
    ``loose_format``, ``number_range`` and ``length_range``. In a strict format ``9`` is a digit
    and ``a`` a run of letters; in a loose one ``9`` is a run of digits and ``a`` any other word.
    Ranges use values rounded to three significant digits.
    """
    group_cols = to_name_list(by)
    rule_keys = [*group_cols, "rule_type"]
    with limit_task_size(value_counts):
        traits = materialise(_count_traits(value_counts, group_cols))
    totals = traits.groupBy(*rule_keys).agg(
        F.sum("past").alias("past_rows"), F.sum("new").alias("new_rows")
    )
    # Safe to broadcast: totals has one row per schema column and rule type.
    traits = traits.join(broadcast(totals.filter(col("past_rows") > 0)), rule_keys)

    is_frequent = col("past") >= MIN_SHARE * col("past_rows")
    allowlist = traits.filter(col("text").isNotNull() & is_frequent)
    rule_description = coalesce(
        concat(
            F.min("number").cast("string"), lit(" to "), F.max("number").cast("string")
        ),
        array_join(sort_array(collect_list("text")), " | "),
    )
    rules = (
        union_all([allowlist, _trim_tails(traits, rule_keys)])
        .groupBy(*rule_keys)
        .agg(
            rule_description.alias("rule"),
            F.max("past_rows").alias("past_rows"),
            (F.max("past_rows") - F.sum("past")).alias("past_violations"),
            F.max("new_rows").alias("new_rows"),
            (F.max("new_rows") - F.sum("new")).alias("new_violations"),
        )
    )
    supported = rules.filter(
        1 - col("past_violations") / col("past_rows") >= MIN_SUPPORT
    )
    return supported.withColumn("verdict", _drift_status())


def _count_traits(value_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum the counts per column, ``rule_type`` and trait (either ``text`` or ``number``)."""
    value, pattern = col("value"), col("shape")
    count_aggs = [F.sum(name).alias(name) for name in ("past", "new")]
    letters_masked = regexp_replace(value, r"[\p{L}\p{M}]+", "a")
    profiled = value_counts.withColumns(
        {
            "folded": fold(value),
            "shape": translate(letters_masked, "012345678", "999999999"),
            "parsed": parse_number(value, group_separator=","),
            "length": length(value).cast("double"),
        }
    )
    # Ids have many distinct values but few formats, so derive the expensive traits per format.
    format_cols = ["shape", "parsed", "length"]
    grouping_sets = [[*group_cols, "folded"], [*group_cols, *format_cols]]
    grouped = profiled.groupingSets(grouping_sets, *group_cols, "folded", *format_cols)
    loose_pattern = regexp_replace(regexp_replace(pattern, "9+", "9"), "9?a[a9]*", "a")
    format_traits = array(
        _build_trait_struct("required", text=lit("not missing")),
        _build_trait_struct("strict_format", text=pattern),
        _build_trait_struct("loose_format", text=loose_pattern),
        _build_trait_struct(
            "number_range", number=_round_to_three_sig_figs(col("parsed"))
        ),
        _build_trait_struct(
            "length_range", number=_round_to_three_sig_figs(col("length"))
        ),
    )
    # Values seen only once do not justify an allowlist entry, so they are counted together.
    recurring_value = when(col("past") > 1, col("folded"))
    traits = (
        when(
            col("folded").isNotNull(),
            array(_build_trait_struct("allowed_values", text=recurring_value)),
        )
        .when(pattern.isNotNull(), format_traits)
        .when(col("is_form"), array(_build_trait_struct("required")))
    )
    return (
        grouped.agg(*count_aggs, (grouping("folded") == 1).alias("is_form"))
        .select(*group_cols, "past", "new", inline(traits))
        .groupBy(*group_cols, "rule_type", "text", "number")
        .agg(*count_aggs)
    )


def _build_trait_struct(
    rule_type: str, text: Column | None = None, number: Column | None = None
) -> Column:
    return struct(
        lit(rule_type).alias("rule_type"),
        lit(text).cast("string").alias("text"),
        lit(number).cast("double").alias("number"),
    )


def _round_to_three_sig_figs(number: Column) -> Column:
    return when(number.isNotNull(), format_string("%.2e", number).cast("double"))


def _trim_tails(traits: DataFrame, rule_keys: list[str]) -> DataFrame:
    """Return the numeric traits between each rule's lower and upper quantile bounds.

    Rounding to three significant digits bounds the number of rows in each window partition.
    """
    number = col("number")
    rule_window = Window.partitionBy(*rule_keys)
    numeric_traits = traits.filter(number.isNotNull()).withColumns(
        {
            "up_to": F.sum("past").over(rule_window.orderBy(number)),
            "all": F.sum("past").over(rule_window),
        }
    )
    tail_count = TAIL_SHARE * col("all")
    lower = F.min(when(col("up_to") > tail_count, number)).over(rule_window)
    upper = F.min(when(col("up_to") >= col("all") - tail_count, number)).over(
        rule_window
    )
    return numeric_traits.withColumn("inside", number.between(lower, upper)).filter(
        "inside"
    )


def _drift_status() -> Column:
    baseline_rate = (col("past_violations") + 1) / (col("past_rows") + 2)
    expected = baseline_rate * col("new_rows")
    threshold = greatest(
        DRIFT_FACTOR * expected, expected + DRIFT_STANDARD_ERRORS * sqrt(expected)
    )
    return (
        when(col("new_rows") == 0, "untested")
        .when(col("new_violations") > threshold, "drifted")
        .otherwise("holds")
    )
