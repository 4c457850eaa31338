"""Row-level data quality rules.

A rule set maps names to conditions, in order of precedence. A row passes a rule only if the
condition is true. Null counts as a failure, so every row matches either a filter or its
negation.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, when

from tallyhouse.operators.frames import ColumnNames, aggregate_per_label, to_name_list

Rules = Mapping[str, Column]


def fails(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def passes_all(rules: Rules) -> Column:
    """Return whether a row passes every rule. The result is never null."""
    return reduce(operator.and_, rules.values()).eqNullSafe(True)


def first_failure(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all rules."""
    return coalesce(
        *(when(fails(condition), name) for name, condition in rules.items())
    )


def list_failures(
    df: DataFrame, key: ColumnNames, rules: Rules, output_col: str
) -> DataFrame:
    """Return one row per ``key`` and failed rule, with the rule name in ``output_col``."""
    failed_rules = array(
        *(when(fails(condition), name) for name, condition in rules.items())
    )
    return df.select(
        *to_name_list(key), explode(failed_rules).alias(output_col)
    ).dropna(subset=[output_col])


def count_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, count the rows checked, those failing it, and those failing only that rule."""
    flags_df = df.select(
        *(
            fails(condition).alias(f"_failed_{i}")
            for i, condition in enumerate(rules.values())
        )
    )
    failure_flags = dict(zip(rules, map(col, flags_df.columns)))
    has_single_failure = sum(flag.cast("int") for flag in failure_flags.values()) == 1
    measures = {
        name: {
            "checked_rows": count("*"),
            "failed_rows": count_if(failed),
            "sole_failures": count_if(failed & has_single_failure),
        }
        for name, failed in failure_flags.items()
    }
    return aggregate_per_label(flags_df, "rule_name", measures)
