"""Aggregations for monetary amounts.

A sum of doubles depends on row order, so two runs can differ by a cent after rounding. Totals
that are compared or ranked are summed as decimals instead.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    floor,
    lit,
    log2,
    nanvl,
    signum,
    sort_array,
    struct,
    when,
    zeroifnull,
)

_EXACT_TYPE = "decimal(28,6)"
_EXACT_LIMIT = 1e18
# Larger amounts are summed in magnitude bands this many bits wide, each scaled by its own unit.
_BAND_BITS = 32
_MANTISSA_BITS = 53
_UNITS_TYPE = "decimal(38,0)"

# A partial aggregate expression and the aggregate function that merges its results.
Measure = tuple[Column, Callable[[str], Column]]


def sum_or_zero(amount: Column | str) -> Column:
    """Return the plain sum of the non-null amounts, or 0 if there are none."""
    return zeroifnull(F.sum(amount))


def nan_as_null(number: Column) -> Column:
    return nanvl(number, lit(None))


def row_count(condition: Column | None = None) -> Measure:
    return count("*") if condition is None else count_if(condition), sum_or_zero


def compute_exact_sums(
    rows: DataFrame,
    /,
    by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    **measures: Measure,
) -> DataFrame:
    """Compute order-independent sums of ``amounts``, plus any ``measures``, grouped by ``by``.

    Each sum is a mergeable struct that can be converted with :func:`sum_to_double`. Its ``exact``
    field sums the amounts, each rounded half up to six decimal places. Amounts too large for that
    are grouped by magnitude and stored in ``excess``, one decimal per band, so outliers are
    included in the total without failing the job. NaN and null values are ignored.
    """
    band_keys, partial_aggs, final_aggs = [], [], []
    for name, amount in amounts.items():
        unit = _unit(amount)
        units = col(f"_{name}_units")
        scaled_amount = when(unit == math.inf, signum(amount)).otherwise(amount / unit)
        band_keys.append(unit.alias(f"_{name}_unit"))
        partial_aggs += [
            F.sum(when(F.abs(amount) < _EXACT_LIMIT, amount).cast(_EXACT_TYPE)).alias(
                name
            ),
            F.sum(scaled_amount.cast(_UNITS_TYPE)).alias(f"_{name}_units"),
        ]
        band = struct(col(f"_{name}_unit").alias("unit"), units.alias("units"))
        excess = collect_list(when(units.isNotNull(), band))
        final_aggs.append(_build_sum_struct(F.sum(name), excess).alias(name))
    for name, (partial_agg, merge) in measures.items():
        partial_aggs.append(partial_agg.alias(name))
        final_aggs.append(merge(name).alias(name))
    partial_df = rows.groupBy(*by, *band_keys).agg(*partial_aggs)
    return partial_df.groupBy(*partial_df.columns[: len(by)]).agg(*final_aggs)


def compute_exact_totals(
    rows: DataFrame,
    /,
    by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    places: int = 6,
    **measures: Measure,
) -> DataFrame:
    """Run :func:`compute_exact_sums` and return the keys, measures and then the sums as doubles."""
    sums = compute_exact_sums(rows, by, amounts, **measures)
    total_cols = (sum_to_double(col(name), places).alias(name) for name in amounts)
    return sums.select(*sums.columns[: len(by)], *measures, *total_cols)


def merge_sums(partial_sum: Column, window: WindowSpec | None = None) -> Column:
    """Merge a small number of :func:`compute_exact_sums` structs, per group or over a window."""
    aggs = [F.sum(partial_sum["exact"]), collect_list(partial_sum["excess"])]
    exact, excess = (agg.over(window) if window else agg for agg in aggs)
    return _build_sum_struct(exact, flatten(excess))


def add_sums(left: Column, right: Column) -> Column:
    """Add two :func:`compute_exact_sums` structs."""
    return _build_sum_struct(
        left["exact"] + right["exact"], concat(left["excess"], right["excess"])
    )


def sum_to_double(total: Column, places: int = 6) -> Column:
    """Convert an exact-sum struct to a double, rounded half up to ``places`` decimal places."""
    return F.round(total["exact"], places).cast("double") + excess_to_double(total)


def excess_to_double(total: Column) -> Column:
    """Sum the ``excess`` bands of an exact-sum struct as a double, largest band first."""
    bands = total["excess"]

    def sum_band(unit: Column) -> Column:
        band_units = F.filter(bands, lambda band: band["unit"] == unit)["units"]
        return (
            aggregate(band_units, lit(0).cast(_UNITS_TYPE), lambda acc, x: acc + x)
            * unit
        )

    units = sort_array(array_distinct(bands["unit"]), asc=False)
    return aggregate(units, lit(0.0), lambda acc, unit: acc + sum_band(unit))


def _unit(amount: Column) -> Column:
    """Return the power-of-two scale factor of an oversized amount, or null for other amounts."""
    magnitude = F.abs(amount)
    exponent = floor(log2(magnitude) / _BAND_BITS) * _BAND_BITS - _MANTISSA_BITS
    is_oversized = (magnitude >= _EXACT_LIMIT) & (magnitude < math.inf)
    return when(is_oversized, F.pow(2, exponent)).when(magnitude == math.inf, magnitude)


def _build_sum_struct(exact: Column, excess: Column) -> Column:
    return struct(zeroifnull(exact).alias("exact"), excess.alias("excess"))
