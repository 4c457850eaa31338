"""Sigma clipping: compute limits by iteratively removing outliers until none remain."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    stddev_pop,
)

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialise, temporary_tables

# Keep values that lie exactly on a limit, regardless of floating-point error.
_TOLERANCE = 1e-12


def compute_sigma_clip_limits(
    df: DataFrame, by: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Compute each group's mean +/- ``num_stddevs`` standard deviations once clipping converges.

    Returns ``value_count``, ``kept_count``, ``passes`` (iterations that removed values), ``lower``
    and ``upper``. Inliers always form an interval, so each iteration is a single aggregation over
    the values in each unconverged group's interval, and the values are never rewritten.
    """
    value = col(value_col)
    min_value = col("smallest")
    max_value = col("largest")
    lower_bound = greatest(min_value, col("lower") - _TOLERANCE)
    upper_bound = least(max_value, col("upper") + _TOLERANCE)
    has_outliers = (min_value < max_value) & (
        (lower_bound > min_value) | (upper_bound < max_value)
    )
    margin = num_stddevs * stddev_pop(value)

    history = []
    with temporary_tables(df.sparkSession) as checkpoint:
        inliers = values = checkpoint(df.select(by, value_col))
        for iteration in itertools.count():
            stats = inliers.groupBy(by).agg(
                lit(iteration).alias("passes"),
                count("*").alias("kept_count"),
                (avg(value) - margin).alias("lower"),
                (avg(value) + margin).alias("upper"),
                F.min(value).alias("smallest"),
                F.max(value).alias("largest"),
            )
            history.append(materialise(stats))
            unconverged = history[-1].filter(has_outliers)
            if unconverged.isEmpty():
                break
            joined = lookup(values, unconverged, by, "inner", null_safe=True)
            inliers = joined.filter(value.between(lower_bound, upper_bound)).select(
                by, value_col
            )

    stat_cols = ("kept_count", "passes", "lower", "upper")
    final_stats = (max_by(name, "passes").alias(name) for name in stat_cols)
    return (
        union_all(history)
        .groupBy(by)
        .agg(F.max("kept_count").alias("value_count"), *final_stats)
    )
