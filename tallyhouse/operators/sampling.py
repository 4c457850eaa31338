"""Deterministic stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from tallyhouse.operators.dedupe import top_n_per_group
from tallyhouse.operators.frames import ColumnNames, to_name_list
from tallyhouse.operators.joins import lookup


def sample_per_group(
    df: DataFrame, by: ColumnNames, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per group, keeping all rows of smaller groups.

    Rows are ranked by a seeded hash of ``key``, which must be unique and non-null, so the sample
    is independent of partitioning and row order. Each row gets its ``group_size`` and a sampling
    ``weight``, the number of rows it represents. ``df`` is read twice.
    """
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), key))
    sample_df = top_n_per_group(
        hashed_df, by, ["_lot", key], sample_size, "_draw"
    ).drop("_lot", "_draw")
    sizes_df = df.groupBy(*to_name_list(by)).agg(count("*").alias("group_size"))
    weight = col("group_size") / least("group_size", lit(sample_size))
    return lookup(sample_df, sizes_df, by, "inner", null_safe=True).withColumn(
        "weight", weight
    )
