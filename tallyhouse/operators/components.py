"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length and the edge list never grows. The neighbours of a
high-degree node are only aggregated and joined, never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialise, temporary_tables


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with temporary_tables(input_edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.distinct())
        while True:
            grouped_edges = _small_star(_large_star(edges)).groupBy("high", "low")
            edges = checkpoint(grouped_edges.agg(bool_or("moved").alias("moved")))
            if edges.filter("moved").isEmpty():
                return materialise(edges.drop("moved").toDF("node", "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's smallest neighbour, if smaller."""
    parents = _find_smallest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, parents, "low").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_unchanged = col("low") == col("smallest")
    return lookup(edges, _find_smallest_neighbours(edges), "high").select(
        when(is_unchanged, col("high")).otherwise(col("low")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | ~is_unchanged).alias("moved"),
    )


def _find_smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
