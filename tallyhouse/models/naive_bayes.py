"""A cross-validated multinomial naive Bayes classifier implemented with aggregations and joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.functions.totals import sum_or_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialise

FOLDS = 5
SMOOTHING = 0.1

# Sentinel token added to every row, so its counts give the class priors and every row is scored.
_PRIOR_TOKEN = ""


def predict_out_of_fold(
    df: DataFrame, key: str, tokens_col: str, label_col: str
) -> DataFrame:
    """Return each key's most likely label as ``prediction`` and its probability as ``confidence``.

    Rows are assigned to folds by key hash and scored using only labelled rows from the other
    folds, which prevents label leakage. A null label means unlabelled. A key is omitted if the
    other folds contain no labelled rows. ``df`` is scanned twice.
    """
    occurrences = df.select(
        key,
        col(label_col).alias("label"),
        pmod(xxhash64(key), lit(FOLDS)).cast("int").alias("fold"),
        explode(array_union(tokens_col, array(lit(_PRIOR_TOKEN)))).alias("token"),
    )
    counts = materialise(_count_out_of_fold(occurrences))

    evidence = (
        lookup(occurrences.drop("label"), counts, ["fold", "token"], "inner")
        .groupBy(key, "fold", "label")
        .agg(
            F.sum(_log_evidence()).alias("evidence"),
            count_if("stands_for_token").alias("known_tokens"),
        )
    )
    # Each window partition has one row per label.
    key_window = Window.partitionBy(key)
    score = col("evidence") + F.sum("known_tokens").over(key_window) * col("log_unseen")
    scored = (
        lookup(evidence, _unseen_token_log_probs(counts), ["fold", "label"], "inner")
        .withColumn("score", F.round(score, 9))
        .withColumn("relative", exp(col("score") - F.max("score").over(key_window)))
    )
    return scored.groupBy(key).agg(
        F.min(when(col("relative") == 1, col("label"))).alias("prediction"),
        F.round(1 / F.sum("relative"), 6).alias("confidence"),
    )


def _count_out_of_fold(occurrences: DataFrame) -> DataFrame:
    """For each ``fold``, count the occurrences of each token-label pair in the other folds."""
    other_folds = array_remove(lit(list(range(FOLDS))), col("fold"))
    is_first_label = (
        row_number().over(Window.partitionBy("fold", "token").orderBy("label")) == 1
    )
    return (
        occurrences.filter(col("label").isNotNull())
        .groupBy("fold", "token", "label")
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "token", "label")
        .agg(F.sum("count").alias("count"))
        .withColumn("stands_for_token", is_first_label & (col("token") != _PRIOR_TOKEN))
    )


def _log_evidence() -> Column:
    """Return a count's contribution to a label's log score, relative to an unseen token.

    Unobserved token-label pairs contribute zero and need no row, which keeps the model sparse.
    """
    count = col("count")
    return when(col("token") == _PRIOR_TOKEN, log(count)).otherwise(
        log1p(count / SMOOTHING)
    )


def _unseen_token_log_probs(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("fold", "label").agg(
        sum_or_zero(when(col("token") != _PRIOR_TOKEN, col("count"))).alias("tokens"),
        count_if("stands_for_token").alias("new_tokens"),
    )
    vocab_size = F.sum("new_tokens").over(Window.partitionBy("fold")) + 1
    log_unseen = log(SMOOTHING / (col("tokens") + SMOOTHING * vocab_size))
    return totals.select("fold", "label", log_unseen.alias("log_unseen"))
