"""Logistic regression on a few low-cardinality features, with regularised per-id effects."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, zeroifnull

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialise

_RIDGE = 1e-4
# Prior variance of a per-id effect, in log-odds. Ids with few rows are shrunk towards zero.
_EFFECT_VARIANCE = 0.25


@dataclass(frozen=True)
class LogisticModel:
    """A log-odds expression over the features, plus a table of effects for each id column."""

    log_odds: Column
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen ids get an effect of zero."""
        joined = df
        for key, effects in self.effects.items():
            joined = lookup(
                joined, effects.withColumnRenamed("effect", f"_{key}_effect"), key
            )
        log_odds = sum(
            (zeroifnull(f"_{key}_effect") for key in self.effects), self.log_odds
        )
        return joined.select(
            *df.columns, F.round(_sigmoid(log_odds), 6).alias(output_col)
        )


def fit_logistic_model(
    df: DataFrame, target: Column, features: Sequence[Column], id_cols: Sequence[str]
) -> LogisticModel:
    """Fit a model of the probability of ``target``. Scans ``df`` once, plus once per id column.

    Features should have low cardinality: identical rows are aggregated first, so the solver
    iterates over a small weighted table instead of the full dataset.
    """
    label = target.cast("double").alias("label")
    counts = df.groupBy(
        label, array(*features).cast("array<double>").alias("values")
    ).count()
    # One pseudo-observation per class keeps the fit finite on empty or single-class input.
    prior = df.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double"), lit([0.0] * len(features)), lit(1)
    )
    vector = array_to_vector(col("values"))
    train_df = materialise(counts.union(prior).hint("rebalance")).withColumn(
        "features", vector
    )
    model = LogisticRegression(weightCol="count", regParam=_RIDGE).fit(train_df)

    weights = (round(float(weight), 6) for weight in model.coefficients)
    log_odds = sum(
        (x * w for x, w in zip(features, weights)), lit(round(model.intercept, 6))
    )
    prob = _sigmoid(log_odds)
    effect = F.sum(label - prob) / (F.sum(prob * (1 - prob)) + 1 / _EFFECT_VARIANCE)
    effects = {key: df.groupBy(key).agg(effect.alias("effect")) for key in id_cols}
    return LogisticModel(log_odds, effects)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
