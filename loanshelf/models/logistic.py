"""Logistic regression on a member's historical label rate and a few additional features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_join
from loanshelf.sources.scratch import checkpoint, materialize

# Pseudo-count that smooths each member's rate towards the overall rate.
_PRIOR_SAMPLE_SIZE = 5
_GRID_STEP = 0.1


def centered_age_in_decades(date_col: str) -> Column:
    """Return the member's age on ``date_col`` in decades, centred on age 40, or null if it is unknown or out of range."""
    decades = datediff(date_col, "dob") / 3652.5
    return when(decades.between(0, 12), F.round(decades * 2) / 2 - 4)


def predict_from_member_history(
    train_df: DataFrame,
    score_df: DataFrame,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Fit the boolean ``label`` of ``train_df`` and return ``score_df`` with its predicted probability in ``output_col``.

    Both DataFrames need a ``member_id``. In addition to ``features``, the model uses each member's historical label
    rate (target encoding). The encoding is leave-one-out during training to avoid target leakage.
    """
    features = [zeroifnull(feature.cast("double")) for feature in features]
    feature_names = [f"feature_{index}" for index in range(len(features))]
    train_df = train_df.select("member_id", col("label").cast("int"), *features)
    train_df = materialize(train_df.toDF("member_id", "label", *feature_names))
    member_stats = materialize(
        train_df.groupBy("member_id").agg(
            count("*").alias("cases"), F.sum("label").alias("hits")
        )
    )
    num_examples, num_positives = member_stats.agg(
        zeroifnull(F.sum("cases")), zeroifnull(F.sum("hits"))
    ).first()
    overall_rate = (num_positives + 1) / (num_examples + 2)

    def smoothed_log_odds(positives: Column, total: Column) -> Column:
        return log(
            (positives + _PRIOR_SAMPLE_SIZE * overall_rate)
            / (total - positives + _PRIOR_SAMPLE_SIZE * (1 - overall_rate))
        )

    leave_one_out = smoothed_log_odds(col("hits") - col("label"), col("cases") - 1)
    intercept, weights = _fit_logistic_regression(
        train_df.join(member_stats, "member_id"),
        [leave_one_out, *map(col, feature_names)],
    )

    inputs = [smoothed_log_odds(zeroifnull("hits"), zeroifnull("cases")), *features]
    logit = sum(
        (weight * value for weight, value in zip(weights, inputs)), lit(intercept)
    )
    return skew_safe_join(score_df, member_stats, "member_id").withColumn(
        output_col, 1 / (1 + exp(-logit))
    )


def _fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column]
) -> tuple[float, list[float]]:
    """Fit a logistic regression and return its intercept and weights.

    Features are binned and identical examples aggregated into weighted rows, so the history is scanned once and the
    solver iterates over a table of bounded size. One all-zero pseudo-example per class keeps the fit defined when the
    history is empty or has a single class.
    """
    binned = [
        (rint(feature / _GRID_STEP) * _GRID_STEP).alias(f"x{index}")
        for index, feature in enumerate(features)
    ]
    bin_counts = examples.groupBy("label", *binned).count()
    feature_names = bin_counts.columns[1:-1]
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"),
        *(lit(0.0).alias(name) for name in feature_names),
        lit(1).alias("count"),
    )
    # Sort so that the solver's floating-point sums don't depend on the input partitioning.
    sorted_df = checkpoint(
        union_all([bin_counts, pseudo_examples]).orderBy("label", *feature_names)
    )
    train_df = sorted_df.withColumn("features", array_to_vector(array(feature_names)))
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-5
    ).fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()
