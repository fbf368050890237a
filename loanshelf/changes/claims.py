"""Enforce unique keys by accepting only the earliest request for each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from loanshelf.operators.joins import prefilter_by_keys
from loanshelf.sources.scratch import materialize


def get_first_claims(
    claims: DataFrame, existing_keys: DataFrame, claimant_col: Column | str
) -> DataFrame:
    """Return each claimed key not in ``existing_keys``, with its earliest ``claimant_col`` as ``first_claimant``.

    The key consists of the columns of ``existing_keys``, packed into a struct for null-safe comparison. Both sides are
    deduplicated by key before the join, so any number of rows may share a key.
    """
    key = struct(*existing_keys.columns).alias("value")
    earliest_claims = claims.groupBy(key).agg(
        min_by(claimant_col, "seq").alias("first_claimant")
    )
    taken_keys = prefilter_by_keys(
        existing_keys.select(key), claims.select(key), "value"
    ).distinct()
    return earliest_claims.join(taken_keys, "value", "left_anti").select(
        "value.*", "first_claimant"
    )


def flag_first_claims(
    requests: DataFrame, existing_keys: DataFrame, is_valid: Column
) -> DataFrame:
    """Add ``is_first``, which is true for the earliest valid request for each key not in ``existing_keys``."""
    requests = materialize(requests)
    first_claims = get_first_claims(
        requests.filter(is_valid), existing_keys, "seq"
    ).select("first_claimant")
    joined = requests.join(first_claims, col("seq") == col("first_claimant"), "left")
    return joined.withColumn("is_first", col("first_claimant").isNotNull()).drop(
        "first_claimant"
    )
