"""Join helpers for skewed keys and for joining a small batch to a very large table.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a shuffle
and nothing downstream relies on its partitioning. A join to an aggregate on the same key doesn't qualify, so the hot
key lands in one task. ``skew_safe_join`` and its variants use null-safe equality (``<=>``). Spark partitions such a
join differently from any aggregation or plain join, so it gets its own shuffle and can be split. Null keys also match
each other, which is how emails are compared.

Two cases still prevent the split. Consecutive ``skew_safe_join`` calls on the same key share one shuffle. And skew is
measured in compressed bytes, so it goes undetected when rows contain only the hot key: pre-aggregate those rows, or use
``salted_join``, which detects skew by row count.

Only the hot keys in ``salted_join`` and the bitmap in ``prefilter_by_keys`` get a broadcast hint, and both are bounded
in size. Spark chooses any other broadcasts when it finds that a side is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from loanshelf.functions.conditions import is_true
from loanshelf.operators.frames import get_min_slice_rows, get_shuffle_partitions
from loanshelf.sources.scratch import checkpoint, materialize

_MAX_SALTED_KEYS = 100_000
# At most 2**21 64-bit words. The size is prime so that ids with a fixed stride still use all the bits.
_BITMAP_BITS = 2**27 - 39


def skew_safe_join(
    rows: DataFrame, right: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, to ``right``. Null keys match each other."""
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, right: DataFrame, *keys: str, row_id: str
) -> DataFrame:
    """Run an inner ``skew_safe_join``, detecting hot keys by row count and salting them with a hash of ``row_id``."""
    spark = rows.sparkSession
    key_hash = xxhash64(*keys).alias("_key_hash")
    num_salts = least(
        ceil(col("count") / get_min_slice_rows(spark)),
        lit(get_shuffle_partitions(spark)),
    ).alias("_ways")
    hot_keys = (
        rows.groupBy(key_hash).count().filter(col("count") > get_min_slice_rows(spark))
    )
    hot_keys = broadcast(
        checkpoint(
            hot_keys.orderBy(desc("count"))
            .limit(_MAX_SALTED_KEYS)
            .select("_key_hash", num_salts)
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_num_salts = (
            df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .fillna({"_ways": 1})
        )
        return with_num_salts.select(*df.columns, salt.alias("_salt"))

    row_salt = pmod(xxhash64(row_id), "_ways")
    all_salts = explode(sequence(lit(0), col("_ways") - 1))
    return skew_safe_join(
        add_salt(rows, row_salt),
        add_salt(right, all_salts),
        *keys,
        "_salt",
        how="inner",
    ).drop("_salt")


def skew_safe_semi_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join key exists in ``right``. Both sides may be skewed."""
    return skew_safe_join(rows, right.select(*keys).distinct(), *keys, how="left_semi")


def skew_safe_anti_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join key doesn't exist in ``right``. Both sides may be skewed."""
    return skew_safe_join(rows, right.select(*keys).distinct(), *keys, how="left_anti")


def lookup_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``batch``. ``table`` must be unique on ``key``.

    A left join from the batch would shuffle the whole table, however small the batch is. With this semi join first,
    the table is only scanned, provided the batch's keys are small enough to broadcast. That also holds if ``table`` is
    an aggregate by ``key``, since Catalyst pushes the join below the aggregation.
    """
    return table.join(batch.select(key).distinct(), key, "left_semi")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to approximately the keys in ``batch``, including null, without shuffling the table.

    Once a batch has too many keys to broadcast, joining to it shuffles the whole table. Applied before that join, this
    filter reduces the table to roughly the matching rows. The keys are broadcast as a bounded-size bitmap in which
    collisions cause false positives, so the exact join must still follow.
    """
    return _join_bitmap(table, batch, key, "left_semi")


def exclude_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Anti join ``table`` to ``batch``, shuffling full rows only for collisions in the ``prefilter_by_keys`` bitmap."""
    false_positives = prefilter_by_keys(table.select(key), batch, key).join(
        batch.select(key), key, "left_anti"
    )
    return _join_bitmap(table, batch, key, "left_anti").unionByName(
        skew_safe_semi_join(
            prefilter_by_keys(table, false_positives, key), false_positives, key
        )
    )


def _join_bitmap(table: DataFrame, batch: DataFrame, key: str, how: str) -> DataFrame:
    # Integer keys aren't hashed, so that adjacent ids share a word and the bitmap stays compact.
    is_integral = all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (table, batch)
    )
    bit_index = pmod(
        zeroifnull(key) if is_integral else xxhash64(key), lit(_BITMAP_BITS)
    ).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return table.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def materialize_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Materialize the result of ``lookup_by_keys`` so that it can be reused without rescanning the table."""
    return materialize(
        lookup_by_keys(prefilter_by_keys(table, batch, key), batch, key).hint(
            "rebalance"
        )
    )


def with_match_flag(rows: DataFrame, flag_col: str, keys: DataFrame) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys``, which must have no duplicates."""
    return skew_safe_join(
        rows, keys.withColumn(flag_col, lit(True)), *keys.columns
    ).withColumn(flag_col, is_true(flag_col))


def with_exists_flag(
    batch: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``table``, which must be unique on ``key``."""
    return with_match_flag(
        batch, flag_col, lookup_by_keys(table, batch, key).select(key)
    )
