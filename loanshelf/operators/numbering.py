"""Distributed assignment of consecutive row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from loanshelf.functions.conditions import is_true
from loanshelf.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
_ROW_BITS = 33


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers in ``output_col``, starting at ``after + 1``. ``order`` must have no ties.

    If ``where`` is given, only matching rows are numbered and the rest get null.

    An unpartitioned window would run in a single task. Instead, the rows are range-partitioned, sorted and materialized
    with their position, which keeps it stable across retries. Each row number is the row's index in its partition plus
    that partition's offset, so only the partition sizes are collected. The result is cheap to read repeatedly.
    """
    indexed = materialize(
        rows.withColumn("_counted", lit(True) if where is None else is_true(where))
        .repartitionByRange(*order)
        .sortWithinPartitions(desc("_counted"), *order)
        .withColumn("_position", monotonically_increasing_id())
    )
    partition_id = shiftright("_position", _ROW_BITS).cast("int")
    index_in_partition = col("_position").bitwiseAND(2**_ROW_BITS - 1)

    partition_sizes = dict(
        indexed.filter("_counted").groupBy(partition_id).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    partition_offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return indexed.withColumn(
        output_col, when(col("_counted"), partition_offset + index_in_partition)
    ).drop("_counted", "_position")
