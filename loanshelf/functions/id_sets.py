"""Exact id sets represented as bitmaps.

Ids are assigned sequentially, so they are dense. Grouping by ``id_block`` and aggregating with
``id_bits`` shuffles one row for up to 64 distinct ids, and never more rows than grouping by the id itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright


def bit_at(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def id_block(id_col: str) -> Column:
    return shiftright(id_col, 6).alias("id_block")


def id_bits(id_col: str) -> Column:
    """Aggregate a block's ids into a bitmap with one bit set per distinct id."""
    return bit_or(bit_at(col(id_col).bitwiseAND(63)))
