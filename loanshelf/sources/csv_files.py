"""Read CSV files with a header row into a declared schema, matching columns by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from loanshelf.operators.frames import union_all, apply_column_defaults
from loanshelf.schema import TEXT, Field, Table
from loanshelf.sources.database import SchemaError

UNREADABLE_LINE = "unreadable_line"


def read_csv_table(
    spark: SparkSession, table: Table, paths: Iterable[str]
) -> DataFrame:
    """Read and union ``paths``, each a CSV file or a directory of files with the same header.

    Columns may appear in any order, and missing optional columns take their default. Empty fields are read as null.
    Corrupt records, with a value that can't be parsed as its type, are kept with the raw text in ``unreadable_line``.
    """
    target_table = Table(
        table.name, (*table.fields, Field(UNREADABLE_LINE, TEXT, required=False))
    )
    return union_all(
        apply_column_defaults(_read_csv_path(spark, table, path), target_table)
        for path in paths
    )


def _read_csv_path(spark: SparkSession, table: Table, path: str) -> DataFrame:
    header = spark.read.csv(path, header=True).columns
    unknown = [name for name in header if name not in table.columns]
    missing = [
        field.name
        for field in table.fields
        if field.required and field.name not in header
    ]
    if unknown or missing:
        raise SchemaError(
            f"{path} doesn't fit {table.name}: unknown columns {unknown}, missing columns {missing}"
        )
    read_schema = StructType(
        [*(table.struct[name] for name in header), StructField(UNREADABLE_LINE, TEXT)]
    )
    return spark.read.csv(
        path,
        schema=read_schema,
        header=True,
        enforceSchema=False,
        dateFormat="yyyy-MM-dd",
        columnNameOfCorruptRecord=UNREADABLE_LINE,
    )
