"""DataFrame access to the library's tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from loanshelf.operators.frames import deduplicate_requests, union_all
from loanshelf.operators.parallel import map_concurrently
from loanshelf.schema import CODES, TABLES, Table


class SchemaError(ValueError):
    """Raised when input doesn't match the declared columns or types."""


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` on a missing column or type mismatch. Spark would otherwise read a missing column as null."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in table.fields:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (field.type, field.widens_to):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table or feed from ``data_dir``, validate its schema and select the declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(TABLES[name], df.schema)
    return df.select(TABLES[name].columns)


def read_requests(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a request feed from ``data_dir`` and deduplicate it."""
    return deduplicate_requests(read_table(spark, data_dir, feed))


def code_table(spark: SparkSession, name: str) -> DataFrame:
    entries = [struct(lit(code), lit(label)) for code, label in CODES[name].items()]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(entries)))
        .toDF(*TABLES[name].columns)
    )


class Database:
    """Tables accessed by name and loaded lazily with ``read_fn``. The three lookup tables are built in.

    ``Database(spark, spark.table)`` reads the tables from the session catalog.
    """

    def __init__(self, spark: SparkSession, read_fn: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_fn
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def from_folder(spark: SparkSession, data_dir: str) -> Database:
        return Database(spark, lambda name: read_table(spark, data_dir, name))

    def __getitem__(self, name: str) -> DataFrame:
        return code_table(self.spark, name) if name in CODES else self._table(name)

    def _table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def open_all(self, tables: Iterable[Table]) -> None:
        """Open tables concurrently, since each requires a file listing and a Parquet footer read."""
        map_concurrently(self.spark, lambda table: self[table.name], tables)

    @property
    def members(self) -> DataFrame:
        return self["members"]

    @property
    def archived_members(self) -> DataFrame:
        return self["archived_members"]

    @property
    def catalog_items(self) -> DataFrame:
        return self["catalog_items"]

    @property
    def loans(self) -> DataFrame:
        return self["loans"]

    @property
    def overdue_fines(self) -> DataFrame:
        return self["overdue_fines"]

    @property
    def repayments(self) -> DataFrame:
        return self["repayments"]

    def highest_id(self, *names: str) -> int:
        """Return the maximum primary key across the named tables, or 0 if they are empty. New IDs start above it."""
        keys_df = union_all(
            self[name].select(col(TABLES[name].key).alias("key")) for name in names
        )
        return keys_df.agg(zeroifnull(F.max("key"))).first()[0]
