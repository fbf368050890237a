"""Helpers for building small test corpora. All texts, including the toxic and malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [
    "ba",
    "ko",
    "mi",
    "tur",
    "é",
    "san",
    "lo",
    "ß",
    "en",
    "Qua",
    "ri",
    "ñe",
    "the",
    "do",
    "vi",
]
CLASHING_COLUMNS = """
    key lot next row rank content digest salt chunk shard document fingerprint first score ids length piece start offset
    sequence_id position n_words n_removed kept count labels example is_positive priority a.b
""".split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> Rows:
    """Return rows covering null and duplicate IDs, ties, a duplicate row and edge-case texts.

    The texts include null, empty, whitespace-only and very long values, as well as special characters.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, generate_text(1, 50)),
        (None, None),
        (4, generate_text(2, 60)),
        (4, generate_text(2, 60)),
        (5, generate_text(3, 45)),
        (5, generate_text(4, 45)),
        (-6, "one"),
        (2**62, "ÀΣ 字 字   📗▁x\x00y It's <|endoftext|>,  two\n\nlines. \x85İ"),
        (7, generate_text(5, 30_000)),
        (8, "x" * 40_000),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    ``clashing`` adds columns whose names collide with the operators' internal column names.
    """
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS if clashing}
    return docs_df.repartition(3).withColumns(extra_columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(
        tuple(row.values())
        for row in df.select(list(columns) or "*").toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_sample_rows(data_dir: Path | str) -> Rows:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def run_reference_sql(query: str, data_dir: Path | str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return sort_rows(connection.sql(query).fetchall())


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()
