"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from loanshelf.llm.documents import clean_text
from loanshelf.llm.ragged import flatten_bytes
from loanshelf.sources.scratch import temporary_folder

# Intermediate arrays take tens of bytes per byte of text, so this limit keeps a Python worker near 200 MB.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there.

    Also set an Arrow batch size limit suited to long texts, unless the session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _add_package_zip(spark.sparkContext)


@cache
def _add_package_zip(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = (
        temporary_folder(SparkSession.active())
        / f"{package_dir.name}-{uuid4().hex}.zip"
    )
    zip_path.create_bytes(buffer.getvalue())
    context.addPyFile(str(zip_path))


def split_ranges_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``SLICE_BYTES`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in split_ranges_by_size(
            flatten_bytes(batch["text"])[1], SLICE_BYTES
        ):
            yield batch[row_slice]


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded Arrow batches of ``df``, which must have a non-null ``text`` column."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, split_text_batches(batches)), schema)


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives size-bounded slices that never contain nulls."""
    ship_package(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = list(split_ranges_by_size(flatten_bytes(texts)[1], SLICE_BYTES)) or [
            slice(0, 0)
        ]
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return arrow_udf(apply_in_slices, return_type)(clean_text(text))
