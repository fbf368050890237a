"""Column expressions for text normalisation, names and code labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, rtrim, when


def normalize_text(text: Column | str) -> Column:
    """Normalise an email, title or author for comparison by lower-casing it and trimming trailing spaces."""
    return lower(rtrim(text))


def email_key() -> Column:
    return normalize_text("email").alias("email_key")


def work_key() -> dict[str, Column]:
    """Return the key columns of a work. Catalogue items are unique by title and author, regardless of ISBN."""
    return {
        "title_key": normalize_text("item_title"),
        "author_key": normalize_text("author"),
    }


def full_name() -> Column:
    """Concatenate the first and last name with a space, without trimming. Nulls are treated as empty strings."""
    return concat_ws("", "first_name", lit(" "), "last_name")


def code_label(code_col: str, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or to null if it is unknown. The code lists are static, so no join is needed."""
    return coalesce(
        *(when(col(code_col) == code, label) for code, label in labels.items())
    )
