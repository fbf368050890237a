"""Strict parsing of user-entered strings into their schema types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when

from loanshelf.schema import DATE, INT, Field

# Accepted input formats. A plain cast would also accept "2023-3" as a date or "\t7" as a number.
_FORMAT_PATTERNS = {
    INT: r"\A[+-]?[0-9]+\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_fields(fields: Iterable[Field]) -> dict[str, Column]:
    """Parse each integer and date field from the string column of the same name. Malformed values become null."""
    columns = {}
    for field in fields:
        if field.type in _FORMAT_PATTERNS:
            trimmed = trim(field.name)
            columns[field.name] = when(
                trimmed.rlike(_FORMAT_PATTERNS[field.type]),
                trimmed.try_cast(field.type),
            )
    return columns


def parse_error_flags(fields: Iterable[Field]) -> dict[str, Column]:
    """Return a flag per integer and date field that is true if parsing fails. Null input is not an error."""
    return {
        name: col(name).isNotNull() & parsed.isNull()
        for name, parsed in parse_fields(fields).items()
    }
