"""Row-level validation predicates built from the declared column rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length
from pyspark.sql.types import DecimalType

from loanshelf.functions.conditions import any_of
from loanshelf.schema import CODES, Field


def size_limit(field: Field) -> int | None:
    """Return the field's maximum size: characters for a string, or integer digits for a decimal."""
    if isinstance(field.type, DecimalType):
        return field.type.precision - field.type.scale
    return field.max_length


def value_size(field: Field, value: Column) -> Column:
    """Return the size of a value, in the same unit as ``size_limit``."""
    if isinstance(field.type, DecimalType):
        return length(floor(F.abs(value)).cast("string"))
    return length(value)


def rule_violations(field: Field, value: Column | None = None) -> dict[str, Column]:
    """Map each of the field's row-level rules to the condition under which a row violates it."""
    value = col(field.name) if value is None else value
    violations = {}
    if field.required:
        violations["not_null"] = value.isNull()
    if field.max_length:
        violations["length"] = length(value) > field.max_length
    if isinstance(field.type, DecimalType):
        violations["range"] = F.abs(value) >= 10 ** size_limit(field)
    if field.shape:
        violations["format"] = ~value.like(field.shape)
    if field.parent in CODES:
        violations["reference"] = ~value.isin(*CODES[field.parent])
    return violations


def violates_rules(
    fields: Iterable[Field],
    overrides: Mapping[str, Column] | None = None,
    except_for: str | None = None,
) -> Column:
    """Return whether a row has any ``rule_violations``. ``overrides`` replace the columns of the same name."""
    return any_of(
        is_violated
        for field in fields
        for rule, is_violated in rule_violations(
            field, (overrides or {}).get(field.name)
        ).items()
        if rule != except_for
    )
