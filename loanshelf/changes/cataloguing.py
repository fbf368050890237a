"""Parse, validate and insert catalogue items from raw string input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loanshelf.changes.claims import flag_first_claims
from loanshelf.changes.requests import ACQUISITIONS, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.coercion import parse_fields, parse_error_flags
from loanshelf.functions.conditions import all_true_names, any_of, first_true_name
from loanshelf.functions.rules import violates_rules
from loanshelf.functions.text import work_key
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import CATALOG_ITEMS
from loanshelf.sources.database import Database
from loanshelf.sources.store import TableChange

_FIELDS = CATALOG_ITEMS.value_fields


def coerce_item_requests(requests: DataFrame) -> DataFrame:
    """Cast numeric and date fields to their schema types, and list the fields that fail to parse in ``unreadable``."""
    return requests.select(
        "seq",
        *(value.alias(name) for name, value in parse_fields(_FIELDS).items()),
        all_true_names(parse_error_flags(_FIELDS)).alias("unreadable"),
    )


def get_existing_work_keys(db: Database) -> DataFrame:
    """Return the normalized title and author of every existing item, for duplicate detection."""
    return db.catalog_items.select(
        [key.alias(name) for name, key in work_key().items()]
    )


def evaluate_item_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each request, and an ``item_id`` to the accepted ones.

    A request is ``invalid`` if a value fails to parse or violates a column rule, and a ``duplicate`` if the catalogue
    or an earlier valid request has the same title and author. The rest are ``added``, with ids in request order.
    """
    is_invalid = any_of(parse_error_flags(_FIELDS).values()) | violates_rules(
        _FIELDS, parse_fields(_FIELDS)
    )
    validated = requests.withColumns({"is_invalid": is_invalid, **work_key()})
    outcome = first_true_name(
        {"invalid": col("is_invalid"), "duplicate": ~col("is_first")}, otherwise="added"
    )
    flagged = flag_first_claims(
        validated, get_existing_work_keys(db), ~col("is_invalid")
    )
    return with_row_number(
        flagged.select(*requests.columns, outcome.alias("outcome")),
        "item_id",
        order=["seq"],
        after=db.highest_id("catalog_items"),
        where=col("outcome") == "added",
    )


def add_items(db: Database, requests: DataFrame) -> Result:
    """Append an item for each valid request whose work is not already in the catalogue."""
    evaluated = evaluate_item_requests(db, requests)
    return Result(
        {ACQUISITIONS: evaluated},
        {"catalog_items": TableChange(append=build_item_rows(evaluated).drop("seq"))},
    )


def build_item_rows(evaluated: DataFrame) -> DataFrame:
    """Convert the accepted requests to catalogue rows, keeping the ``seq`` of each request."""
    return (
        filter_by_outcome(evaluated, "added")
        .withColumns(parse_fields(_FIELDS))
        .select(*CATALOG_ITEMS.columns, "seq")
    )


def build_receipts(log: DataFrame) -> DataFrame:
    """Return log entries with numeric and date fields parsed as stored, or null for rejected requests."""
    parsed_columns = {
        name: value
        for name, value in parse_fields(_FIELDS).items()
        if name in log.columns
    }
    return log.withColumns(
        {
            name: when(col("outcome") == "added", value)
            for name, value in parsed_columns.items()
        }
    )
