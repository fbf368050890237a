"""Register new members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanshelf.changes.claims import flag_first_claims
from loanshelf.changes.requests import REGISTRATIONS, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.rules import violates_rules
from loanshelf.functions.text import email_key
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import MEMBER_FIELDS, MEMBERS
from loanshelf.sources.database import Database
from loanshelf.sources.store import TableChange


def is_invalid_registration() -> Column:
    return violates_rules(MEMBER_FIELDS)


def get_max_member_id(db: Database) -> int:
    """Return the highest member id, including archived members so that ids are never reused."""
    return db.highest_id("members", "archived_members")


def add_members(
    db: Database, requests: DataFrame, nulls_distinct: bool = False
) -> Result:
    """Register new members.

    A request is ``invalid`` if it violates a column rule, and ``email_taken`` if a current member or an earlier valid
    request has the same email. Unless ``nulls_distinct`` is set, null emails compare equal, so only one member can
    have a null email. The rest are ``added``, with ids in request order.
    """
    requests = requests.drop("member_id")
    validated = requests.select(
        "*", is_invalid_registration().alias("is_invalid"), email_key()
    )
    is_email_taken = ~(col("is_first") | (col("email").isNull() & nulls_distinct))
    outcome = first_true_name(
        {"invalid": col("is_invalid"), "email_taken": is_email_taken}, otherwise="added"
    )
    flagged = flag_first_claims(
        validated, db.members.select(email_key()), ~col("is_invalid")
    )
    evaluated = with_row_number(
        flagged.select(*requests.columns, outcome.alias("outcome")),
        "member_id",
        order=["seq"],
        after=get_max_member_id(db),
        where=col("outcome") == "added",
    )
    return Result(
        {REGISTRATIONS: evaluated},
        {"members": TableChange(append=build_member_rows(evaluated))},
    )


def build_member_rows(evaluated: DataFrame) -> DataFrame:
    return filter_by_outcome(evaluated, "added").select(MEMBERS.columns)
