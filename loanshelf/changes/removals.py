"""Remove members and move their records to the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from loanshelf.changes.claims import flag_first_claims
from loanshelf.changes.requests import REMOVALS, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.text import email_key
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_join, prefilter_by_keys, lookup_by_keys
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange

REMOVAL_COLUMNS = ["seq", "requested_at", "request_kind", "member_id"]


def filter_to_requested_members(db: Database, requests: DataFrame) -> Database:
    """Return a view of the tables that have a ``member_id``, each prefiltered to the members in ``requests``."""
    return Database(
        db.spark, lambda name: prefilter_by_keys(db[name], requests, "member_id")
    )


def find_removal_blockers(db: Database, requests: DataFrame) -> DataFrame:
    """Return the requested member ids whose removal is blocked by existing rows, with the reason in ``obstacle``.

    The reason is ``referenced`` if any loan, fine or payment references the id, or else ``archive_conflict`` if the id
    is already archived.
    """
    tables = [
        (db.loans, True),
        (db.overdue_fines, True),
        (db.repayments, True),
        (db.archived_members, False),
    ]
    references = union_all(
        df.select("member_id", lit(is_child_table).alias("is_record"))
        for df, is_child_table in tables
    )
    block_reason = when(bool_or("is_record"), "referenced").otherwise(
        "archive_conflict"
    )
    return lookup_by_keys(
        references.groupBy("member_id").agg(block_reason.alias("obstacle")),
        requests,
        "member_id",
    )


def evaluate_removals(
    db: Database, requests: DataFrame, nulls_distinct: bool = False
) -> DataFrame:
    """Add the ``outcome`` each request would have if the requests were processed sequentially.

    Only a member's first request can succeed, and it does unless the removal is blocked or the email is already in the
    archive. If several members share an email, the earliest eligible request archives it and so blocks the others.
    Null emails compare equal unless ``nulls_distinct`` is set.
    """
    requests = requests.select(REMOVAL_COLUMNS)
    first_requests = requests.groupBy("member_id").agg(F.min("seq").alias("seq"))
    candidates = (
        db.members.select("member_id", email_key())
        .join(first_requests, "member_id")
        .join(
            find_removal_blockers(filter_to_requested_members(db, requests), requests),
            "member_id",
            "left",
        )
    )
    eligibility = flag_first_claims(
        candidates, db.archived_members.select(email_key()), col("obstacle").isNull()
    )
    is_removable = col("is_first") | (
        col("obstacle").isNull() & col("email_key").isNull() & nulls_distinct
    )
    eligibility = eligibility.select(
        "member_id", "obstacle", when(is_removable, col("seq")).alias("leaving_seq")
    )

    outcome = first_true_name(
        {
            "unknown_member": col("is_member").isNull()
            | (col("seq") > col("leaving_seq")),
            "archived": col("seq") == col("leaving_seq"),
            "referenced": col("obstacle") == "referenced",
        },
        otherwise="archive_conflict",
    )
    joined = skew_safe_join(
        requests, eligibility.withColumn("is_member", lit(True)), "member_id"
    )
    return materialize(joined.select(*REMOVAL_COLUMNS, outcome.alias("outcome")))


def build_archive_rows(
    members: DataFrame, accepted_removals: DataFrame, run_date: date
) -> DataFrame:
    """Return the rows of the removed members, with ``date_left`` set to ``run_date``."""
    return lookup_by_keys(members, accepted_removals, "member_id").withColumn(
        "date_left", lit(run_date)
    )


def with_date_left(evaluated: DataFrame, run_date: date) -> DataFrame:
    return evaluated.withColumn(
        "date_left", when(col("outcome") == "archived", lit(run_date))
    )


def remove_members(
    db: Database,
    requests: DataFrame,
    run_date: date | None = None,
    nulls_distinct: bool = False,
) -> Result:
    """Delete members and archive them with ``date_left`` set to ``run_date``, which defaults to today."""
    run_date = run_date or date.today()
    evaluated = with_date_left(
        evaluate_removals(db, requests, nulls_distinct), run_date
    )
    accepted_removals = filter_by_outcome(evaluated, "archived")
    changes = {
        "members": TableChange(delete=accepted_removals),
        "archived_members": TableChange(
            append=build_archive_rows(db.members, accepted_removals, run_date)
        ),
    }
    return Result({REMOVALS: evaluated}, changes)
