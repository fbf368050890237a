"""Streaming jobs for member removals and patches."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanshelf.changes import patches, removals
from loanshelf.changes.requests import (
    PATCHES,
    REJECTED_REQUESTS,
    REMOVALS,
    filter_by_outcome,
)
from loanshelf.functions.text import email_key
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import (
    skew_safe_semi_join,
    skew_safe_anti_join,
    lookup_by_keys,
    with_match_flag,
)
from loanshelf.schema import MEMBER_REQUESTS
from loanshelf.sources.store import TableChange, Snapshot
from loanshelf.streaming.service import CycleContext, StreamJob

GRANTED_REMOVALS = "granted_removals"
VALID_PATCHES = "sound_patches"


def _process_removals(run_date: date | None, cycle: CycleContext) -> Snapshot:
    """Stage the table changes for one cycle of member removal requests.

    Among members who share an email, the one with the earliest request is archived. If that request arrives late, the
    previously archived member is restored.
    """
    new_requests = cycle.requests(REMOVALS).select(removals.REMOVAL_COLUMNS)
    members = cycle.opening.members
    run_date = run_date or date.today()
    emails = members.select("member_id", email_key())
    granted = cycle.current.table_or_empty(
        GRANTED_REMOVALS, like=emails.join(new_requests, "member_id")
    )
    previous_removals = skew_safe_semi_join(
        granted, lookup_by_keys(emails, new_requests, "member_id"), "email_key"
    ).drop("email_key")

    decisions = removals.evaluate_removals(
        cycle.opening, union_all([new_requests, previous_removals])
    )
    archived = filter_by_outcome(decisions, "archived").drop("outcome")
    to_archive = skew_safe_anti_join(archived, previous_removals, "member_id")
    to_restore = skew_safe_anti_join(previous_removals, archived, "member_id")
    return cycle.current.stage(
        {
            "members": TableChange(
                upsert=lookup_by_keys(members, to_restore, "member_id"),
                delete=to_archive,
            ),
            "archived_members": TableChange(
                upsert=removals.build_archive_rows(members, to_archive, run_date),
                delete=to_restore,
            ),
            GRANTED_REMOVALS: TableChange(
                upsert=emails.join(archived, "member_id"), delete=to_restore
            ),
            REJECTED_REQUESTS: TableChange(append=REMOVALS.refusals(decisions)),
            **cycle.log(REMOVALS, removals.with_date_left(decisions, run_date)),
        }
    )


def archive_stream(run_date: date | None = None) -> StreamJob:
    """Build the job that archives members with ``run_date`` as their leaving date (default: the processing date)."""
    return StreamJob(
        "member_archive",
        (MEMBER_REQUESTS,),
        partial(_process_removals, run_date),
        (GRANTED_REMOVALS,),
    )


def flagged_archived_members(snapshot: Snapshot) -> DataFrame:
    """Return archived members without passwords, flagging those archived by the stream as ``newly_archived``."""
    newly_archived_ids = snapshot[GRANTED_REMOVALS].select("member_id")
    return with_match_flag(
        snapshot.archived_members.drop("password"), "newly_archived", newly_archived_ids
    )


def _process_patches(cycle: CycleContext) -> Snapshot:
    """Stage the table changes for one cycle of member patches.

    A late-arriving request can claim an email assigned to another member, which reverts that member's patches with
    that email. To support this, patches that pass validation are stored. Those that share an email with a new request
    are re-evaluated, and the affected members are rebuilt from their rows in the opening snapshot.
    """
    new_requests = cycle.requests(PATCHES)
    stored_patches = cycle.current.table_or_empty(
        VALID_PATCHES, like=new_requests.withColumn("outcome", lit("updated"))
    )
    conflicting = skew_safe_semi_join(
        stored_patches.select("*", email_key()),
        new_requests.select(email_key()).dropna(),
        "email_key",
    )

    decisions = patches.evaluate_patches(
        cycle.opening,
        union_all([new_requests, conflicting.select(new_requests.columns)]),
    )
    compared = decisions.join(
        conflicting.select("seq", col("outcome").alias("earlier_outcome")),
        "seq",
        "left",
    )
    new_decisions = compared.filter(col("earlier_outcome").isNull()).select(
        decisions.columns
    )
    revised_decisions = compared.filter(
        col("outcome") != col("earlier_outcome")
    ).select(decisions.columns)
    staged = cycle.current.stage(
        {
            VALID_PATCHES: TableChange(
                append=new_decisions.filter(
                    col("outcome").isin("updated", "email_taken")
                ),
                upsert=revised_decisions,
            ),
            REJECTED_REQUESTS: TableChange(
                append=PATCHES.refusals(new_decisions),
                upsert=PATCHES.refusals(revised_decisions),
                delete=filter_by_outcome(revised_decisions, "updated"),
            ),
            **cycle.log(PATCHES, union_all([new_decisions, revised_decisions])),
        }
    )

    affected_ids = union_all(
        [filter_by_outcome(new_decisions, "updated"), revised_decisions]
    ).select("member_id")
    accepted = skew_safe_semi_join(
        filter_by_outcome(staged[VALID_PATCHES], "updated"), affected_ids, "member_id"
    )
    rebuilt_members = patches.apply_member_patches(
        cycle.opening.members,
        accepted.unionByName(affected_ids, allowMissingColumns=True),
    )
    return staged.stage({"members": TableChange(upsert=rebuilt_members)})


def patched_members(snapshot: Snapshot) -> DataFrame:
    """Return the members patched by the stream, without passwords, with their highest accepted seq as ``last_seq``."""
    last_seqs = (
        filter_by_outcome(snapshot[VALID_PATCHES], "updated")
        .groupBy("member_id")
        .agg(F.max("seq").alias("last_seq"))
    )
    return snapshot.members.drop("password").join(last_seqs, "member_id")


PATCH_STREAM = StreamJob(
    "member_patches", (MEMBER_REQUESTS,), _process_patches, (VALID_PATCHES,)
)
