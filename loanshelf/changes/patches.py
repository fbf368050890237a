"""Apply partial updates to member records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, when, zeroifnull

from loanshelf.changes.claims import get_first_claims
from loanshelf.changes.requests import PATCHES, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.conditions import any_of, first_true_name
from loanshelf.functions.rules import violates_rules
from loanshelf.functions.text import email_key, normalize_text
from loanshelf.operators.joins import skew_safe_join, prefilter_by_keys, lookup_by_keys
from loanshelf.schema import MEMBER_FIELDS
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange


def is_invalid_patch() -> Column:
    """Check for rule violations other than ``not_null``, since null means "leave unchanged" in a patch."""
    return violates_rules(MEMBER_FIELDS, except_for="not_null")


def evaluate_patches(db: Database, requests: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each request: ``unknown_member``, ``invalid``, ``email_taken`` or ``updated``.

    A patch can only set an email that its member owns. An email is owned by the members who have it before the batch
    or, if there are none, by the member with the earliest valid request for it. An address released in one batch
    therefore becomes available in the next.
    """
    existing_members = lookup_by_keys(db.members, requests, "member_id").select(
        "member_id",
        lit(True).alias("is_member"),
        normalize_text("email").alias("stored_email_key"),
    )
    rejection_reason = first_true_name(
        {"unknown_member": col("is_member").isNull(), "invalid": is_invalid_patch()}
    )
    validated = materialize(
        skew_safe_join(requests, existing_members, "member_id").select(
            "*", rejection_reason.alias("refusal"), email_key()
        )
    )

    email_claims = validated.filter(
        col("refusal").isNull() & col("email_key").isNotNull()
    )
    email_owners = get_first_claims(
        email_claims, db.members.select(email_key()), "member_id"
    )
    is_email_allowed = any_of(
        [
            col("email_key").isNull(),
            col("email_key") == col("stored_email_key"),
            col("member_id") == col("first_claimant"),
        ]
    )
    outcome = coalesce(
        "refusal", when(is_email_allowed, "updated").otherwise("email_taken")
    )
    return materialize(
        skew_safe_join(validated, email_owners, "email_key").select(
            *requests.columns, outcome.alias("outcome")
        )
    )


def apply_member_patches(members: DataFrame, accepted_patches: DataFrame) -> DataFrame:
    """Return the patched members, using each field's latest non-null patch value or else its existing value."""
    field_names = [field.name for field in MEMBER_FIELDS]
    latest_values = accepted_patches.groupBy("member_id").agg(
        *(
            max_by(name, when(col(name).isNotNull(), col("seq"))).alias(f"new_{name}")
            for name in field_names
        )
    )
    patched = prefilter_by_keys(members, accepted_patches, "member_id").join(
        latest_values, "member_id"
    )
    return patched.select(
        "member_id",
        *(coalesce(f"new_{name}", name).alias(name) for name in field_names),
    )


def patch_members(db: Database, requests: DataFrame) -> Result:
    """Upsert members, overwriting only the fields set by accepted patches."""
    evaluated = evaluate_patches(db, requests)
    patched = apply_member_patches(db.members, filter_by_outcome(evaluated, "updated"))
    return Result({PATCHES: evaluated}, {"members": TableChange(upsert=patched)})


def receipts(db: Database, log: DataFrame) -> DataFrame:
    """Return every member with the number of logged patches applied to them, excluding the password column."""
    patch_counts = filter_by_outcome(log, "updated").groupBy("member_id").count()
    members = db.members.drop("password").join(patch_counts, "member_id", "left")
    return members.withColumn("updates_applied", zeroifnull("count")).drop("count")
