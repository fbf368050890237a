"""Reports on membership growth, retention, change history and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    months_between,
    struct,
    when,
)

from loanshelf.changes.patches import evaluate_patches
from loanshelf.changes.requests import filter_by_outcome
from loanshelf.functions.dates import month_start
from loanshelf.functions.money import sum_amounts
from loanshelf.functions.text import normalize_text
from loanshelf.operators.frames import fill_missing_periods, union_all
from loanshelf.operators.graphs import connected_components
from loanshelf.operators.joins import skew_safe_join
from loanshelf.operators.ordered import OrderedGroups, running_min
from loanshelf.schema import EMAIL_PATTERN, MEMBER_FIELDS
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize

_LOGGED_FIELDS = [field.name for field in MEMBER_FIELDS if field.name != "password"]


def _current_and_archived_members(db: Database) -> DataFrame:
    """Union current and archived members. If an id appears in both, the current row takes precedence."""
    return union_all(
        [db.members, db.archived_members.join(db.members, "member_id", "left_anti")]
    )


def membership_by_month(db: Database) -> DataFrame:
    """Count joiners, leavers and month-end members per month. Leave dates before the join date are clamped to it."""
    leave_date = when(
        col("date_left").isNotNull(), greatest("date_left", "date_joined")
    )
    events = array(
        struct(
            month_start("date_joined").alias("month_start"), lit(True).alias("joins")
        ),
        struct(month_start(leave_date).alias("month_start"), lit(False).alias("joins")),
    )
    monthly_counts = (
        _current_and_archived_members(db)
        .select(inline(events))
        .dropna()
        .groupBy("month_start")
        .agg(
            count_if("joins").alias("joiners"), count_if(~col("joins")).alias("leavers")
        )
    )
    # The unpartitioned window processes only one row per calendar month.
    members_at_end = F.sum(col("joiners") - col("leavers")).over(
        Window.orderBy("month_start")
    )
    return fill_missing_periods(monthly_counts, "month_start", "month").withColumn(
        "members_at_end", members_at_end
    )


def member_retention(db: Database) -> DataFrame:
    """Return the share of each monthly signup cohort that borrows in the signup month and in each later month."""
    members = _current_and_archived_members(db).select(
        "member_id", month_start("date_joined").alias("cohort_month")
    )
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    active_counts = (
        db.loans.select("member_id", month_start("date_taken_out").alias("loan_month"))
        .distinct()
        .join(members, "member_id")
        .filter(col("loan_month") >= col("cohort_month"))
        .groupBy("cohort_month", "loan_month")
        .agg(count("*").alias("active_members"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        months_between("loan_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_members",
        (col("active_members") / col("cohort_size")).alias("active_share"),
    )


def member_change_log(db: Database, patches: DataFrame) -> DataFrame:
    """Return each field-level change made by ``patches``, excluding passwords, with the ``seq`` that supersedes it."""
    accepted = filter_by_outcome(evaluate_patches(db, patches), "updated")
    stored_values = db.members.select(
        "member_id", struct(*_LOGGED_FIELDS).alias("stored")
    )
    field_structs = [
        struct(
            lit(name).alias("column_name"),
            col("stored")[name].cast("string").alias("stored_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in _LOGGED_FIELDS
    ]
    updates = accepted.join(stored_values, "member_id").select(
        "seq", "member_id", inline(array(field_structs))
    )
    updates = materialize(updates.filter(col("new_value").isNotNull()))

    by_field = OrderedGroups(updates, keys=["member_id", "column_name"], order=["seq"])
    history = by_field.before(by_field.rows, previous=by_field.latest("new_value"))
    history = history.withColumn(
        "old_value", coalesce("previous.new_value", "stored_value")
    )
    changes = history.filter(~col("old_value").eqNullSafe(col("new_value")))
    return by_field.after(changes, replaced_at_seq=running_min("seq")).select(
        "seq", "column_name", "member_id", "old_value", "new_value", "replaced_at_seq"
    )


def _build_shared_contact_edges(members: DataFrame) -> DataFrame:
    """Link each member to the lowest id sharing a contact detail, forming a star graph to avoid all-pairs edges."""
    email = normalize_text("email")
    telephone = normalize_text("telephone")
    street = normalize_text("address1")
    post_code = normalize_text("post_code")
    match_rules = {
        "email": (col("email").like(EMAIL_PATTERN), email, lit("")),
        "telephone": (telephone.rlike("[1-9]"), telephone, lit("")),
        "home": ((street != "") & (post_code != ""), street, post_code),
    }
    contact_structs = [
        struct(
            when(is_valid, kind).alias("kind"), value.alias("value"), area.alias("area")
        )
        for kind, (is_valid, value, area) in match_rules.items()
    ]
    join_keys = ["kind", "value", "area"]
    contacts = members.select("member_id", inline(array(contact_structs))).filter(
        col("kind").isNotNull()
    )
    contact_groups = contacts.groupBy(*join_keys).agg(
        F.min("member_id").alias("target"), count("*").alias("sharers")
    )
    edges = skew_safe_join(
        contacts, contact_groups.filter(col("sharers") > 1), *join_keys, how="inner"
    )
    return edges.select(col("member_id").alias("source"), "target")


def linked_member_accounts(db: Database) -> DataFrame:
    """Group accounts that share an email, telephone or address, directly or transitively, with each group's balance.

    Blank values, malformed emails and all-zero telephone numbers are treated as placeholders and never matched.
    """
    components = connected_components(_build_shared_contact_edges(db.members)).toDF(
        "member_id", "group_id"
    )
    balances = db.overdue_fines.groupBy("member_id").agg(
        F.sum("outstanding_balance").alias("balance")
    )
    accounts = materialize(
        db.members.join(components, "member_id", "left")
        .join(balances, "member_id", "left")
        .select(
            "member_id", coalesce("group_id", "member_id").alias("group_id"), "balance"
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_amounts("balance").alias("group_balance")
    )
    return skew_safe_join(accounts.drop("balance"), group_totals, "group_id")
