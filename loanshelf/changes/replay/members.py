"""Replay member requests, tracking membership and email ownership at each ``seq`` of a batch.

A request's outcome depends on the outcomes of earlier requests. ``settle`` uses fixed-point iteration: it starts from
an initial estimate and re-evaluates all requests in parallel until no outcome changes. Each iteration corrects at least
the earliest wrong outcome, so the result is identical to sequential processing. The number of iterations is the length
of the longest chain of requests that change each other's outcomes, not the number of requests.

Requests can only affect each other within a connected component (the ``dispute`` column) of members linked by the
emails they hold or request. A component that an iteration leaves unchanged has converged, and later iterations neither
read nor write its requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanshelf.changes.patches import is_invalid_patch
from loanshelf.changes.registrations import get_max_member_id, is_invalid_registration
from loanshelf.changes.removals import (
    filter_to_requested_members,
    find_removal_blockers,
)
from loanshelf.functions.conditions import first_true_name, is_true
from loanshelf.functions.text import email_key, normalize_text
from loanshelf.operators.frames import union_all
from loanshelf.operators.graphs import connected_components
from loanshelf.operators.joins import (
    skew_safe_join,
    skew_safe_semi_join,
    prefilter_by_keys,
    skew_safe_anti_join,
    lookup_by_keys,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.operators.ordered import OrderedGroups, running_sum
from loanshelf.operators.parallel import run_concurrently
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize


def _is_request_kind(kind: str) -> Column:
    return col("request_kind") == kind


def _is_accepted() -> Column:
    return col("outcome").isin("added", "updated", "archived")


def _is_referenced() -> Column:
    return is_true(
        (col("obstacle") == "referenced") | (col("first_use_seq") < col("seq"))
    )


def _request_outcome(
    email_is_taken: Column | bool = False, email_is_archived: Column | bool = False
) -> Column:
    return first_true_name(
        {
            "unknown_member": ~_is_request_kind("add") & ~col("is_member"),
            "invalid": col("is_invalid"),
            "email_taken": lit(email_is_taken),
            "added": _is_request_kind("add"),
            "updated": _is_request_kind("update"),
            "referenced": _is_referenced(),
            "archive_conflict": col("obstacle").isNotNull() | email_is_archived,
        },
        otherwise="archived",
    )


class MemberReplay:
    """Replays the member feed, materializing lookups against the stored tables once."""

    def __init__(self, db: Database, requests: DataFrame):
        self._columns = requests.columns
        self._highest_id = get_max_member_id(db)
        requests = materialize(requests)
        stored_members = lookup_by_keys(
            prefilter_by_keys(db.members, requests, "member_id"), requests, "member_id"
        ).select(
            "member_id",
            lit(True).alias("is_stored"),
            normalize_text("email").alias("stored_email_key"),
        )
        to_remove = requests.filter(_is_request_kind("remove"))
        member_lookup = stored_members.join(
            find_removal_blockers(
                filter_to_requested_members(db, to_remove), to_remove
            ),
            "member_id",
            "full",
        )
        is_invalid = (_is_request_kind("add") & is_invalid_registration()) | (
            _is_request_kind("update") & is_invalid_patch()
        )
        normalized = requests.withColumn(
            "member_id", when(~_is_request_kind("add"), col("member_id"))
        )
        validated = normalized.select("*", email_key(), is_invalid.alias("is_invalid"))
        self._requests = materialize(
            skew_safe_join(validated, member_lookup, "member_id").fillna(
                {"is_stored": False}
            )
        )

        # Only requests that can add a member, remove a member or change an email need iterative evaluation.
        is_removable = _is_request_kind("remove") & ~col("obstacle").eqNullSafe(
            "referenced"
        )
        is_event = ~col("is_invalid") & (
            _is_request_kind("add")
            | is_removable
            | (_is_request_kind("update") & col("email").isNotNull())
        )
        events = self._requests.filter(is_event).select(
            "seq",
            "request_kind",
            "member_id",
            "email_key",
            "is_invalid",
            "is_stored",
            "stored_email_key",
            "obstacle",
        )
        enriched_events, components = run_concurrently(
            db.spark,
            lambda: _with_email_counts(db, events),
            lambda: _group_dependent_requests(events, self._highest_id),
        )
        self._events = materialize(enriched_events.join(components, "seq"))
        self._verdicts: DataFrame | None = None

    def settle(self, first_uses: DataFrame) -> bool:
        """Iterate outcomes to convergence, given each member's ``first_use_seq`` (first new loan or payment).

        Return True if the outcomes were already consistent with ``first_uses``.
        """
        if self._verdicts is None:
            estimate = skew_safe_join(self._events, first_uses, "member_id").withColumn(
                "is_member", col("is_stored")
            )
            estimate = estimate.withColumns(
                {"outcome": _request_outcome(), "is_overturned": lit(True)}
            ).drop("is_member")
            active = self._numbered(estimate)
        else:
            is_removal = _is_request_kind("remove") & (
                col("outcome") != "unknown_member"
            )
            is_stale = is_removal & (
                _is_referenced() != (col("outcome") == "referenced")
            )
            estimate = skew_safe_join(
                self._verdicts.drop("first_use_seq"), first_uses, "member_id"
            )
            active = materialize(estimate.withColumn("is_overturned", is_stale))
            if active.filter("is_overturned").isEmpty():
                return True

        converged_dfs = []
        while True:
            has_changes = bool_or("is_overturned").alias("open")
            components = active.groupBy("dispute").agg(
                count("*").alias("n"), has_changes
            )
            request_counts = dict(components.groupBy("open").agg(F.sum("n")).collect())
            if True not in request_counts:
                break
            # Split off converged components only when that halves the work, so the final union has few inputs
            # however long the dependency chain is.
            if request_counts.get(False, 0) >= request_counts[True]:
                converged_dfs.append(
                    skew_safe_anti_join(active, components.filter("open"), "dispute")
                )
                active = materialize(
                    skew_safe_semi_join(active, components.filter("open"), "dispute")
                )
            active = self._numbered(_judged_again(active))
        self._verdicts = (
            self._numbered(union_all([*converged_dfs, active]))
            if converged_dfs
            else active
        )
        return False

    def with_membership(self, requests: DataFrame) -> DataFrame:
        """Update ``is_member`` from its start-of-batch value to its value at each ``seq``, using current outcomes."""
        if self._verdicts is None:
            return requests
        seq_columns = {"added": "joined_seq", "archived": "left_seq"}
        membership_intervals = (
            self._verdicts.filter(col("outcome").isin(*seq_columns))
            .groupBy("member_id")
            .agg(
                *(
                    F.min(when(col("outcome") == outcome, col("seq"))).alias(
                        seq_columns[outcome]
                    )
                    for outcome in seq_columns
                )
            )
        )
        has_joined, has_left = (
            is_true(col(seq_column) <= col("seq"))
            for seq_column in seq_columns.values()
        )
        is_member = (col("is_member") | has_joined) & ~has_left
        return (
            skew_safe_join(requests, membership_intervals, "member_id")
            .withColumn("is_member", is_member)
            .drop(*seq_columns.values())
        )

    def decided(self) -> DataFrame:
        """Return all requests with their ``outcome``, including the new ``member_id`` for registrations."""
        verdicts = self._verdicts.select(
            "seq", "outcome", "first_use_seq", col("member_id").alias("new_id")
        )
        requests = self.with_membership(
            self._requests.withColumnRenamed("is_stored", "is_member")
        )
        final_columns = {
            "outcome": coalesce("outcome", _request_outcome()),
            "member_id": coalesce("member_id", "new_id"),
        }
        return materialize(
            requests.join(verdicts, "seq", "left")
            .withColumns(final_columns)
            .select(*self._columns, "outcome")
        )

    def _numbered(self, verdicts: DataFrame) -> DataFrame:
        is_added = col("outcome") == "added"
        numbered = with_row_number(
            verdicts, "new_id", order=["seq"], after=self._highest_id, where=is_added
        )
        member_id = when(_is_request_kind("add"), col("new_id")).otherwise(
            col("member_id")
        )
        return numbered.withColumn("member_id", member_id).drop("new_id")


def _judged_again(verdicts: DataFrame) -> DataFrame:
    """Re-evaluate each request against the state implied by the outcomes of earlier requests."""
    per_email = OrderedGroups(
        materialize(_build_email_deltas(_with_member_state(verdicts))),
        ["address"],
        ["seq"],
    )
    running_counts = per_email.before(
        per_email.rows, joined=running_sum("to_members"), left=running_sum("to_archive")
    )
    member_count = zeroifnull("holders.members") + zeroifnull("joined")
    archived_count = zeroifnull("holders.archived") + zeroifnull("left")
    outcome = _request_outcome(
        col("takes_email") & (member_count > 0), archived_count > 0
    )
    outcome_columns = {"outcome": outcome, "is_overturned": outcome != col("outcome")}
    return (
        running_counts.filter("is_request")
        .withColumns(outcome_columns)
        .select(verdicts.columns)
    )


def _with_email_counts(db: Database, events: DataFrame) -> DataFrame:
    """Add stored ``members`` and ``archived`` counts for both the requested email and the member's stored email."""
    addresses = events.select(
        explode(array("email_key", "stored_email_key")).alias("address")
    )
    stored_emails = union_all(
        df.select(
            normalize_text("email").alias("address"),
            lit(is_current).alias("is_current"),
        )
        for df, is_current in ((db.members, True), (db.archived_members, False))
    )
    stored_emails = prefilter_by_keys(stored_emails, addresses, "address")
    counts = struct(
        count_if("is_current").alias("members"),
        count_if(~col("is_current")).alias("archived"),
    )
    email_counts = materialize(
        skew_safe_semi_join(
            stored_emails.groupBy("address").agg(counts.alias("holders")),
            addresses,
            "address",
        )
    )
    enriched = skew_safe_join(
        events, email_counts.toDF("email_key", "given_holders"), "email_key"
    )
    return skew_safe_join(
        enriched,
        email_counts.toDF("stored_email_key", "stored_holders"),
        "stored_email_key",
    )


def _group_dependent_requests(events: DataFrame, highest_id: int) -> DataFrame:
    """Map each ``seq`` to the id of its connected component (``dispute``).

    The graph nodes are members and registrations. A request that references an id not yet assigned depends on every
    earlier registration, so all of those share one node.
    """
    references_new_id = col("member_id").between(
        highest_id + 1, highest_id + events.filter(_is_request_kind("add")).count()
    )
    last_reference_seq = lit(
        events.filter(references_new_id).agg(F.max("seq")).first()[0]
    )
    shares_id_sequence = references_new_id | (
        _is_request_kind("add") & (col("seq") < last_reference_seq)
    )
    node_id = (
        when(shares_id_sequence, 0)
        .when(_is_request_kind("add"), xxhash64("seq"))
        .otherwise(zeroifnull("member_id"))
    )
    nodes = events.withColumn("node", node_id)
    node_emails = union_all(
        [
            nodes.filter(~_is_request_kind("remove")).select(
                "node", col("email_key").alias("address")
            ),
            nodes.filter("is_stored").select(
                "node", col("stored_email_key").alias("address")
            ),
        ]
    ).distinct()
    edges = skew_safe_join(
        node_emails,
        node_emails.groupBy("address").agg(F.min("node").alias("target")),
        "address",
    )
    components = connected_components(
        edges.select(col("node").alias("source"), "target")
    )
    return skew_safe_join(nodes, components, "node").select(
        "seq", coalesce("component", "node").alias("dispute")
    )


def _with_member_state(verdicts: DataFrame) -> DataFrame:
    """Add ``is_member``, ``current_email_key`` and its ``current_holders`` as of just before each request."""
    per_member = OrderedGroups(verdicts, keys=["member_id"], order=["seq"])
    last_accepted = per_member.latest(
        "outcome", "email_key", "given_holders", where=_is_accepted()
    )

    def current_value(stored_column: str, request_column: str) -> Column:
        return when(col("last").isNull(), col(stored_column)).otherwise(
            col("last")[request_column]
        )

    return per_member.before(per_member.rows, last=last_accepted).select(
        *verdicts.columns,
        coalesce(col("last.outcome") != "archived", "is_stored").alias("is_member"),
        current_value("stored_email_key", "email_key").alias("current_email_key"),
        current_value("stored_holders", "given_holders").alias("current_holders"),
    )


def _build_email_deltas(states: DataFrame) -> DataFrame:
    """Expand requests into deltas to the current and archived member counts of each email ``address``.

    Each request produces one row for the address it targets (``is_request``), with that address's stored counts in
    ``holders``. An accepted email change produces a second row that decrements the previous address.
    """
    new_email = col("email_key")
    current_email = col("current_email_key")
    changes_email = _is_request_kind("update") & ~new_email.eqNullSafe(current_email)
    takes_email = _is_request_kind("add") | changes_email
    added_count = (takes_email & _is_accepted()).cast("int")
    archived_count = (col("outcome") == "archived").cast("int")

    def build_delta(
        address: Column, member_delta: Column, archive_delta: Column, is_request: bool
    ) -> Column:
        delta_columns = member_delta.alias("to_members"), archive_delta.alias(
            "to_archive"
        )
        return struct(
            address.alias("address"),
            *delta_columns,
            lit(is_request).alias("is_request"),
        )

    request_delta = build_delta(
        when(_is_request_kind("remove"), current_email).otherwise(new_email),
        added_count - archived_count,
        archived_count,
        is_request=True,
    )
    old_email_delta = build_delta(current_email, lit(-1), lit(0), is_request=False)
    deltas = when(
        changes_email & _is_accepted(), array(request_delta, old_email_delta)
    ).otherwise(array(request_delta))
    holders = when(_is_request_kind("remove"), col("current_holders")).otherwise(
        col("given_holders")
    )
    return states.select(
        "*", takes_email.alias("takes_email"), holders.alias("holders"), inline(deltas)
    )
