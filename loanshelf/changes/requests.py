"""The seven request types and their log table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import DataType

from loanshelf import schema
from loanshelf.schema import DATE, FEE, ID, INT, TEXT, TOTAL, Field, Table

REJECTED_REQUESTS = "refused_requests"


@dataclass(frozen=True)
class RequestType:
    """Requests of one ``kind`` from a ``feed``.

    ``log`` is the persisted table with one row per processed request. ``accepted`` lists the outcomes that do not
    count as rejections.
    """

    feed: Table
    log: Table
    accepted: tuple[str, ...]
    kind: str | None = None

    def select(self, feed_df: DataFrame) -> DataFrame:
        return (
            feed_df.filter(col("request_kind") == self.kind) if self.kind else feed_df
        )

    def refusals(self, outcomes: DataFrame) -> DataFrame:
        """Build rows for the rejected requests table: the reason and the JSON payload, excluding any password."""
        payload_columns = [
            name
            for name in self.feed.columns
            if name in outcomes.columns and name != "password"
        ]
        return outcomes.filter(~col("outcome").isin(*self.accepted)).select(
            "seq",
            lit(self.feed.name).alias("feed"),
            col("outcome").alias("reason"),
            to_json(struct(*payload_columns)).alias("request"),
        )


def filter_by_outcome(df: DataFrame, outcome: str) -> DataFrame:
    return df.filter(col("outcome") == outcome)


def _build_log_table(name: str, **columns: DataType) -> Table:
    optional_fields = (
        Field(column, data_type, required=False)
        for column, data_type in columns.items()
    )
    return Table(name, (Field("seq", ID), Field("outcome", TEXT), *optional_fields))


ACQUISITIONS = RequestType(
    schema.ITEM_REQUESTS,
    _build_log_table(
        "acquisition_log",
        item_id=ID,
        item_title=TEXT,
        author=TEXT,
        item_type_id=TEXT,
        year_of_publication=TEXT,
        date_added=TEXT,
        item_status_id=TEXT,
    ),
    accepted=("added",),
)

REGISTRATIONS = RequestType(
    schema.MEMBER_REQUESTS,
    _build_log_table("registration_log", member_id=ID, email=TEXT, username=TEXT),
    accepted=("added",),
    kind="add",
)

PATCHES = RequestType(
    schema.MEMBER_REQUESTS,
    _build_log_table("patch_log", member_id=ID),
    accepted=("updated",),
    kind="update",
)

REMOVALS = RequestType(
    schema.MEMBER_REQUESTS,
    _build_log_table("removal_log", member_id=ID, date_left=DATE),
    accepted=("archived",),
    kind="remove",
)

CHECKOUTS = RequestType(
    schema.CHECKOUT_REQUESTS,
    _build_log_table(
        "checkout_log",
        loan_id=ID,
        member_id=ID,
        item_id=ID,
        item_status_id=INT,
        freed_by_seq=ID,
    ),
    accepted=("lent",),
)

RETURNS = RequestType(
    schema.RETURN_REQUESTS,
    _build_log_table(
        "return_log",
        loan_id=ID,
        item_id=ID,
        date_returned=DATE,
        overdue_fee=FEE,
        new_fine_id=ID,
    ),
    accepted=("returned", "superseded"),
)

PAYMENTS = RequestType(
    schema.PAYMENT_REQUESTS,
    _build_log_table(
        "payment_log",
        repayment_id=ID,
        overdue_fine_id=ID,
        fine_repaid=TOTAL,
        fine_balance=TOTAL,
    ),
    accepted=("recorded",),
)

ALL_TYPES = (
    ACQUISITIONS,
    REGISTRATIONS,
    PATCHES,
    REMOVALS,
    CHECKOUTS,
    RETURNS,
    PAYMENTS,
)
