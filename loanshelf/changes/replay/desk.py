"""Replay item, checkout, return and payment requests, validating each against the state as of its ``seq``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from loanshelf.changes import cataloguing, checkouts, payments, returns
from loanshelf.changes.circulation import (
    evaluate_returns_in_order,
    evaluate_checkouts_in_order,
)
from loanshelf.changes.replay.members import MemberReplay
from loanshelf.changes.requests import filter_by_outcome
from loanshelf.functions.conditions import is_true
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import (
    skew_safe_join,
    materialize_by_keys,
    with_match_flag,
    with_exists_flag,
)
from loanshelf.operators.parallel import run_concurrently
from loanshelf.schema import ID
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize


def _item_exists() -> Column:
    return ~is_true(col("added_seq") > col("seq"))


class CirculationReplay:
    """Replays the four circulation feeds, materializing lookups against the stored tables once.

    Item requests depend on no other feed, so they are evaluated up front and exposed as ``catalogued``.
    """

    def __init__(
        self,
        db: Database,
        item_requests: DataFrame,
        checkout_requests: DataFrame,
        return_requests: DataFrame,
        payment_requests: DataFrame,
        daily_rate: Decimal,
    ):
        self._daily_rate = daily_rate
        (
            self.catalogued,
            self._stored_loans,
            self._checkouts,
            self._returns,
            self._payments,
        ) = run_concurrently(
            db.spark,
            lambda: cataloguing.evaluate_item_requests(db, item_requests),
            lambda: materialize_by_keys(
                db.loans, return_requests, "loan_id"
            ).withColumn("opened_seq", lit(None).cast(ID)),
            lambda: materialize(
                with_exists_flag(
                    checkout_requests, db.members, "member_id", "is_member"
                )
            ),
            lambda: materialize(
                with_match_flag(
                    return_requests,
                    "is_fined",
                    returns.get_fined_loan_ids(db, return_requests),
                )
            ),
            lambda: materialize(payments.with_reference_flags(db, payment_requests)),
        )
        items = db.catalog_items.unionByName(
            cataloguing.build_item_rows(self.catalogued), allowMissingColumns=True
        )
        items = items.select("item_id", "item_status_id", col("seq").alias("added_seq"))
        referenced_item_ids = union_all(
            [self._checkouts.select("item_id"), self._stored_loans.select("item_id")]
        )
        self._items, self._highest_loan_id, self._highest_fine_id = run_concurrently(
            db.spark,
            lambda: materialize_by_keys(items, referenced_item_ids, "item_id"),
            lambda: db.highest_id("loans"),
            lambda: db.highest_id("overdue_fines"),
        )
        enriched = skew_safe_join(self._checkouts, self._items, "item_id")
        status = when(_item_exists(), col("item_status_id"))
        self._checkouts = materialize(
            enriched.withColumn("item_status_id", status).drop("added_seq")
        )
        self.returns_new_loans = not self._returns.filter(
            col("loan_id") > self._highest_loan_id
        ).isEmpty()

    def lend(self, member_replay: MemberReplay, releases: DataFrame) -> DataFrame:
        """Evaluate checkouts against the current member outcomes and the given item releases."""
        enriched = member_replay.with_membership(self._checkouts)
        return checkouts.assign_loan_ids(
            evaluate_checkouts_in_order(enriched, releases), self._highest_loan_id
        )

    def take_back(self, checkout_outcomes: DataFrame | None = None) -> DataFrame:
        """Evaluate returns against stored loans and loans opened earlier in the batch by ``checkout_outcomes``."""
        loans = self._stored_loans
        if checkout_outcomes is not None:
            opened_seqs = filter_by_outcome(checkout_outcomes, "lent").select(
                "loan_id", col("seq").alias("opened_seq")
            )
            loans = union_all(
                [
                    loans,
                    checkouts.build_loan_rows(checkout_outcomes).join(
                        opened_seqs, "loan_id"
                    ),
                ]
            )
        loan_exists = ~is_true(col("opened_seq") >= col("seq"))
        enriched = skew_safe_join(
            self._returns, returns.select_loan_details(loans), "loan_id"
        )
        enriched = enriched.withColumn("due_date", when(loan_exists, col("due_date")))
        return evaluate_returns_in_order(
            enriched, self._highest_fine_id, self._daily_rate
        )

    def releases(self, return_outcomes: DataFrame) -> DataFrame:
        """Return the ``seq`` and ``item_id`` of accepted returns that release an item catalogued by that ``seq``."""
        releasing_returns = filter_by_outcome(return_outcomes, "returned").filter(
            returns.releases_item()
        )
        return materialize(
            releasing_returns.join(self._items, "item_id")
            .filter(_item_exists())
            .select("seq", "item_id")
        )

    def take_payments(
        self, member_replay: MemberReplay, return_outcomes: DataFrame
    ) -> DataFrame:
        """Evaluate payments against the current member outcomes and the fines issued by ``return_outcomes``."""
        issued_fines = (
            return_outcomes.select("new_fine_id", "seq")
            .toDF("overdue_fine_id", "issued_seq")
            .dropna()
        )
        enriched = skew_safe_join(
            member_replay.with_membership(self._payments),
            issued_fines,
            "overdue_fine_id",
        )
        fine_exists = col("is_fine") | is_true(col("issued_seq") <= col("seq"))
        return payments.evaluate_payments(
            enriched.withColumn("is_fine", fine_exists).drop("issued_seq")
        )
