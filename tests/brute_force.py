"""Pure-Python reference implementation of the library's business rules, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from functools import cache

BLANK_DATE = date(1900, 1, 1)
DAILY_FEE_RATE = Decimal("0.10")
STORED_TABLE_NAMES = (
    "members",
    "archived_members",
    "catalog_items",
    "loans",
    "overdue_fines",
    "repayments",
)
NULLABLE_COLUMNS = {
    "email",
    "telephone",
    "date_left",
    "isbn",
    "date_removed",
    "date_returned",
    "overdue_fee",
}
MAX_LENGTHS = {
    "item_title": 200,
    "address1": 100,
    "address2": 100,
    "email": 100,
    "author": 100,
    "first_name": 50,
    "last_name": 50,
}


def folded(text: str | None) -> str | None:
    return None if text is None else text.rstrip(" ").lower()


def is_too_long(column: str, value) -> bool:
    return isinstance(value, str) and len(value) > MAX_LENGTHS.get(column, 20)


def is_malformed(email: str | None) -> bool:
    return email is not None and not re.fullmatch(r".+@.+\..+", email, re.DOTALL)


def _has_missing_required_values(record: dict) -> bool:
    return any(
        value is None and column not in NULLABLE_COLUMNS
        for column, value in record.items()
    )


def _has_invalid_text(record: dict) -> bool:
    return is_malformed(record.get("email")) or any(
        is_too_long(column, value) for column, value in record.items()
    )


def _read(column: str, text: str | None):
    """Parse a raw catalogue value into its column's type. Raise ValueError if it cannot be parsed."""
    if text is None or column in ("item_title", "author", "isbn"):
        return text
    text = text.strip(" ")
    if column.startswith("date_") and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if (
        not column.startswith("date_")
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    raise ValueError(text)


def _extract_payload(request: dict, *excluded: str) -> dict:
    return {
        column: value
        for column, value in request.items()
        if column not in ("seq", "requested_at", "request_kind", *excluded)
    }


def _calculate_overdue_fee(loan: dict) -> Decimal | None:
    days_late = (
        (loan["date_returned"] - loan["due_date"]).days if loan["date_returned"] else 0
    )
    return days_late * DAILY_FEE_RATE if 0 < days_late < 10_000 else None


def deduplicate_and_sort_requests(
    requests: Iterable[dict], kind: str | None = None
) -> list[dict]:
    by_seq = {
        request["seq"]: request
        for request in requests
        if kind is None or request["request_kind"] == kind
    }
    return [by_seq[seq] for seq in sorted(by_seq)]


class ReferenceLibrary:
    """In-memory tables, indexed by primary key, that apply one request at a time.

    ``refusals`` maps the (feed, seq) of each rejected request to its rejection reason.
    """

    def __init__(
        self, tables: dict[str, list[dict]], run_date: date = date(2023, 4, 1)
    ):
        self.tables = {
            name: {next(iter(row.values())): dict(row) for row in tables.get(name, [])}
            for name in STORED_TABLE_NAMES
        }
        (
            self.members,
            self.archive,
            self.items,
            self.loans,
            self.fines,
            self.repayments,
        ) = self.tables.values()
        self.refusals: dict[tuple[str, int], str] = {}
        self._run_date = run_date

    def in_call_order(self, feeds: dict[str, list[dict]]) -> ReferenceLibrary:
        member_handlers = {
            "add": self._register,
            "update": self._patch,
            "remove": self._remove,
        }
        handlers = {
            "item_requests": self._catalogue,
            "member_requests": lambda request: member_handlers[request["request_kind"]](
                request
            ),
            "return_requests": self._take_back,
            "checkout_requests": self._lend,
            "payment_requests": self._pay,
        }
        events = [
            (feed, request)
            for feed in handlers
            for request in deduplicate_and_sort_requests(feeds.get(feed, []))
        ]
        for feed, request in sorted(events, key=lambda event: event[1]["seq"]):
            self._handle(feed, [request], handlers[feed])
            if (
                feed == "return_requests"
                and (feed, request["seq"]) not in self.refusals
            ):
                self._reprice()
        return self

    def feed_by_feed(
        self, feeds: dict[str, list[dict]], reprice_history: bool = True
    ) -> ReferenceLibrary:
        member_requests = feeds.get("member_requests", [])
        self._handle(
            "item_requests",
            deduplicate_and_sort_requests(feeds.get("item_requests", [])),
            self._catalogue,
        )
        self._handle(
            "member_requests",
            deduplicate_and_sort_requests(member_requests, "add"),
            self._register,
        )
        self._handle(
            "checkout_requests",
            deduplicate_and_sort_requests(feeds.get("checkout_requests", [])),
            self._lend,
        )
        email_owners = self._email_owners()
        self._handle(
            "member_requests",
            deduplicate_and_sort_requests(member_requests, "update"),
            lambda request: self._patch(request, email_owners),
        )
        returns = deduplicate_and_sort_requests(feeds.get("return_requests", []))
        self._handle("return_requests", returns, self._return_refusal)
        latest_returns = {
            request["loan_id"]: request
            for request in returns
            if not self._return_refusal(request)
        }
        self._handle(
            "return_requests",
            deduplicate_and_sort_requests(latest_returns.values()),
            self._take_back,
        )
        if reprice_history:
            self._reprice()
        self._handle(
            "payment_requests",
            deduplicate_and_sort_requests(feeds.get("payment_requests", [])),
            self._pay,
        )
        self._handle(
            "member_requests",
            deduplicate_and_sort_requests(member_requests, "remove"),
            self._remove,
        )
        return self

    def _handle(self, feed: str, requests: list[dict], handler) -> None:
        for request in requests:
            if reason := handler(request):
                self.refusals[feed, request["seq"]] = reason

    def _insert(
        self, table: dict, key_column: str, values: dict, used: Iterable[int] = ()
    ) -> None:
        key = max([*table, *used], default=0) + 1
        table[key] = {key_column: key, **values}

    def _email_owners(self) -> set[tuple[str | None, int]]:
        return {
            (folded(member["email"]), member_id)
            for member_id, member in self.members.items()
        }

    def _reprice(self) -> None:
        for loan in self.loans.values():
            loan["overdue_fee"] = _calculate_overdue_fee(loan) or loan["overdue_fee"]

    def _catalogue(self, request: dict) -> str | None:
        try:
            item = {
                column: _read(column, text)
                for column, text in _extract_payload(request).items()
            }
        except ValueError:
            return "invalid"
        has_known_codes = {item["item_type_id"], item["item_status_id"]} <= {1, 2, 3, 4}
        if (
            _has_missing_required_values(item)
            or _has_invalid_text(item)
            or not has_known_codes
        ):
            return "invalid"
        if any(
            all(
                folded(existing[column]) == folded(item[column])
                for column in ("item_title", "author")
            )
            for existing in self.items.values()
        ):
            return "duplicate"
        return self._insert(self.items, "item_id", item)

    def _register(self, request: dict) -> str | None:
        member = _extract_payload(request, "member_id")
        if _has_missing_required_values(member) or _has_invalid_text(member):
            return "invalid"
        if any(
            folded(existing["email"]) == folded(member["email"])
            for existing in self.members.values()
        ):
            return "email_taken"
        return self._insert(self.members, "member_id", member, used=self.archive)

    def _patch(self, request: dict, email_owners: set | None = None) -> str | None:
        """Apply a partial update to a member, or return the rejection reason.

        ``email_owners`` tracks (email, member_id) pairs across a batch. If omitted, the current emails are used.
        """
        member_id = request["member_id"]
        updates = {
            column: value
            for column, value in _extract_payload(request).items()
            if value is not None
        }
        if member_id not in self.members:
            return "unknown_member"
        if _has_invalid_text(updates):
            return "invalid"
        if "email" in updates:
            email_owners = (
                self._email_owners() if email_owners is None else email_owners
            )
            owner_ids = {
                owner_id
                for email, owner_id in email_owners
                if email == folded(updates["email"])
            }
            if owner_ids and member_id not in owner_ids:
                return "email_taken"
            email_owners.add((folded(updates["email"]), member_id))
        return self.members[member_id].update(updates)

    def _remove(self, request: dict) -> str | None:
        member_id = request["member_id"]
        if member_id not in self.members:
            return "unknown_member"
        if any(
            row["member_id"] == member_id
            for table in (self.loans, self.fines, self.repayments)
            for row in table.values()
        ):
            return "referenced"
        email = folded(self.members[member_id]["email"])
        if member_id in self.archive or any(
            folded(archived["email"]) == email for archived in self.archive.values()
        ):
            return "archive_conflict"
        self.archive[member_id] = {
            **self.members.pop(member_id),
            "date_left": self._run_date,
        }
        return None

    def _lend(self, request: dict) -> str | None:
        if _has_missing_required_values(request):
            return "invalid"
        if request["member_id"] not in self.members:
            return "unknown_member"
        item = self.items.get(request["item_id"])
        if item is None or item["item_status_id"] != 1:
            return "not_available"
        item["item_status_id"] = 2
        return self._insert(
            self.loans,
            "loan_id",
            {**_extract_payload(request), "overdue_fee": Decimal(0)},
        )

    def _return_refusal(self, request: dict) -> str | None:
        if request["date_returned"] is None:
            return "missing_date"
        if request["loan_id"] not in self.loans:
            return "unknown_loan"
        days_late = (
            request["date_returned"] - self.loans[request["loan_id"]]["due_date"]
        ).days
        return "too_late" if days_late >= 10_000 else None

    def _take_back(self, request: dict) -> str | None:
        if reason := self._return_refusal(request):
            return reason
        loan = self.loans[request["loan_id"]]
        was_open, loan["date_returned"] = (
            loan["date_returned"] is None,
            request["date_returned"],
        )
        fines = [
            fine for fine in self.fines.values() if fine["loan_id"] == loan["loan_id"]
        ]
        if fee := _calculate_overdue_fee(loan):
            loan["overdue_fee"] = fee
        if fee and not fines:
            amounts = {
                "overdue_fine": fee,
                "amount_repaid": Decimal(0),
                "outstanding_balance": fee,
            }
            self._insert(
                self.fines,
                "overdue_fine_id",
                {"loan_id": loan["loan_id"], "member_id": loan["member_id"], **amounts},
            )
        if loan["date_returned"] != BLANK_DATE:
            for fine in fines:
                fine["outstanding_balance"] = (
                    fine["overdue_fine"] - fine["amount_repaid"]
                )
            if was_open and loan["item_id"] in self.items:
                self.items[loan["item_id"]]["item_status_id"] = 1
        return None

    def _pay(self, request: dict) -> str | None:
        if (
            _has_missing_required_values(request)
            or abs(request["amount_repaid"]) >= 100_000_000
        ):
            return "invalid"
        if request["member_id"] not in self.members:
            return "unknown_member"
        if request["overdue_fine_id"] not in self.fines:
            return "unknown_fine"
        if request["repayment_method_id"] not in (1, 2):
            return "unknown_method"
        fine = self.fines[request["overdue_fine_id"]]
        fine.update(
            amount_repaid=request["amount_repaid"],
            outstanding_balance=fine["overdue_fine"] - request["amount_repaid"],
        )
        return self._insert(self.repayments, "repayment_id", _extract_payload(request))


def title_contains(title: str, pattern: str | None) -> bool:
    """Return whether the title contains a match for a saved search's LIKE pattern, comparing in lowercase.

    Tries every start position instead of running a regular expression over the title.
    """
    tokens = re.findall(r"\[[^\]]*\]|.", (pattern or "").lower(), re.DOTALL)
    if pattern is None or {"[", "[]", "[^]"} & set(tokens):
        return False
    title = title.lower()

    def matches_character(token: str, character: str) -> bool:
        if len(token) == 1:
            return token in ("_", character)
        char_ranges = re.findall(r".-.|.", token[1:-1].removeprefix("^"), re.DOTALL)
        return any(
            char_range[0] <= character <= char_range[-1] for char_range in char_ranges
        ) != token.startswith("[^")

    @cache
    def matches_from(token_index: int, position: int) -> bool:
        if token_index == len(tokens):
            return True
        if tokens[token_index] == "%":
            return any(
                matches_from(token_index + 1, next_position)
                for next_position in range(position, len(title) + 1)
            )
        return (
            position < len(title)
            and matches_character(tokens[token_index], title[position])
            and matches_from(token_index + 1, position + 1)
        )

    return any(matches_from(0, start) for start in range(len(title) + 1))
