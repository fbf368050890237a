"""Table schemas and column constraints for a lending library.

Parquet does not enforce these constraints. They are declared once, here, and drive both the validation
of incoming requests and the audits of stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FEE = DecimalType(5, 2)
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)

# Static lookup codes: item statuses, item types and repayment methods.
AVAILABLE, ON_LOAN, OVERDUE, LOST = 1, 2, 3, 4
CASH, CARD = 1, 2
ITEM_STATUSES = {
    AVAILABLE: "Available",
    ON_LOAN: "On Loan",
    OVERDUE: "Overdue",
    LOST: "Lost/Removed",
}
ITEM_TYPES = {1: "Book", 2: "Journal", 3: "DVD", 4: "Other Media"}
REPAYMENT_METHODS = {CASH: "Cash", CARD: "Card"}
CODES = {
    "item_statuses": ITEM_STATUSES,
    "item_types": ITEM_TYPES,
    "repayment_methods": REPAYMENT_METHODS,
}

# LIKE pattern for an email address: text, "@", text, ".", text.
EMAIL_PATTERN = "%_@_%._%"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``shape`` is a LIKE pattern; ``parent`` is the table a foreign key references.

    ``widens_to`` is a wider type that is also accepted, because computed values can overflow the declared type.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    shape: str | None = None
    unique: bool = False
    parent: str | None = None
    default: object = None
    widens_to: DataType | None = None


@dataclass(frozen=True)
class Table:
    """A named table schema. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """The non-key fields, which an insert request supplies."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


MEMBER_FIELDS = (
    Field("first_name", TEXT, max_length=50),
    Field("last_name", TEXT, max_length=50),
    Field("address1", TEXT, max_length=100),
    Field("address2", TEXT, max_length=100),
    Field("post_code", TEXT, max_length=20),
    Field("dob", DATE),
    Field(
        "email", TEXT, required=False, max_length=100, shape=EMAIL_PATTERN, unique=True
    ),
    Field("telephone", TEXT, required=False, max_length=20),
    Field("username", TEXT, max_length=20),
    Field("password", TEXT, max_length=20),
    Field("date_joined", DATE),
    Field("date_left", DATE, required=False),
)

MEMBERS = Table("members", (Field("member_id", ID), *MEMBER_FIELDS))

ARCHIVED_MEMBERS = Table("archived_members", MEMBERS.fields)

CATALOG_ITEMS = Table(
    "catalog_items",
    (
        Field("item_id", ID),
        Field("item_title", TEXT, max_length=200),
        Field("item_type_id", INT, parent="item_types"),
        Field("author", TEXT, max_length=100),
        Field("year_of_publication", INT),
        Field("date_added", DATE),
        Field("isbn", TEXT, required=False, max_length=20),
        Field("item_status_id", INT, parent="item_statuses"),
        Field("date_removed", DATE, required=False),
    ),
)

LOANS = Table(
    "loans",
    (
        Field("loan_id", ID),
        Field("member_id", ID, parent="members"),
        Field("item_id", ID, parent="catalog_items"),
        Field("date_taken_out", DATE),
        Field("due_date", DATE),
        Field("date_returned", DATE, required=False),
        Field("overdue_fee", FEE, required=False, default=Decimal(0)),
    ),
)

OVERDUE_FINES = Table(
    "overdue_fines",
    (
        Field("overdue_fine_id", ID),
        Field("loan_id", ID, parent="loans"),
        Field("member_id", ID, parent="members"),
        Field("overdue_fine", AMOUNT),
        Field("amount_repaid", AMOUNT, widens_to=TOTAL),
        Field("outstanding_balance", AMOUNT, widens_to=TOTAL),
    ),
)

REPAYMENTS = Table(
    "repayments",
    (
        Field("repayment_id", ID),
        Field("member_id", ID, parent="members"),
        Field("overdue_fine_id", ID, parent="overdue_fines"),
        Field("amount_repaid", AMOUNT),
        Field("repayment_date", DATE),
        Field("repayment_method_id", INT, parent="repayment_methods"),
    ),
)

CODE_TABLES = (
    Table("item_statuses", (Field("item_status_id", INT), Field("item_status", TEXT))),
    Table("item_types", (Field("item_type_id", INT), Field("item_type", TEXT))),
    Table(
        "repayment_methods",
        (Field("repayment_method_id", INT), Field("repayment_method", TEXT)),
    ),
)

SEARCH_TERMS = Table(
    "search_terms", (Field("term_id", ID), Field("term", TEXT, required=False))
)


def _define_feed(name: str, *fields: Field) -> Table:
    """Define a request feed. ``seq`` is the arrival order; rows with the same ``seq`` are redelivered duplicates."""
    return Table(
        name, (Field("seq", ID), Field("requested_at", TimestampNTZType()), *fields)
    )


ITEM_REQUESTS = _define_feed(
    "item_requests",
    *(replace(field, type=TEXT) for field in CATALOG_ITEMS.value_fields),
)

MEMBER_REQUESTS = _define_feed(
    "member_requests", Field("request_kind", TEXT), *MEMBERS.fields
)

CHECKOUT_REQUESTS = _define_feed(
    "checkout_requests",
    *(field for field in LOANS.value_fields if field.name != "overdue_fee"),
)

RETURN_REQUESTS = _define_feed(
    "return_requests",
    Field("loan_id", ID, parent="loans"),
    Field("date_returned", DATE),
)

PAYMENT_REQUESTS = _define_feed(
    "payment_requests",
    *(
        replace(field, type=DecimalType(14, 2)) if field.type == AMOUNT else field
        for field in REPAYMENTS.value_fields
    ),
)

STORED_TABLES = (
    MEMBERS,
    ARCHIVED_MEMBERS,
    CATALOG_ITEMS,
    LOANS,
    OVERDUE_FINES,
    REPAYMENTS,
)
FEEDS = (
    ITEM_REQUESTS,
    MEMBER_REQUESTS,
    CHECKOUT_REQUESTS,
    RETURN_REQUESTS,
    PAYMENT_REQUESTS,
)
TABLES = {
    table.name: table for table in (*STORED_TABLES, *CODE_TABLES, *FEEDS, SEARCH_TERMS)
}
