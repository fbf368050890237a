"""Generate a small random library dataset full of edge cases. All data, including the invalid values, is synthetic.

Ids, emails, titles and dates are drawn from small pools, so that requests conflict, rows fall on report boundaries, and
requests reference members, items, loans and fines that only earlier requests create. The data is skewed: one member and
one item account for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from loanshelf.functions.dates import BLANK_DATE
from tests import rows

TITLES = [
    *(
        "Lantern",
        "Lanterns",
        "lantern ",
        "Lintern",
        "Lanntern",
        "antern",
        "Lnatern",
        "L\nntern",
        "L📗ntern",
    ),
    *(
        "Map of Rivers",
        "MAP OF RIVERS  ",
        " Map of Rivers",
        "Roof",
        "Café",
        "CAFÉ",
        "Cafe",
        "100% [draft]_a\\b",
    ),
    *("", "a", "aa", "灯台", "灯苔", "x" * 200, "x" * 201),
]
AUTHORS = [
    "Various",
    "VARIOUS ",
    "various",
    "Øsk",
    "øsk  ",
    " Øsk",
    "Zed",
    "Émile",
    "",
    "a" * 101,
]
TERMS = [
    *(
        "of",
        "OF",
        "",
        None,
        "%",
        "_",
        "%%",
        "l_ntern",
        "l%n",
        "caf[eé]",
        "CAFÉ",
        "[^a-z]",
        "100[%]",
        "[[]dra",
        "]_",
    ),
    *(
        "a\\b",
        "[unclosed",
        "[]",
        "rivers  ",
        "📗",
        "灯_",
        "[z-a]",
        "%lant%",
        "x" * 201,
        "map%of%rivers",
        "an[n-t]",
    ),
]
NUMBERS = [
    "1",
    "2",
    " 3 ",
    "+4",
    "0004",
    "0",
    "5",
    "-1",
    "",
    "1.0",
    "\t1",
    "1\n",
    "١",
    "2147483648",
    "-2147483648",
]
DATE_TEXTS = [
    " 2023-03-02 ",
    "2024-02-29",
    "2023-02-29",
    "2023-3-1",
    "2023-03-01T10",
    "",
    "today",
    "0001-01-01",
]
AMOUNTS = ["0.10", "0.20", "0.30", "1.00", "0.00", "-0.10"]
HUGE_AMOUNTS = ["99999999.99", "-99999999.99", "100000000.00", "-100000000.00"]


class _RandomDataGenerator(random.Random):
    def sometimes(self, probability: float, value, default=None):
        return value if self.random() < probability else default

    def hot_id(self, hot_key: int, max_id: int) -> int:
        return self.sometimes(0.3, hot_key, self.randint(1, max_id))

    def near(self, base_date: date | str, max_offset_days: int) -> date:
        return (
            rows.day(base_date) if isinstance(base_date, str) else base_date
        ) + timedelta(self.randint(-max_offset_days, max_offset_days))

    def email(self) -> str | None:
        address = f"é{self.randint(1, 70)}@example.org"
        edge_case = self.choice(
            [
                None,
                None,
                "",
                "a@b",
                "@b.c",
                "a@.c",
                "a@b.c\n",
                f" {address}",
                "x" * 97 + "@b.c",
            ]
        )
        return self.sometimes(
            0.15, edge_case, self.choice([address, address.upper(), f"{address} "])
        )

    def member_fields(self) -> dict:
        return {
            "first_name": self.sometimes(
                0.1,
                self.choice(["", " Ann ", "📗" * 50, "n" * 51]),
                self.choice(["Ann", "ANN"]),
            ),
            "address1": self.sometimes(0.1, " ", f"{self.randint(1, 90)} Test Street"),
            "post_code": self.choice(["T1", "t1 ", "T2", ""]),
            "dob": self.near("1980-01-01", 9000),
            "email": self.email(),
            "telephone": self.choice(
                [
                    None,
                    "",
                    "000 000",
                    f"555 {self.randint(1, 20)}",
                    f"555 {self.randint(1, 20)} ",
                ]
            ),
            "password": self.sometimes(0.05, "p" * 21, f"made-up-{self.randint(1, 2)}"),
            "date_joined": self.near("2022-06-01", 400),
            "date_left": self.sometimes(0.2, self.near("2022-10-01", 400)),
        }

    def with_gaps(self, row: dict) -> dict:
        required_columns = ("seq", "requested_at", "request_kind")
        return {
            name: (
                value
                if name in required_columns
                else self.sometimes(0.015, None, value)
            )
            for name, value in row.items()
        }


def _random_item(dice: _RandomDataGenerator, item_id: int) -> dict:
    return rows.item(
        item_id,
        item_title=dice.choice(TITLES),
        author=dice.choice(AUTHORS),
        item_type_id=dice.choice([1, 1, 2, 3, 4, 4, 0, 9]) if item_id != 2 else 1,
        item_status_id=dice.choice([1, 1, 1, 1, 2, 3, 4, 7]),
        year_of_publication=dice.randint(1998, 2001),
        date_added=dice.near("2021-12-01", 500),
        date_removed=dice.sometimes(0.2, dice.near("2022-07-01", 300)),
    )


def _random_loan(dice: _RandomDataGenerator, loan_id: int) -> dict:
    date_taken_out = dice.choice(
        [dice.near("2023-02-19", 6), dice.near("2022-05-01", 280)]
    )
    due_date = dice.sometimes(
        0.03, BLANK_DATE, date_taken_out + timedelta(dice.choice([-2, 7, 14, 21]))
    )
    date_returned = dice.sometimes(
        0.04, BLANK_DATE, date_taken_out + timedelta(dice.randint(-2, 30))
    )
    return rows.loan(
        loan_id,
        dice.sometimes(0.02, dice.randint(60, 70), dice.hot_id(3, 20)),
        dice.hot_id(2, 56),
        date_taken_out=date_taken_out,
        due_date=due_date,
        date_returned=dice.sometimes(0.4, None, date_returned),
        overdue_fee=dice.choice([None, "0", "0", "0.10", "0.70"]),
    )


def _random_fine(dice: _RandomDataGenerator, fine_id: int) -> dict:
    amounts = {
        name: dice.choice(AMOUNTS)
        for name in ("overdue_fine", "amount_repaid", "outstanding_balance")
    }
    return rows.fine(fine_id, dice.hot_id(5, 230), dice.hot_id(3, 22), **amounts)


def _random_payment_fields(dice: _RandomDataGenerator, max_member_id: int) -> dict:
    return {
        "member_id": dice.hot_id(3, max_member_id),
        "overdue_fine_id": dice.hot_id(4, 95),
        "amount_repaid": dice.choice(AMOUNTS),
        "repayment_date": dice.choice(
            [rows.day("2023-01-01"), dice.near("2022-12-01", 120)]
        ),
        "repayment_method_id": dice.choice([1, 1, 1, 2, 2, 2, 3]),
    }


def _random_acquisition_request(dice: _RandomDataGenerator, seq: int) -> dict:
    return rows.acquisition_request(
        seq,
        dice.choice(TITLES),
        author=dice.choice(AUTHORS),
        **{
            name: dice.sometimes(0.2, dice.choice(NUMBERS), "1")
            for name in ("item_type_id", "item_status_id")
        },
        year_of_publication=dice.sometimes(0.2, dice.choice(NUMBERS), "1999"),
        date_added=dice.sometimes(0.2, dice.choice(DATE_TEXTS), "2023-03-01"),
        date_removed=dice.sometimes(0.1, dice.choice(DATE_TEXTS)),
        isbn=dice.sometimes(0.2, dice.choice(["9" * 20, "9" * 21])),
    )


def _random_member_request(dice: _RandomDataGenerator, seq: int) -> dict:
    fields = dice.member_fields()
    patch_fields = {
        name: value
        for name, value in fields.items()
        if dice.random() < (0.6 if name == "email" else 0.25)
    }
    registration = {
        **rows.registration(seq, **fields, username="newcomer"),
        "member_id": dice.sometimes(0.1, 3),
    }
    patch = rows.member_update_request(seq, dice.hot_id(3, 75), **patch_fields)
    return dice.choice(
        [
            registration,
            patch,
            patch,
            rows.member_removal_request(seq, dice.randint(15, 75)),
        ]
    )


def _random_checkout_request(dice: _RandomDataGenerator, seq: int) -> dict:
    member_id = dice.sometimes(0.3, dice.randint(20, 75), dice.hot_id(3, 20))
    dates = {
        "due_date": dice.near("2023-03-10", 5),
        "date_returned": dice.sometimes(0.15, dice.near("2023-03-12", 5)),
    }
    return rows.checkout_request(seq, member_id, dice.hot_id(2, 62), **dates)


def _random_return_request(dice: _RandomDataGenerator, seq: int) -> dict:
    boundary_dates = [
        BLANK_DATE,
        BLANK_DATE + timedelta(9_999),
        BLANK_DATE + timedelta(10_000),
        rows.day("2203-03-01"),
    ]
    loan_id = dice.sometimes(
        0.3, dice.randint(221, 250), dice.sometimes(0.15, 5, dice.randint(1, 110))
    )
    return rows.return_request(
        seq,
        loan_id,
        dice.sometimes(
            0.2, dice.choice([BLANK_DATE, *boundary_dates]), dice.near("2023-03-08", 12)
        ),
    )


def _random_payment_request(dice: _RandomDataGenerator, seq: int) -> dict:
    fields = _random_payment_fields(dice, dice.choice([20, 75]))
    amount = dice.sometimes(0.1, dice.choice(HUGE_AMOUNTS), fields["amount_repaid"])
    return rows.request_row(
        "payment_requests", seq, **{**fields, "amount_repaid": amount}
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)

    def sample_ids(max_id: int) -> list[int]:
        return [
            key
            for key in range(1, max_id + 1)
            if key <= 5 or key == max_id or rng.random() < 0.9
        ]

    def generate_feed(build_request, count: int) -> list[dict]:
        """Return shuffled requests with some duplicates. Seqs are sparse, partly negative and overlap across feeds."""
        requests = [
            rng.with_gaps(build_request(rng, step * 10**13))
            for step in rng.sample(range(-100, 900), count)
        ]
        for request in requests:
            request["requested_at"] = datetime(2023, 3, 25, 22) + timedelta(
                seconds=rng.randint(0, 30_000)
            )
        requests += rng.choices(requests, k=count // 10)
        return rng.sample(requests, len(requests))

    return {
        "members": [rows.member(key, **rng.member_fields()) for key in sample_ids(60)],
        "archived_members": [
            rows.member(key, **rng.member_fields())
            for key in [*rng.sample(range(20, 60), 6), 62]
        ],
        "catalog_items": [_random_item(rng, key) for key in sample_ids(50)],
        "loans": [_random_loan(rng, key) for key in sample_ids(220)],
        "overdue_fines": [_random_fine(rng, key) for key in sample_ids(70)],
        "repayments": [
            rows.make_row(
                "repayments", repayment_id=key, **_random_payment_fields(rng, 24)
            )
            for key in sample_ids(120)
        ],
        "item_requests": generate_feed(_random_acquisition_request, 90),
        "member_requests": generate_feed(_random_member_request, 240),
        "checkout_requests": generate_feed(_random_checkout_request, 180),
        "return_requests": generate_feed(_random_return_request, 200),
        "payment_requests": generate_feed(_random_payment_request, 120),
        "search_terms": [
            {"term_id": term_id, "term": term}
            for term_id, term in enumerate([*TERMS, "of"], start=1)
        ],
    }
