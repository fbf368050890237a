"""Test the graph analyses against brute-force implementations and the approximate aggregates against exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from loanshelf.plans import reporting
from tests import rows
from tests.brute_force import folded, is_malformed
from tests.rows import to_multiset, collect_dicts, connect_duckdb, tuples


def are_linked(left: dict, right: dict) -> bool:
    def matches_on(column):
        return bool(folded(left[column])) and folded(left[column]) == folded(
            right[column]
        )

    return (
        (
            matches_on("email")
            and not is_malformed(left["email"])
            and not is_malformed(right["email"])
        )
        or (
            matches_on("telephone")
            and any(digit in left["telephone"] for digit in "123456789")
        )
        or (matches_on("address1") and matches_on("post_code"))
    )


def test_linked_accounts(spark, awkward, awkward_dir):
    groups = {
        member["member_id"]: {member["member_id"]} for member in awkward["members"]
    }
    for left, right in combinations(awkward["members"], 2):
        if are_linked(left, right):
            merged = groups[left["member_id"]] | groups[right["member_id"]]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        {
            "member_id": member_id,
            "group_id": min(group),
            "group_size": len(group),
            "group_balance": sum(
                fine["outstanding_balance"]
                for fine in awkward["overdue_fines"]
                if fine["member_id"] in group
            ),
        }
        for member_id, group in groups.items()
    ]
    assert len({row["group_size"] for row in expected}) > 2
    assert to_multiset(
        reporting.linked_member_accounts(spark, awkward_dir)
    ) == to_multiset(expected)


def test_unlinked_accounts_form_singleton_groups(spark, folder):
    accounts = reporting.linked_member_accounts(
        spark, folder(members=[rows.member(1), rows.member(2)])
    )
    assert tuples(accounts) == [(1, 1, 1, 0), (2, 2, 1, 0)]


def test_author_rank(spark, awkward, folder):
    """Check PageRank on the fixture rows plus a dangling node (no outgoing edges) and an isolated node."""
    items = [
        *awkward["catalog_items"],
        rows.item(100, author="Dead End"),
        rows.item(101, author="Alone"),
    ]
    loans = [
        *awkward["loans"],
        rows.loan(900, 3, 100, date_taken_out="2024-01-01"),
        rows.loan(901, 99, 101),
    ]
    author_by_item = {item["item_id"]: folded(item["author"]) for item in items}
    histories = defaultdict(list)
    for loan in sorted(
        loans, key=lambda loan: (loan["date_taken_out"], loan["loan_id"])
    ):
        if loan["item_id"] in author_by_item:
            histories[loan["member_id"]].append(author_by_item[loan["item_id"]])
    weights = Counter(
        edge
        for history in histories.values()
        for edge in set(zip(history, history[1:]))
        if edge[0] != edge[1]
    )
    authors = {author for history in histories.values() for author in history}

    def transition_probability(source, target):
        out_weight = sum(weights[source, author] for author in authors)
        return weights[source, target] / out_weight if out_weight else 1 / len(authors)

    scores = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(15):
        scores = {
            target: 0.15 / len(authors)
            + 0.85
            * sum(
                scores[source] * transition_probability(source, target)
                for source in authors
            )
            for target in authors
        }
    ranked = reporting.author_rank(spark, folder(catalog_items=items, loans=loans))
    assert dict(tuples(ranked)) == pytest.approx(scores, rel=1e-12)


def test_borrower_estimates_are_within_five_percent(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    exact = connect_duckdb(input_dir).sql("""
        WITH active AS (
            SELECT date_trunc('month', date_taken_out)::DATE AS m, member_id, count(*) AS n FROM loans GROUP BY ALL
        )
        SELECT m, sum(n), count(*), (
            SELECT count(DISTINCT member_id) FROM active WHERE m BETWEEN own.m - INTERVAL 11 MONTH AND own.m
        )
        FROM active own GROUP BY m ORDER BY m
        """)
    estimates = tuples(reporting.approx_active_borrowers(spark, input_dir))
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_trailing_year_window_uses_calendar_months_not_row_offsets(spark, folder):
    dates = ["2021-01-31", "2021-12-01", "2022-01-01"]
    loans = [
        rows.loan(key, member_id=key, date_taken_out=taken_out)
        for key, taken_out in enumerate(dates)
    ]
    estimates = reporting.approx_active_borrowers(spark, folder(loans=loans))
    assert rows.collect_column(estimates, "borrowers_12_months") == [1, 2, 2]


@pytest.mark.parametrize("size", ["awkward", "sf0.1"])
def test_loan_length_quantiles_are_within_rank_tolerance(
    spark, test_data, awkward_dir, size
):
    input_dir = awkward_dir if size == "awkward" else str(test_data / size)
    groups = connect_duckdb(input_dir).sql("""
        SELECT item_type_id, year(date_taken_out), list_sort(list(date_returned - date_taken_out))
        FROM loans JOIN catalog_items USING (item_id)
        WHERE date_returned >= date_taken_out AND item_type_id BETWEEN 1 AND 4
        GROUP BY ALL
        """)
    lengths = {(item_type, year): days for item_type, year, days in groups.fetchall()}
    estimates = collect_dicts(reporting.approx_loan_length_quantiles(spark, input_dir))
    assert len(estimates) == len(lengths)
    for row in estimates:
        days = lengths[row["item_type_id"], row["loan_year"]]
        assert row["returned_loans"] == len(days)
        for column, quantile in {
            "p50_days": 0.5,
            "p90_days": 0.9,
            "p99_days": 0.99,
        }.items():
            rank_tolerance = 0.002 * len(days) + 1
            assert row[column] in {
                length
                for rank, length in enumerate(days, 1)
                if abs(rank - quantile * len(days)) <= rank_tolerance
            }
