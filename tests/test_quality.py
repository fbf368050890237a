"""Tests for the data quality checks, using tables with more violations than typical input."""

import random
from collections import Counter

import pytest

from loanshelf.plans import auditing
from tests import rows
from tests.brute_force import (
    NULLABLE_COLUMNS,
    STORED_TABLE_NAMES,
    folded,
    is_malformed,
    is_too_long,
)
from tests.rows import to_multiset, collect_dicts, run_reference_sql

FOREIGN_KEY_TABLES = {
    "member_id": "members",
    "item_id": "catalog_items",
    "loan_id": "loans",
    "overdue_fine_id": "overdue_fines",
}
VALID_CODES = {
    "item_type_id": {1, 2, 3, 4},
    "item_status_id": {1, 2, 3, 4},
    "repayment_method_id": {1, 2},
}


@pytest.fixture(scope="module")
def broken(awkward):
    """Add an exact duplicate, a distinct row with a duplicate key, and an all-null row to every stored table."""
    tables = dict(awkward)
    for name in STORED_TABLE_NAMES:
        first, second = awkward[name][:2]
        primary_key = next(iter(first))
        tables[name] = [
            *awkward[name],
            first,
            {**first, primary_key: second[primary_key]},
            dict.fromkeys(first),
        ]
    return tables


@pytest.fixture(scope="module")
def broken_dir(broken, tmp_path_factory):
    return rows.write_tables(tmp_path_factory.mktemp("broken"), **broken)


def find_violations(tables, table_name):
    table = tables[table_name]
    primary_key, *_ = table[0]
    for column in table[0]:
        values = [row[column] for row in table]
        if column == primary_key:
            yield "primary_key", column, sum(
                n for value, n in Counter(values).items() if n > 1 or value is None
            )
        elif column.endswith("_id"):
            valid_ids = VALID_CODES.get(column) or {
                row[column] for row in tables[FOREIGN_KEY_TABLES[column]]
            }
            yield "reference", column, sum(
                value is not None and value not in valid_ids for value in values
            )
        if column not in NULLABLE_COLUMNS:
            yield "not_null", column, values.count(None)
        if any(isinstance(value, str) for value in values) or column == "isbn":
            yield "length", column, sum(is_too_long(column, value) for value in values)
        if column == "email":
            yield "format", column, sum(map(is_malformed, values))
            yield "unique", column, sum(
                n for n in Counter(map(folded, values)).values() if n > 1
            )


def test_audit_counts_violations_for_every_constraint(spark, broken, broken_dir):
    expected = [
        (name, *violation)
        for name in STORED_TABLE_NAMES
        for violation in find_violations(broken, name)
    ]
    assert sorted(rows.tuples(auditing.audit_constraints(spark, broken_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("check", ["check_primary_keys", "check_not_null"])
def test_null_and_duplicate_keys_are_reported(spark, broken_dir, check):
    violations = collect_dicts(getattr(auditing, check)(spark, broken_dir))
    assert to_multiset(violations) == to_multiset(
        run_reference_sql(check, broken_dir).to_pylist()
    )
    assert {row["table_name"] for row in violations if row["row_key"] is None} >= set(
        STORED_TABLE_NAMES
    )


def test_clean_tables_have_no_duplicate_keys(spark, folder):
    assert auditing.check_primary_keys(
        spark, folder(members=[rows.member(1), rows.member(2)])
    ).isEmpty()


def test_null_emails_can_be_treated_as_distinct(spark, folder):
    data_dir = folder(members=[rows.member(1, email=None), rows.member(2, email=None)])
    assert rows.collect_column(
        auditing.check_unique_email(spark, data_dir), "group_size"
    ) == [2, 2]
    assert auditing.check_unique_email(spark, data_dir, nulls_distinct=True).isEmpty()


def test_profile_counts_rows_and_nulls_of_tables_and_feeds(spark, broken, broken_dir):
    profile = collect_dicts(auditing.profile_inputs(spark, broken_dir))
    assert {row["table_name"] for row in profile} == set(broken) - {"search_terms"}
    for row in profile:
        values = [record[row["column_name"]] for record in broken[row["table_name"]]]
        assert (row["row_count"], row["null_count"]) == (
            len(values),
            values.count(None),
        )


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(first, second)) == 1
    return any(
        longer[:position] + longer[position + 1 :] == shorter
        for position in range(len(longer))
    )


def test_finds_near_duplicates_among_many_similar_titles_by_same_author(spark, folder):
    rng = random.Random(3)
    catalog_titles, requested_titles = (
        ["".join(rng.choices("aé📗", k=rng.randint(0, 7))) for _ in range(300)]
        for _ in range(2)
    )
    data_dir = folder(
        catalog_items=[
            rows.item(key, item_title=title) for key, title in enumerate(catalog_titles)
        ],
        item_requests=[
            rows.acquisition_request(seq, title)
            for seq, title in enumerate(requested_titles)
        ],
    )
    expected = []
    for seq, title in enumerate(requested_titles):
        matching_ids = [
            key
            for key, candidate in enumerate(catalog_titles)
            if is_one_edit_apart(title, candidate)
        ]
        if matching_ids and title not in catalog_titles:
            expected.append(
                (
                    seq,
                    title,
                    matching_ids[0],
                    catalog_titles[matching_ids[0]],
                    len(matching_ids),
                )
            )
    assert len(expected) > 50
    assert (
        rows.tuples(auditing.near_duplicate_item_requests(spark, data_dir)) == expected
    )
