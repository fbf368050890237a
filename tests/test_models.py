"""Evaluate the models on holdout data and check for data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from loanshelf.plans import march_2023, predicting
from tests import rows
from tests.brute_force import folded
from tests.rows import collect_dicts, connect_duckdb, tuples


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


def run_evaluation_query(data_dir: str, result_df, query: str) -> pd.DataFrame:
    """Run a DuckDB query over the input tables and the model output, which is registered as ``result``."""
    return (
        connect_duckdb(data_dir).register("result", result_df.toArrow()).sql(query).df()
    )


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    num_positives = predictions.outcome.sum()
    rank_sum = predictions.probability.rank()[predictions.outcome].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(predictions) - num_positives)
    )


def test_late_return_risk_meets_auc_threshold(spark, sample):
    predictions = run_evaluation_query(
        sample,
        march_2023.late_return_risk(spark, sample),
        """
        SELECT late_probability AS probability, coalesce(date_returned > due_date, true) AS outcome
        FROM result JOIN loans USING (loan_id) WHERE due_date < DATE '2023-03-01'
        """,
    )
    assert len(predictions) >= 2_000 and compute_roc_auc(predictions) >= 0.67


def test_late_return_risk_scores_all_new_loans_without_data_leakage(
    spark, awkward, awkward_dir, folder
):
    cutoff = march_2023.RISK_CUTOFF
    altered_tables = {
        "loans": [
            (
                {**loan, "date_returned": None, "overdue_fee": None}
                if max(loan["date_taken_out"], loan["due_date"]) >= cutoff
                else loan
            )
            for loan in awkward["loans"]
        ],
        "catalog_items": [
            {**item, "item_status_id": 3} for item in awkward["catalog_items"]
        ],
    }
    probabilities, altered_probabilities = (
        dict(
            tuples(
                march_2023.late_return_risk(spark, data_dir),
                "loan_id",
                "late_probability",
            )
        )
        for data_dir in (awkward_dir, folder(**{**awkward, **altered_tables}))
    )
    assert set(probabilities) == {
        loan["loan_id"] for loan in awkward["loans"] if loan["date_taken_out"] >= cutoff
    }
    assert all(0 < probability < 1 for probability in probabilities.values())
    assert altered_probabilities == pytest.approx(probabilities)


def test_late_return_risk_defaults_to_50_percent_without_training_data(spark, folder):
    assert tuples(march_2023.late_return_risk(spark, folder(loans=[rows.loan(1)]))) == [
        (1, 1, 0.5)
    ]


def test_payment_likelihood_meets_auc_threshold(spark, sample):
    predictions = run_evaluation_query(
        sample,
        march_2023.fine_payment_likelihood(spark, sample),
        """
        SELECT pay_probability AS probability, EXISTS (
            FROM repayments r
            WHERE r.overdue_fine_id = f.overdue_fine_id AND r.amount_repaid > 0 AND repayment_date <= date_returned + 30
        ) AS outcome
        FROM result JOIN overdue_fines f USING (overdue_fine_id) JOIN loans USING (loan_id)
        WHERE date_returned <= DATE '2023-01-29'
        """,
    )
    assert len(predictions) >= 900 and compute_roc_auc(predictions) >= 0.65


def test_payment_likelihood_ignores_balances_and_post_cutoff_payments(
    spark, awkward, awkward_dir, folder
):
    cutoff = march_2023.RISK_CUTOFF
    altered_tables = {
        "overdue_fines": [
            {**fine, "amount_repaid": 7, "outstanding_balance": 7}
            for fine in awkward["overdue_fines"]
        ],
        "repayments": [
            payment
            for payment in awkward["repayments"]
            if payment["repayment_date"] < cutoff
        ],
    }
    probabilities, altered_probabilities = (
        dict(
            tuples(
                march_2023.fine_payment_likelihood(spark, data_dir),
                "overdue_fine_id",
                "pay_probability",
            )
        )
        for data_dir in (awkward_dir, folder(**{**awkward, **altered_tables}))
    )
    holdout_loan_ids = {
        loan["loan_id"]
        for loan in awkward["loans"]
        if loan["date_returned"] and loan["date_returned"] >= cutoff
    }
    assert set(probabilities) == {
        fine["overdue_fine_id"]
        for fine in awkward["overdue_fines"]
        if fine["loan_id"] in holdout_loan_ids
    }
    assert probabilities and all(
        0 < probability < 1 for probability in probabilities.values()
    )
    assert altered_probabilities == pytest.approx(probabilities)


def test_forecast_outperforms_recent_mean_baseline(spark, sample):
    errors = run_evaluation_query(
        sample,
        march_2023.loan_demand_forecast(spark, sample),
        """
        WITH recent AS (
            SELECT item_type_id, count(*) / 28 AS mean_loans
            FROM loans JOIN catalog_items USING (item_id)
            WHERE date_taken_out BETWEEN DATE '2023-01-04' AND DATE '2023-01-31'
            GROUP BY ALL
        )
        SELECT abs(forecast_loans - actual_loans) AS model, abs(mean_loans - actual_loans) AS naive, actual_loans, (
            SELECT count(*) FROM loans JOIN catalog_items i USING (item_id)
            WHERE i.item_type_id = result.item_type_id AND date_taken_out = loan_date
        ) AS counted
        FROM result JOIN recent USING (item_type_id)
        """,
    )
    assert len(errors) == 112 and (errors.actual_loans == errors.counted).all()
    assert errors.model.sum() <= 0.85 * errors.naive.sum()


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark, folder):
    start = march_2023.FORECAST_START
    weekly_dates = [start - timedelta(weeks=weeks) for weeks in range(1, 60)] * 2
    loans = [
        rows.loan(loan_id, date_taken_out=checkout_date)
        for loan_id, checkout_date in enumerate(
            [*weekly_dates, *[start + timedelta(1)] * 50]
        )
    ]
    forecast = collect_dicts(
        march_2023.loan_demand_forecast(
            spark, folder(catalog_items=[rows.item(1)], loans=loans)
        )
    )
    assert len(forecast) == 112
    for row in forecast:
        matches_weekly_pattern = (
            row["item_type_id"] == 1 and row["loan_date"].weekday() == start.weekday()
        )
        assert row["forecast_loans"] == pytest.approx(
            2 if matches_weekly_pattern else 0
        )


def test_very_old_loan_still_contributes_to_forecast(spark, folder):
    start = march_2023.FORECAST_START
    loans = [
        rows.loan(1, 1, 1, date_taken_out=start - timedelta(7)),
        rows.loan(2, 1, 2, date_taken_out="2018-01-03"),
    ]
    data_dir = folder(
        catalog_items=[rows.item(1), rows.item(2, item_type_id=2)], loans=loans
    )
    forecast_df = march_2023.loan_demand_forecast(spark, data_dir).where(
        f"loan_date = '{start}'"
    )
    forecast_by_type = dict(tuples(forecast_df, "item_type_id", "forecast_loans"))
    assert forecast_by_type[1] > forecast_by_type[2] > forecast_by_type[3] == 0


def test_recommendations_outperform_popularity_baseline(spark, sample):
    hits = run_evaluation_query(
        sample,
        march_2023.recommend_authors(spark, sample),
        """
        WITH borrowed AS (
            SELECT DISTINCT
                member_id, lower(rtrim(author, ' ')) AS author, date_taken_out < DATE '2022-12-01' AS is_past
            FROM loans JOIN catalog_items USING (item_id) SEMI JOIN members USING (member_id)
        ), past AS (FROM borrowed WHERE is_past), later AS (FROM borrowed WHERE NOT is_past), popular AS (
            SELECT member_id, author
            FROM (SELECT DISTINCT member_id FROM past)
            CROSS JOIN (SELECT author, count(*) AS readers FROM past GROUP BY ALL)
            ANTI JOIN past USING (member_id, author)
            QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY readers DESC, author) <= 10
        )
        SELECT
            (SELECT count(*) FROM result JOIN later USING (member_id, author)) AS model,
            (SELECT count(*) FROM popular JOIN later USING (member_id, author)) AS naive
        """,
    )
    assert hits.model[0] >= 2 * hits.naive[0] > 0


def test_recommends_up_to_ten_unread_authors_per_borrower(
    spark, awkward, awkward_dir, folder
):
    training_loans = [
        loan
        for loan in awkward["loans"]
        if loan["date_taken_out"] < march_2023.TASTE_CUTOFF
    ]
    rare_author_loans = [
        rows.loan(900 + i, 60 - i, 100 + i, date_taken_out="2022-01-01")
        for i in range(7)
    ]
    items = [
        *awkward["catalog_items"],
        *(rows.item(100 + i, author=f"Rare {i}") for i in range(7)),
    ]
    author_by_item = {item["item_id"]: folded(item["author"]) for item in items}
    authors_by_member = {member["member_id"]: set() for member in awkward["members"]}
    for loan in training_loans + rare_author_loans:
        if loan["member_id"] in authors_by_member and loan["item_id"] in author_by_item:
            authors_by_member[loan["member_id"]].add(author_by_item[loan["item_id"]])
    known_authors = set().union(*authors_by_member.values())

    recommendations, training_only_recommendations = (
        sorted(
            tuples(
                march_2023.recommend_authors(
                    spark,
                    folder(
                        members=awkward["members"], catalog_items=items, loans=loans
                    ),
                )
            )
        )
        for loans in (
            awkward["loans"] + rare_author_loans,
            training_loans + rare_author_loans,
        )
    )
    assert recommendations == training_only_recommendations
    for member_id, read_authors in authors_by_member.items():
        rank_by_author = {
            author: rank for key, rank, author in recommendations if key == member_id
        }
        assert set(rank_by_author) <= known_authors - read_authors
        assert list(rank_by_author.values()) == (
            list(range(1, min(10, len(known_authors - read_authors)) + 1))
            if read_authors
            else []
        )


def test_segments_have_low_inertia_and_stable_assignments(spark, sample):
    members = run_evaluation_query(
        sample,
        predicting.member_segments(spark, sample),
        """
        SELECT * FROM result NATURAL FULL JOIN (
            SELECT
                member_id,
                count(*) AS total_loans,
                count(*) FILTER (date_returned > due_date) AS late_returns,
                (SELECT max(date_taken_out) FROM loans) - max(date_taken_out) AS days_idle
            FROM loans SEMI JOIN members USING (member_id) GROUP BY member_id
        )
        """,
    )
    assert members.member_id.is_unique and set(members.segment) == {1, 2, 3, 4, 5}
    features = np.column_stack(
        [
            np.log(members.total_loans),
            members.late_returns / members.total_loans,
            np.log1p(members.days_idle),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = members.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_segments_handle_identical_members_and_empty_input(spark, folder):
    data_dir = folder(
        members=[rows.member(1), rows.member(2), rows.member(3)],
        loans=[rows.loan(1, 1), rows.loan(2, 2)],
    )
    assert tuples(predicting.member_segments(spark, data_dir)) == [
        (1, 1, 0, 0, 1),
        (2, 1, 0, 0, 1),
    ]
    assert predicting.member_segments(spark, folder()).isEmpty()
