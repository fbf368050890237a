from datetime import date, timedelta
from decimal import Decimal

import pytest

from loanshelf.cli import build_parser, main
from tests import rows
from tests.rows import tuples


def test_options_are_parsed_into_typed_parameters():
    parse = build_parser().parse_args
    assert parse(["overdue_loans", "in", "--as-of", "now"]).as_of is None
    assert parse(
        ["remove_members", "in", "--root", "db", "--run-date", "2024-05-06"]
    ).run_date == date(2024, 5, 6)
    assert (
        parse(["loans_due_soon", "in", "--no-include-overdue"]).include_overdue is False
    )
    assert parse(
        ["load_loan_files", "in", "--root", "db", "--paths", "a", "b"]
    ).paths == ["a", "b"]


def test_reports_default_to_current_time(spark, folder, tmp_path):
    loans = [rows.loan(1, due_date=date.today() - timedelta(3))]
    data_dir = folder(
        members=[rows.member(1)], catalog_items=[rows.item(1)], loans=loans
    )
    main(["overdue_loans", data_dir, "--output", str(tmp_path / "overdue")])
    assert tuples(spark.read.parquet(str(tmp_path / "overdue")), "overdue_fee") == [
        (Decimal("0.30"),)
    ]


def test_result_is_printed_or_written_to_parquet(spark, folder, tmp_path, capsys):
    data_dir = folder(
        members=[rows.member(1)], catalog_items=[rows.item(1)], loans=[rows.loan(1)]
    )
    main(["search_catalog", data_dir, "--term", "t_tle"])
    assert "Title 1" in capsys.readouterr().out

    output_path = str(tmp_path / "overdue")
    main(
        [
            "overdue_loans",
            data_dir,
            "--as-of",
            "2023-02-17 08:00",
            "--daily-rate",
            "0.25",
            "--output",
            output_path,
        ]
    )
    assert tuples(spark.read.parquet(output_path), "loan_id", "overdue_fee") == [
        (1, Decimal("0.50"))
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("add_items in", "required: --root"),
        ("overdue_loans in --daily-rate abc", "not an amount"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
