from datetime import date, datetime
from decimal import Decimal

import pytest

from lendmart import cli
from lendmart.jobs import JOBS
from tests.builders import collect_sorted_rows


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("land_loan_files in --file-names a b", dict(file_names=["a", "b"])),
        (
            "land_loan_files in --run-day 2025-07-01",
            dict(file_names=None, run_day=date(2025, 7, 1)),
        ),
        (
            "source_freshness in --check-time 2025-07-01T06:00",
            dict(check_time=datetime(2025, 7, 1, 6)),
        ),
        ("stage_fx_rates in --strict", dict(strict=True, warehouse_dir=None)),
        ("stream_fx_alerts in --threshold 0.1", dict(threshold=Decimal("0.1"))),
    ],
)
def test_parses_options_as_types_declared_by_job(command, expected):
    options = vars(cli.build_parser().parse_args(command.split()))
    assert {name: options[name] for name in expected} == expected


def test_writes_result_to_output_directory(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    options = [
        "--check-time",
        "2025-06-25",
        "--max-silence-days",
        "365",
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(["source_freshness", awkward_dir, *options])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "status"
    ) == [("pass",), ("pass",)]


def test_ad_hoc_sql_can_query_marts(spark, awkward_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    query = "SELECT min(country) FROM fact_loan_balances JOIN dim_countries USING (country_id)"
    cli.main(["sql", awkward_dir, "--query", query])
    assert "Aland" in capsys.readouterr().out


def test_withdraw_loan_uploads_requires_date_range(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["withdraw_loan_uploads", "in"])
    assert "--first-day, --last-day" in capsys.readouterr().err
