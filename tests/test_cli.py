"""CLI tests, from initializing a warehouse to running a job on the loaded data."""

from datetime import date, datetime

import pytest

from tests.odd_bank import DAYS
from tillwatch.catalog import discover_jobs, get_job_options, parse_options
from tillwatch.cli import DAYS_WAITING, main
from tillwatch.model import CLIENTS
from tillwatch.sources.lines import HEADER


def test_create_load_inspect_and_query_a_warehouse(spark, odd_tables, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    load_args = ["load", warehouse, "--inbox", str(inbox), "--extracts", odd_tables]
    with pytest.raises(SystemExit, match="no warehouse"):
        main(load_args)

    inbox.mkdir()
    # A synthetic card with payments in two cities within minutes.
    lines = [
        HEADER,
        "1;2025-05-30 08:00:00;1;C;PAYMENT;SUCCESS;T1",
        "2;2025-05-30 08:05:00;1;C;PAYMENT;SUCCESS;T2",
    ]
    (inbox / "transactions_30052025.csv").write_text("\n".join(lines))
    assert main(["init", warehouse]) == 0
    assert main(load_args) == DAYS_WAITING
    (inbox / "terminals_30052025.csv").write_text(
        "row;id;type;city;address\n1;T1;ATM;north;\n2;T2;ATM;south;\n"
    )
    assert main(load_args) == 0
    assert main(["status", warehouse]) == 0
    assert f"last loaded day: {DAYS[0]}" in capsys.readouterr().out

    assert main(["run", "rule_different_cities", warehouse, "--output", output]) == 0
    assert spark.read.parquet(output).select("city", "next_city").collect() == [
        ("north", "south")
    ]
    assert main(["report", warehouse]) == 0
    assert "different cities" in capsys.readouterr().out


def test_options_are_parsed_using_job_parameter_types():
    jobs = discover_jobs()
    assert parse_options(jobs["fraud_report"], ["batch_time=2025-05-20"]) == {
        "batch_time": datetime(2025, 5, 20)
    }
    assert parse_options(jobs["fraud_report_backfill"], ["first_day=2025-05-20"]) == {
        "first_day": date(2025, 5, 20)
    }
    assert parse_options(jobs["rule_threshold_sweep"], ["minutes=1,2"]) == {
        "minutes": [1, 2]
    }
    assert parse_options(jobs["repair_history_intervals"], ["dimension=clients"]) == {
        "dimension": CLIENTS
    }
    for invalid_option in ["dimension=planets", "colour=red"]:
        with pytest.raises(ValueError, match="dimension"):
            parse_options(jobs["repair_history_intervals"], [invalid_option])


def test_every_job_is_listed_and_has_no_required_options(capsys):
    main(["jobs"])
    output = capsys.readouterr().out
    for name, job in discover_jobs().items():
        assert name in output
        assert all(
            option.default is not option.empty
            for option in get_job_options(job).values()
        )
