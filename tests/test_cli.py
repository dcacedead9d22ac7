from datetime import date, datetime

import pytest

from quaywatch.catalog import all_jobs
from quaywatch.cli import build_parser, main

FIXED_NOW = datetime(2030, 6, 1, 0, 30)


def parse_cli_args(*args: str) -> dict:
    return vars(build_parser(FIXED_NOW).parse_args([*args, "--data-dir", "data"]))


def test_options_are_parsed_as_job_parameter_types():
    assert parse_cli_args("point_lookup", "--trade-date", "2026-01-02")[
        "trade_date"
    ] == date(2026, 1, 2)
    assert parse_cli_args("latest_loads", "--now", "2026-01-02T03:04")[
        "now"
    ] == datetime(2026, 1, 2, 3, 4)
    assert parse_cli_args("serve_mixed_workload", "--weights", '{"POINT_LOOKUP": 2}')[
        "weights"
    ] == {"POINT_LOOKUP": 2}
    assert (
        parse_cli_args("export_assessments_csv", "--no-include-unbundled")[
            "include_unbundled"
        ]
        is False
    )
    assert (
        parse_cli_args("generate_missing_briefs", "--generator", "builtins:repr")[
            "generator"
        ]
        is repr
    )


def test_time_and_date_defaults_derive_from_current_time():
    assert parse_cli_args("latest_loads")["now"] == FIXED_NOW
    assert parse_cli_args("point_lookup")["trade_date"] == date(2030, 5, 31)


def test_every_job_has_help(capsys):
    parser = build_parser(FIXED_NOW)
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out and name in parser.format_help()


def test_result_is_printed_or_written_to_parquet(spark, sample_dir, tmp_path, capsys):
    command = ["latest_loads", "--data-dir", sample_dir, "--now", "2026-04-01T12:00"]
    main(command)
    assert "rank_no" in capsys.readouterr().out
    main([*command, "--k", "3", "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
