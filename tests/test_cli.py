"""Tests for the CLI, run in the shared test Spark session."""

from datetime import date

import pytest

from cowatch import cli
from tests import example
from tests.support import assert_rows_equal, read_output_lines, write_text_file


def test_job_accepts_paths_and_options(spark, tmp_path):
    lines_by_file = {
        "log": [*example.LOG_LINES, ""],
        "history": example.HISTORY_LINES,
        "titles": example.TITLE_LINES,
    }
    input_paths = [
        write_text_file(tmp_path / name, *lines)
        for name, lines in lines_by_file.items()
    ]
    output_path, save_path, quarantine_path = (
        str(tmp_path / name) for name in ("best", "saved", "quarantine")
    )
    cli.main(
        [
            "recommend-titles",
            *input_paths,
            output_path,
            "--k",
            "2",
            "--quarantine",
            quarantine_path,
            "--save",
            save_path,
        ]
    )
    assert read_output_lines(output_path) == [
        title for *_, title in example.TOP_TITLES[:2]
    ]
    assert_rows_equal(spark.read.parquet(save_path), example.TOP_TITLES[:2])
    assert spark.read.parquet(f"{quarantine_path}/log").count() == 1


def test_query_prints_preview(spark, odd, capsys):
    cli.main(["catalog-gaps", odd])
    assert "view_count" in capsys.readouterr().out


def test_existing_output_prints_error_and_exits_nonzero(spark, odd, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["export-counts", f"{odd}/ratings.parquet", odd])
    assert capsys.readouterr().err == f"cowatch: output already exists: {odd}\n"


def test_options_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["merge-log-days", "log", "matrix", "--through", "2024-02-29"]
    ).through == date(2024, 2, 29)
    stream_args = parse(
        [
            "ingest-log",
            "in",
            "out",
            "--strict",
            "--files-per-batch",
            "3",
            "--interval",
            "1 minute",
        ]
    )
    assert (stream_args.strict, stream_args.files_per_batch, stream_args.interval) == (
        True,
        3,
        "1 minute",
    )


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out
