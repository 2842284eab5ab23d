"""Tests for running the corpus queries as CLI commands."""

import pytest

from cowatch import cli
from cowatch.llm import queries
from cowatch.llm.quality import QUALITY_RULES
from tests.llm.corpus import read_sample_rows


@pytest.mark.parametrize(
    "command", ["chat-examples", "document-fingerprints", "quality-ablations"]
)
def test_command_saves_all_result_rows(spark, sample, tmp_path, command):
    expected_row_counts = {
        "chat-examples": read_sample_rows(sample, "role", table="conversations").count(
            ("assistant",)
        ),
        "document-fingerprints": len(read_sample_rows(sample)),
        "quality-ablations": len(QUALITY_RULES),
    }
    cli.main(
        [command, sample, "--save", str(tmp_path / "result")],
        cli.build_parser(modules=[queries]),
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == expected_row_counts[command]
    )
