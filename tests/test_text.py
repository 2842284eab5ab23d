"""Test text readers against hand-written lines and writers against literal output. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from cowatch.jobs import text_files
from cowatch.sources import layouts
from cowatch.sources.lines import FAIL_ON_BAD_LINES, BadLinePolicy, read_lines
from cowatch.sources.tables import COUNTS_SCHEMA, WEIGHTS_SCHEMA
from tests import example
from tests.support import (
    assert_rows_equal,
    make_df,
    read_output_lines,
    write_text_file,
    to_sorted_tuples,
)

# For each parser, input lines mapped to their expected fields or error code.
LINES_BY_PARSER = {
    layouts.parse_ratings: {
        " 1 , 07 , 1.0E1 ,,\r": (1, 7, 10.0, 3),
        f"-1,{2**63 - 1},.5": (-1, 2**63 - 1, 0.5, 3),
        " ,\t": "blank",
        "1,2,": "too_few_fields",
        "u1,2,3": "bad_user",
        f"1,{2**63},3": "bad_item",
        "1,2.0,3": "bad_item",
        "1,2,NaN,x": "bad_rating",
        "1,2,1e999": "bad_rating",
        "1,2,3,x": "extra_fields",
    },
    layouts.parse_log: {
        "+1 \t\x0b007": (1, 7),
        "1 2 anything": (1, 2),
        " 1 2": "bad_user_id",
        "1,2": "bad_user_id",
        "1": "bad_item_id",
        "1 23.0": "bad_item_id",
    },
    layouts.parse_history: {
        "5\t-2.5e0 more": (5, -2.5),
        "5\t45x": "bad_rating",
        "": "bad_item_id",
    },
    layouts.parse_titles: {
        '05| "A", b |x': (5, ' "A", b '),
        "5||x": (5, ""),
        "5||": "too_few_fields",
        "#5|A": "bad_item_id",
    },
    layouts.parse_profiles: {
        "1\t,10:5,020:3,": (1, ((10, 5.0), (20, 3.0))),
        "x\t10,11:a:b": (None, ((10, None), (11, None))),
        "1\t10:5\t2": "wrong_field_count",
        "1\t10:5,?:3": "bad_item_id",
    },
    layouts.parse_counts: {
        "\t-1:02\t3\t ": (-1, 2, 3),
        "1:2\t3.0": "malformed",
        "1: 2\t3": "malformed",
        f"1:2\t{2**63}": "malformed",
    },
    layouts.parse_weights: {
        "1\t2=9.5E-4": (1, 2, 0.00095),
        "1\t2=1e999": "malformed",
        "1\t2=3=4": "malformed",
    },
    layouts.parse_contributions: {
        "1,2\t-3.": (1, 2, -3.0),
        "1,2\tInfinity": "malformed",
        "1,2,3\t4": "malformed",
    },
}


@pytest.fixture
def inputs(tmp_path):
    lines_by_source = {
        "log": example.LOG_LINES,
        "history": example.HISTORY_LINES,
        "titles": example.TITLE_LINES,
    }
    return [
        write_text_file(tmp_path / name, *valid_lines, b" broken \xff")
        for name, valid_lines in lines_by_source.items()
    ]


@pytest.mark.parametrize("parse", LINES_BY_PARSER)
def test_parser_returns_fields_or_error_code(spark, parse):
    parsed = to_sorted_tuples(
        parse(make_df(spark, "line string", zip(LINES_BY_PARSER[parse])))
    )
    assert {
        line: error or tuple(fields) for line, *fields, error in parsed
    } == LINES_BY_PARSER[parse]


def test_writes_titles_in_rank_order_and_quarantines_malformed_lines_unchanged(
    spark, tmp_path, inputs
):
    output = str(tmp_path / "best")
    policy = BadLinePolicy(quarantine=str(tmp_path / "quarantine"))
    assert_rows_equal(
        text_files.recommend_titles(spark, *inputs, output, bad_lines=policy),
        example.TOP_TITLES,
    )
    assert read_output_lines(output) == [title for *_, title in example.TOP_TITLES]
    quarantined_df = spark.read.parquet(f"{policy.quarantine}/*").selectExpr(
        "source", "CAST(line AS BINARY)"
    )
    assert_rows_equal(
        quarantined_df,
        [(source, b" broken \xff") for source in ("log", "history", "titles")],
    )
    with pytest.raises(FileExistsError):
        text_files.recommend_titles(spark, *inputs, output)


def test_strict_mode_reports_first_malformed_line(spark, tmp_path, inputs):
    with pytest.raises(
        SparkRuntimeException, match="bad_user_id in a line of log: ' broken"
    ):
        text_files.recommend_titles(
            spark, *inputs, str(tmp_path / "best"), bad_lines=FAIL_ON_BAD_LINES
        )
    assert not (tmp_path / "best").exists()


def test_strict_mode_is_not_bypassed_by_filter_or_projection(spark, tmp_path):
    lines = read_lines(
        spark, write_text_file(tmp_path / "ratings", "1,2,3", "2,2,many")
    )
    ratings = FAIL_ON_BAD_LINES.sift(layouts.parse_ratings(lines), "ratings")
    for df in (ratings, ratings.filter("user_id = 1")):
        with pytest.raises(SparkRuntimeException, match="bad_rating"):
            df.count()


def test_import_keeps_latest_title_per_item(spark, tmp_path):
    titles_path = write_text_file(
        tmp_path / "titles", b"1|Old", b"2|Cut \xe2\x82|x", b"01|New", b"1||"
    )
    assert_rows_equal(
        text_files.import_titles(spark, titles_path, str(tmp_path / "table")),
        [(1, "New"), (2, "Cut �")],
    )


def test_item_codes_are_not_normalized(spark, tmp_path):
    ratings_path = write_text_file(
        tmp_path / "ratings", "1,7,5", "1,07,5,note", "1,07,1", "2,,5"
    )
    expected = [("7", "7", 1), ("7", "07", 2), ("07", "7", 2), ("07", "07", 4)]
    assert_rows_equal(text_files.count_code_pairs(spark, ratings_path), expected)


def test_scores_history_against_stored_counts(spark, tmp_path):
    counts_path = write_text_file(
        tmp_path / "counts", "1:2\t9", "1:2\t3", "1:3\t1", "2:2\t-1"
    )
    scores = text_files.score_stored_counts(
        spark, counts_path, write_text_file(tmp_path / "history", "2 4")
    )
    assert_rows_equal(scores, [(1, 4, 12, 3, False), (2, -1, -4, -4, True)])


def test_validates_ratings_counts_and_weights_files(spark, tmp_path):
    ratings_path = write_text_file(
        tmp_path / "ratings", "1,2,3", "1,2,3", "1,2", "1,2,3,4"
    )
    errors = text_files.check_ratings(
        spark, ratings_path, str(tmp_path / "report")
    ).drop("line_no")
    assert_rows_equal(
        errors, [("too_few_fields", "fail", "drop"), ("extra_fields", "keep", "drop")]
    )
    summary = spark.read.parquet(str(tmp_path / "report" / "summary"))
    assert_rows_equal(
        summary, [("clean", 2), ("too_few_fields", 1), ("extra_fields", 1)]
    )

    counts_path = write_text_file(tmp_path / "counts", "1:1\t4", "1:2\t3", "2:1\t2")
    assert_rows_equal(
        text_files.check_counts(spark, counts_path), [(1, 2, 1, 3, 2), (2, 1, 1, 2, 3)]
    )
    weights_path = write_text_file(
        tmp_path / "weights", "1\t1=0.25", "1\t2=0.75", "2\t1=1"
    )
    assert_rows_equal(
        text_files.check_weights(spark, weights_path),
        [(1, 2, 1, True, True), (2, 1, 1, False, False)],
    )
