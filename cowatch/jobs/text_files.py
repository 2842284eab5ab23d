"""Jobs whose inputs or outputs are delimited text files."""

from pyspark.sql import DataFrame, SparkSession

from cowatch.functions.text import OPAQUE_ID
from cowatch.operators import (
    audits,
    events,
    history_lists,
    history_score,
    matrix,
    ranking,
)
from cowatch.operators.ordering import with_row_number
from cowatch.runtime import materialize, producing
from cowatch.sources import layouts, text
from cowatch.sources.folders import require_absent
from cowatch.sources.lines import (
    SKIP_BAD_LINES,
    BadLinePolicy,
    filter_invalid_lines,
    read_lines,
)
from cowatch.sources.tables import USER_ITEM_SCHEMA, read_table, write_table


def recommend_titles(
    spark: SparkSession,
    log: str,
    history: str,
    titles: str,
    output: str,
    k: int = 10,
    bad_lines: BadLinePolicy = SKIP_BAD_LINES,
) -> DataFrame:
    """Write the top `k` unseen titles for one user's history, one per line in rank order."""
    require_absent(spark, output)
    views = text.read_interactions(spark, log, bad_lines)
    history_ratings = text.read_history(spark, history, bad_lines)
    recommendations = materialize(
        history_lists.recommend(
            views, history_ratings, text.read_catalog(spark, titles, bad_lines), k
        )
    )
    text.write_titles(recommendations, output)
    return recommendations


def score_stored_counts(
    spark: SparkSession,
    counts: str,
    history: str,
    bad_lines: BadLinePolicy = SKIP_BAD_LINES,
) -> DataFrame:
    """Score one history against a stored count matrix without reading the log, keeping the last line per key."""
    cells = events.keep_latest_per_key(
        text.read_cooccurrence(spark, counts, bad_lines), matrix.CELL_KEY, "line_no"
    )
    history_ratings = text.read_history(spark, history, bad_lines)
    return ranking.flag_seen(
        history_score.score_history_from_counts(cells.drop("line_no"), history_ratings),
        history_ratings,
    )


def count_code_pairs(
    spark: SparkSession, ratings: str, bad_lines: BadLinePolicy = SKIP_BAD_LINES
) -> DataFrame:
    """Count item co-occurrences in a ratings file, treating item ids as opaque strings so that 7 and 07 differ."""
    ratings_df = text.read_ratings(
        spark, ratings, bad_lines, extra_fields=True, items=OPAQUE_ID
    )
    return matrix.build_cooccurrence(events.count_views(ratings_df))


def import_titles(
    spark: SparkSession,
    titles: str,
    output: str,
    bad_lines: BadLinePolicy = SKIP_BAD_LINES,
) -> DataFrame:
    """Load a pipe-delimited catalogue, which may contain invalid UTF-8, into a table with one title per item."""
    require_absent(spark, output)
    return write_table(text.read_catalog(spark, titles, bad_lines), output)


def export_counts(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Export the co-occurrence matrix of a log table as globally sorted stage files.

    Returns (line_no, line) read back from the output, numbered from 1.
    """
    with producing(spark, output):
        counts = materialize(
            matrix.build_cooccurrence(
                events.count_views(read_table(spark, log, USER_ITEM_SCHEMA))
            )
        )
        text.write_cooccurrence(counts, output)
    output_lines = read_lines(spark, output).select("line_no.*", "line")
    return with_row_number(
        output_lines, ["file", "split", "position"], "line_no"
    ).select("line_no", "line")


def check_rating_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write invalid (line_no, line) rows to `quarantine` and the line counts per error type to `summary`."""
    require_absent(lines.sparkSession, output)
    parsed = layouts.parse_ratings(lines)
    quarantined = write_table(
        filter_invalid_lines(parsed, "ratings"), f"{output}/quarantine"
    )
    write_table(audits.count_lines_by_fault(parsed), f"{output}/summary")
    return audits.find_invalid_rating_lines(
        layouts.parse_ratings(quarantined.select(lines.columns))
    )


def check_ratings(spark: SparkSession, ratings: str, output: str) -> DataFrame:
    """Validate a ratings file before a run: quarantine invalid lines and count them by error type."""
    return check_rating_lines(read_lines(spark, ratings), output)


def check_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Return the duplicate and asymmetric cells of a stored count matrix."""
    return audits.find_inconsistent_counts(text.read_cooccurrence(spark, counts))


def check_weights(spark: SparkSession, weights: str) -> DataFrame:
    """Check whether each column of a stored weight matrix has a diagonal cell and sums to 1."""
    return audits.validate_weight_columns(text.read_weights(spark, weights))
