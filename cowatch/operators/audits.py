"""Data quality checks for inputs and stored stage outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.numeric import finite_or_null
from cowatch.operators.events import (
    USER_ITEM_KEY,
    get_latest_ratings,
    count_by_key,
    drop_incomplete_events,
    keep_latest_per_key,
)
from cowatch.operators.joins import lookup_join
from cowatch.operators.matrix import CELL_KEY

WEIGHT_SUM_TOLERANCE = 1e-6
SCORE_SUM_TOLERANCE = 1e-6


def find_invalid_rating_lines(parsed: DataFrame) -> DataFrame:
    """Return (line_no, fault, strict_action, lenient_action) for each invalid line of a parsed ratings file.

    The actions show how the two classic parsing modes, which have no quarantine, would handle the line.
    Strict mode requires three valid fields and ignores any extra ones. Lenient mode drops lines
    with the wrong number of fields, but still fails on an invalid value.
    """
    strict_action = F.when(F.col("fault") == "extra_fields", "keep").otherwise("fail")
    lenient_action = F.when(F.col("field_count") != 3, "drop").otherwise("fail")
    invalid_lines = parsed.filter(F.isnotnull("fault"))
    return invalid_lines.select(
        "line_no",
        "fault",
        strict_action.alias("strict_action"),
        lenient_action.alias("lenient_action"),
    )


def count_lines_by_fault(parsed: DataFrame) -> DataFrame:
    """Return (fault, line_count) for any parsed input; valid lines are counted as 'clean'."""
    return count_by_key(parsed.fillna({"fault": "clean"}), "fault", "line_count")


def find_inconsistent_counts(cells: DataFrame) -> DataFrame:
    """Return (row_item, col_item, line_count, n, mirror_n) for duplicate or asymmetric matrix cells.

    `cells` has one row per stored line. If a cell is duplicated, its count is taken from the last line.
    """
    latest = cells.groupBy(CELL_KEY).agg(
        F.count("*").alias("line_count"), F.max_by("n", "line_no").alias("n")
    )
    symmetric_pairs = latest.groupBy(F.least(*CELL_KEY), F.greatest(*CELL_KEY)).agg(
        F.collect_list(F.struct("*")).alias("twins")
    )
    exploded = symmetric_pairs.select(
        F.col("twins.n").alias("counts"), F.posexplode("twins").alias("side", "cell")
    )
    on_diagonal = F.col("cell.row_item") == F.col("cell.col_item")
    transposed_count = F.when(on_diagonal, F.col("cell.n")).otherwise(
        F.get("counts", 1 - F.col("side"))
    )
    compared = exploded.select("cell.*", transposed_count.alias("mirror_n"))
    return compared.filter((F.col("line_count") > 1) | ~F.equal_null("n", "mirror_n"))


def validate_weight_columns(cells: DataFrame) -> DataFrame:
    """Return (col_item, cells, weight_sum, has_diagonal, sound) from the lines of a stored weight matrix."""
    latest = keep_latest_per_key(
        cells.select("line_no", *CELL_KEY, "weight"), CELL_KEY, "line_no"
    )
    column_stats = latest.groupBy("col_item").agg(
        F.count("*").alias("cells"),
        F.sum("weight").alias("weight_sum"),
        F.bool_or(F.col("row_item") == F.col("col_item")).alias("has_diagonal"),
    )
    sums_to_one = F.abs(F.col("weight_sum") - 1) <= WEIGHT_SUM_TOLERANCE
    return column_stats.withColumn("sound", F.col("has_diagonal") & sums_to_one)


def validate_score_sums(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (user_id, score_rows, score_sum, rating_sum, verdict) for stored scores and `get_latest_ratings` output.

    All-user scoring only redistributes ratings, so a user's finite scores must sum to their rating total.
    The verdict is the first match among 'no_scores', 'no_ratings', 'bad_row' (null item or no finite
    score), 'repeated_item' and 'sum_differs', otherwise 'sound'. Scores with a null user are ignored.
    """
    score = finite_or_null(F.col("score"))
    by_user_item = scores.filter(F.isnotnull("user_id")).groupBy(USER_ITEM_KEY)
    by_user_item = by_user_item.agg(
        F.count("*").alias("rows"),
        F.count(score).alias("finite_rows"),
        F.sum(score).alias("sum"),
    )
    score_stats = by_user_item.groupBy("user_id").agg(
        F.sum("rows").alias("score_rows"),
        F.sum("sum").alias("score_sum"),
        F.bool_or(F.isnull("item_id") | (F.col("finite_rows") < F.col("rows"))).alias(
            "has_bad_row"
        ),
        F.bool_or(F.col("rows") > 1).alias("has_repeat"),
    )
    rating_sums = ratings.groupBy("user_id").agg(
        F.sum(F.zeroifnull("rating")).alias("rating_sum")
    )
    tolerance = SCORE_SUM_TOLERANCE * F.greatest(F.abs("rating_sum"), F.lit(1.0))
    verdict = (
        F.when(F.isnull("score_rows"), "no_scores")
        .when(F.isnull("rating_sum"), "no_ratings")
        .when(F.col("has_bad_row"), "bad_row")
        .when(F.col("has_repeat"), "repeated_item")
        .when(
            F.abs(F.col("score_sum") - F.col("rating_sum")) > tolerance, "sum_differs"
        )
        .otherwise("sound")
    )
    sum_cols = (
        F.zeroifnull(name).alias(name)
        for name in ("score_rows", "score_sum", "rating_sum")
    )
    return score_stats.join(rating_sums, "user_id", "full").select(
        "user_id", *sum_cols, verdict.alias("verdict")
    )


def find_catalog_gaps(view_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (item_id, gap, view_count) for items that are 'unlisted', 'untitled' or 'unwatched'."""
    view_counts = count_by_key(
        drop_incomplete_events(view_log), "item_id", "view_count"
    )
    catalog_items = catalog.select(
        "item_id", (F.coalesce("title", F.lit("")) != "").alias("titled")
    )
    gap = (
        F.when(F.isnull("view_count"), "unwatched")
        .when(F.isnull("titled"), "unlisted")
        .when(~F.col("titled"), "untitled")
    )
    items = view_counts.join(catalog_items, "item_id", "full").filter(gap.isNotNull())
    return items.select(
        "item_id", gap.alias("gap"), F.zeroifnull("view_count").alias("view_count")
    )


def compute_history_coverage(view_log: DataFrame, histories: DataFrame) -> DataFrame:
    """Return (user_id, entries, items, known_items, liked_items): how much of each history is usable for scoring.

    An item is known if it appears in the view log, and liked if its latest rating is also above 0. A user
    with no liked items has no positive scores, and so gets no personalized recommendations.
    """
    view_counts = count_by_key(
        drop_incomplete_events(view_log), "item_id", "view_count"
    )
    ratings = lookup_join(get_latest_ratings(histories), view_counts, "item_id")
    is_known = F.isnotnull("view_count")
    item_counts = ratings.groupBy("user_id").agg(
        F.count("*").alias("items"),
        F.count_if(is_known).alias("known_items"),
        F.count_if(is_known & (F.col("rating") > 0)).alias("liked_items"),
    )
    return (
        count_by_key(histories, "user_id", "entries")
        .join(item_counts, "user_id", "left")
        .fillna(0)
    )
