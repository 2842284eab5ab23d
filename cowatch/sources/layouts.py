"""Parsers for the line-based text input formats.

Each parser takes a batch or streaming DataFrame with a `line` column, preserves its rows and columns,
and adds the typed fields plus `fault`, an error reason that is null for valid lines. Invalid lines are
handled by `cowatch.sources.lines.BadLinePolicy`. The `items` parameter specifies the item ID format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.text import (
    DECIMAL,
    INTEGER,
    FieldFormat,
    strip_padding,
    strip_trailing,
)


def _with_parsed_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add the fields as columns, evaluating each parse expression only once.

    Catalyst inlines a plain projection into every pushed-down filter, but does not inline a generator.
    """
    return lines.withColumns(fields).select(
        *lines.columns, F.inline(F.array(F.struct(*fields)))
    )


def _with_error_reason(parsed_df: DataFrame, **error_conditions: Column) -> DataFrame:
    """Add a `fault` column with the name of the first matching error condition, or null if none match."""
    return parsed_df.withColumn(
        "fault",
        F.coalesce(
            *(
                F.when(condition, reason)
                for reason, condition in error_conditions.items()
            )
        ),
    )


def _parse_words(lines: DataFrame, **formats: FieldFormat) -> DataFrame:
    """Parse the first whitespace-delimited tokens as numbers. Leading whitespace makes the first token empty."""
    fields = {
        name: field_format.convert(
            F.regexp_extract(
                "line",
                r"\A" + r"\S*\s+" * position + rf"({field_format.pattern})(?!\S)",
                1,
            )
        )
        for position, (name, field_format) in enumerate(formats.items())
    }
    return _with_error_reason(
        _with_parsed_fields(lines, **fields),
        **{f"bad_{name}": F.isnull(name) for name in fields},
    )


def _parse_cell(lines: DataFrame, separators: str, **formats: FieldFormat) -> DataFrame:
    """Parse lines that, ignoring padding, have exactly three fields split by two different separators.

    These are the largest files, so a well-formed line needs only one regex match and is then split without a regex.
    """
    first_pattern, second_pattern, third_pattern = (
        field_format.pattern for field_format in formats.values()
    )
    line_pattern = rf"\A{first_pattern}{separators[0]}{second_pattern}{separators[1]}{third_pattern}\z"
    line, text = F.col("line"), F.col("_text")
    stripped = strip_padding(line)
    validated_df = lines.withColumn(
        "_text",
        F.when(line.rlike(line_pattern), line).when(
            stripped.rlike(line_pattern), stripped
        ),
    )
    parts = (
        F.substring_index(text, separators[0], 1),
        F.substring_index(F.substring_index(text, separators[1], 1), separators[0], -1),
        F.substring_index(text, separators[1], -1),
    )
    fields = {
        name: field_format.convert(part)
        for (name, field_format), part in zip(formats.items(), parts, strict=True)
    }
    return _with_error_reason(
        _with_parsed_fields(validated_df, **fields),
        malformed=F.greatest(*map(F.isnull, fields)),
    ).drop("_text")


def parse_ratings(
    lines: DataFrame, extra_fields: bool = False, items: FieldFormat = INTEGER
) -> DataFrame:
    """Parse `user,item,rating` into user_id, item_id, rating and field_count.

    Padding, trailing commas and spaces around a field are allowed. A line with more than three fields
    is invalid unless `extra_fields` is set. Opaque item codes are not trimmed.
    """
    text = strip_trailing(strip_padding(F.col("line")), ",")
    fields = F.split(text, ",")
    user, item, rating = (F.get(fields, position) for position in range(3))
    parsed_df = _with_parsed_fields(
        lines,
        user_id=INTEGER.read(F.trim(user)),
        item_id=items.read(F.trim(item) if items == INTEGER else item),
        rating=DECIMAL.read(F.trim(rating)),
        field_count=F.when(text == "", 0).otherwise(F.size(fields)),
    )
    return _with_error_reason(
        parsed_df,
        blank=F.col("field_count") == 0,
        too_few_fields=F.col("field_count") < 3,
        bad_user=F.isnull("user_id"),
        bad_item=F.isnull("item_id"),
        bad_rating=F.isnull("rating"),
        extra_fields=F.lit(not extra_fields) & (F.col("field_count") > 3),
    )


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse whitespace-delimited `user item ...`. Leading whitespace leaves the user field empty."""
    return _parse_words(lines, user_id=INTEGER, item_id=INTEGER)


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse whitespace-delimited `item rating ...`. Leading whitespace leaves the item field empty."""
    return _parse_words(lines, item_id=INTEGER, rating=DECIMAL)


def parse_titles(lines: DataFrame) -> DataFrame:
    """Parse `item|title|...`. Invalid UTF-8 is replaced with U+FFFD; the title is otherwise unchanged."""
    fields = F.split(strip_trailing(F.make_valid_utf8("line"), "|"), r"\|", 3)
    parsed_df = _with_parsed_fields(
        lines, item_id=INTEGER.read(F.get(fields, 0)), title=F.get(fields, 1)
    )
    return _with_error_reason(
        parsed_df, too_few_fields=F.isnull("title"), bad_item_id=F.isnull("item_id")
    )


def parse_profiles(lines: DataFrame, items: FieldFormat = INTEGER) -> DataFrame:
    """Parse `user<TAB>item:rating,...` into user_id and items, skipping empty entries.

    Co-occurrence counting needs only the items, so an unparseable user or rating becomes null and is not an error.
    """

    def parse_entry(text: Column) -> Column:
        parts = F.split(text, ":", 2)
        item = items.read(F.get(parts, 0))
        rating = DECIMAL.read(F.get(parts, 1))
        return F.struct(item.alias("item_id"), rating.alias("rating"))

    fields = F.split(strip_padding(F.col("line")), "\t")
    entries = F.array_remove(F.split(F.get(fields, 1), ","), "")
    parsed_df = _with_parsed_fields(
        lines,
        user_id=INTEGER.read(F.get(fields, 0)),
        items=F.when(F.size(fields) == 2, F.transform(entries, parse_entry)),
    )
    return _with_error_reason(
        parsed_df,
        wrong_field_count=F.isnull("items"),
        bad_item_id=F.exists("items.item_id", F.isnull),
    )


def parse_counts(lines: DataFrame, items: FieldFormat = INTEGER) -> DataFrame:
    """Parse `row:col<TAB>n`."""
    return _parse_cell(lines, ":\t", row_item=items, col_item=items, n=INTEGER)


def parse_weights(lines: DataFrame, items: FieldFormat = INTEGER) -> DataFrame:
    """Parse `col<TAB>row=weight`. Note that the column item comes first."""
    return _parse_cell(lines, "\t=", col_item=items, row_item=items, weight=DECIMAL)


def parse_contributions(lines: DataFrame, items: FieldFormat = INTEGER) -> DataFrame:
    """Parse `user,item<TAB>value`, the format of both contributions and final scores."""
    return _parse_cell(
        lines, ",\t", user_id=INTEGER, item_id=items, contribution=DECIMAL
    )
