"""Column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a pattern as an array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def extract_lowercase_terms(text: Column | str) -> Column:
    """Return the lowercased alphanumeric terms of a text. Unlike words, terms contain no punctuation."""
    return extract_matches(F.lower(text), TERM_PATTERN)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Return the number of matches of a pattern."""
    return F.size(extract_matches(text, pattern)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` with `value` evaluated once per row.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which would
    make the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, using a generator so downstream filters don't recompute them."""
    columns = F.inline(F.array(struct_col))
    return df.drop(*df.select(columns).columns).select("*", columns)
