"""Strict parsing of text fields. Spark's casts alone would accept `7.0`, `0x1p3`, `5d` or `NaN`."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowatch.functions.numeric import finite_or_null

# The space and all ASCII control characters below it (0x00-0x20).
PADDING_CHARS = "".join(map(chr, range(0x21)))


class FieldFormat(NamedTuple):
    """The regex that a field must match and the Spark SQL type that it is cast to."""

    pattern: str
    kind: str

    def convert(self, text: Column) -> Column:
        """Cast text that is known to match the pattern. Out-of-range numbers become null."""
        value = text.try_cast(self.kind)
        return finite_or_null(value) if self.kind == "double" else value

    def read(self, text: Column) -> Column:
        """Cast text that fully matches the pattern. Any other text becomes null."""
        return self.convert(F.when(text.rlike(rf"\A{self.pattern}\z"), text))


# Number formats for all text inputs: 64-bit decimal integers, and finite decimals with an optional exponent.
INTEGER = FieldFormat(r"[+-]?[0-9]+", "bigint")
DECIMAL = FieldFormat(
    r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", "double"
)
# Opaque item ids: any text without a comma. STAGE_ID also excludes the stage file delimiters.
OPAQUE_ID = FieldFormat(r"[^,]+", "string")
STAGE_ID = FieldFormat(r"[^,\t:=]+", "string")


def strip_padding(text: Column) -> Column:
    """Remove spaces, tabs and other control characters from both ends."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def strip_trailing(text: Column, separator: str) -> Column:
    """Remove trailing separators so that empty fields at the end are ignored."""
    return F.rtrim(text, F.lit(separator))
