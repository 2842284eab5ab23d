"""Line-based text file readers and writers, and the policy for handling invalid lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.runtime import materialize
from cowatch.sources.folders import writer_with_success_marker
from cowatch.sources.tables import write_table

# Gzip files are not splittable, so cap each file at the number of lines one task should process.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "2000000",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as (line_no, line).

    Sorting by `line_no` gives the input order, with files ordered by name. It is a struct of file,
    split and position, because a sequential line number would require a second pass over the input.
    """
    line_no = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
    )
    return spark.read.text(path).select(
        line_no.alias("line_no"), F.col("value").alias("line")
    )


def write_lines(
    df: DataFrame, line_expr: Column, path: str, gzip: bool = False
) -> None:
    """Write one line per row to a new directory, preserving sort order within and across files."""
    writer_with_success_marker(df.select(line_expr.alias("line"))).options(
        **(GZIP_OPTIONS if gzip else {})
    ).text(path)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully, without the `fault` column."""
    return parsed_df.filter(F.isnull("fault")).drop("fault")


def filter_invalid_lines(parsed_df: DataFrame, source: str) -> DataFrame:
    """Return the raw invalid lines with their source name, location and error reason."""
    location_cols = [
        column for column in ("file", "line_no") if column in parsed_df.columns
    ]
    return parsed_df.filter(F.isnotnull("fault")).select(
        F.lit(source).alias("source"), *location_cols, "line", "fault"
    )


def require_valid_lines(parsed_df: DataFrame, source: str) -> DataFrame:
    """Return the parsed lines with a lazy check that fails the job on the first invalid line.

    Every column includes the check, so Catalyst's predicate pushdown cannot hide an invalid line.
    """
    error_message = F.format_string(
        "%s in a line of %s: '%s'", "fault", F.lit(source), "line"
    )

    def raise_if_invalid(value: Column) -> Column:
        return F.when(F.isnull("fault"), value).otherwise(F.raise_error(error_message))

    validated_cols = [
        raise_if_invalid(F.col(name)).alias(name)
        for name in parsed_df.columns
        if name != "fault"
    ]
    return parsed_df.filter(raise_if_invalid(F.lit(True))).select(validated_cols)


@dataclass(frozen=True)
class BadLinePolicy:
    """Policy for handling lines that fail to parse.

    Invalid lines are skipped by default, or fail the job if `strict` is set. If `quarantine` is set,
    they are also written to that directory, in one table per source.
    """

    quarantine: str | None = None
    strict: bool = False

    def sift(self, parsed_df: DataFrame, source: str) -> DataFrame:
        """Apply the policy to the lines parsed from `source` and return the valid ones."""
        if self.quarantine is not None:
            write_table(
                filter_invalid_lines(parsed_df, source), f"{self.quarantine}/{source}"
            )
        return (
            require_valid_lines(parsed_df, source)
            if self.strict
            else filter_valid_lines(parsed_df)
        )

    def load(self, parsed_df: DataFrame, source: str, *columns: str) -> DataFrame:
        """Return `columns` of the valid lines, materialized. Unless strict, they share one parse with the quarantine."""
        if self.strict:
            return materialize(
                self.sift(parsed_df, source).select(*columns), "line_no.file"
            )
        quarantine_only_cols = {
            name: F.when(F.isnotnull("fault"), F.col(name))
            for name in {"line_no", "line"} - {*columns}
        }
        return self.sift(
            materialize(parsed_df.withColumns(quarantine_only_cols), "line_no.file"),
            source,
        ).select(*columns)


SKIP_BAD_LINES = BadLinePolicy()
FAIL_ON_BAD_LINES = BadLinePolicy(strict=True)
