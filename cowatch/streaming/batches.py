"""Shared streaming utilities: file sources and exactly-once micro-batch processing.

Each job stores its tables and checkpoints in a single output directory. It can be stopped at any
point and resumes from its checkpoint when restarted with the same directory.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cowatch.runtime import temporary_steps
from cowatch.sources.tables import ColumnTypes, to_ddl

# By default, Spark silently skips files over a week older than the newest one, which would drop copied backfills.
UNLIMITED_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Each micro-batch reads at most `files_per_batch` new files. With an `interval`, such as "1 minute",
    the query keeps polling its source directory; without one it stops after processing all available files.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured limit on files per trigger."""
        rate_limit_options = (
            {}
            if self.files_per_batch is None
            else {"maxFilesPerTrigger": self.files_per_batch}
        )
        return spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, **rate_limit_options
        )

    def watch(
        self, spark: SparkSession, folder: str, columns: ColumnTypes
    ) -> DataFrame:
        """Read a directory of Parquet files as a stream with the given schema."""
        return self.reader(spark).schema(to_ddl(columns)).parquet(folder)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the others and raise."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        active_queries = []
        try:
            for writer in writers:
                active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def apply(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        output: str,
    ) -> None:
        """Call `batch_fn` with each micro-batch and its label, which is stable across retries."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_steps(batch.sparkSession):
                batch_fn(batch, f"batch-{batch_id}")

        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{output}/progress"
        )
        self.run(writer.foreachBatch(process_batch))


AVAILABLE_NOW = TriggerConfig()
