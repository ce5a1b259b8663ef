"""Structured Streaming source for a raw table's landing directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanweave.sources.schemas import COLUMN_TYPES, to_ddl


@dataclass(frozen=True)
class FileStreamSource:
    """Input directory and trigger settings for a file stream.

    Without a `poll_interval` (e.g. '1 minute'), the stream processes all available files and then stops.
    """

    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame of incoming rows, using the raw table's declared schema."""
        reader = spark.readStream.schema(to_ddl(COLUMN_TYPES[table_name]))
        # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        ).parquet(self.folder)

    def writer(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer that uses this source's trigger and resumes from `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_dir
        )
