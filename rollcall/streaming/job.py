"""Base classes for streaming jobs with checkpointing and exactly-once output."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.matching import Matcher
from rollcall.storage.batches import BatchStore, Table


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint, state and output tables in ``folder``.

    Restarting with the same directory resumes from the checkpoint. Spark replays the last
    incomplete micro-batch with its original ID; the write is skipped if the store already
    committed it.
    """

    tables: ClassVar[dict[str, Table]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.store = BatchStore(spark, folder, self.tables)

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 minute", source: str = ""
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if None, process available data and stop.

        Multiple streams may write to the same tables, one at a time, if each has a unique
        ``source`` name.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        prefix = source and f"{source}_"
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_{prefix}progress")
            .trigger(**trigger)
            .foreachBatch(
                lambda df, batch_id: self._write_once(df, f"{prefix}{batch_id}")
            )
            .start()
        )

    def catch_up(self, stream_df: DataFrame, source: str = "") -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, None, source).awaitTermination()
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: str) -> None:
        """Write the output of one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def _write_once(self, df: DataFrame, batch_id: str) -> None:
        if self.store.has_batch(batch_id):
            # Spark only updates its state store if the replayed micro-batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            self.write(df, batch_id)


class MatchingJob(StreamingJob):
    """A streaming job that matches its input against a dictionary."""

    def __init__(self, matcher: Matcher, folder: str):
        super().__init__(matcher.entries.sparkSession, folder)
        self.matcher = matcher
