"""Streaming sources and base classes with checkpointing and exactly-once batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deckwise import schemas
from deckwise.scale.scratch import new_scratch_path, scratch_scope
from deckwise.sources.commits import UpsertTable
from deckwise.sources.filesystem import read_parquet


def arriving_reports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw report lines from Parquet files, oldest file first."""
    return _read_parquet_stream(spark, folder, schemas.MATCH_LOG, files_per_batch)


def arriving_games(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed games from Parquet files, oldest file first."""
    return _read_parquet_stream(spark, folder, schemas.GAMES, files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    # By default, Spark silently skips files more than a week older than the newest it has seen.
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.schema(schema).options(**options).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one directory.

    A job restarted on the same directory resumes from its checkpoint, and Spark replays the
    in-flight batch. Commits are idempotent per batch label, so no data is lost or duplicated. No
    watermark is set, because reports can arrive weeks late and must not be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch with stateless transformations before it is materialized."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Commit a transformed micro-batch to the job's tables under ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, stopping once caught up."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available files and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the streaming plan runs exactly once, as stateful operators
        # require. Read it back through the job's own session, where AQE is available.
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch_df = self.condense(batch_df)
            batch_df.write.parquet(path)
            self.apply(
                read_parquet(self.spark, batch_df.schema, path), f"batch-{batch_id}"
            )


class StreamingAggregation(StreamJob):
    """A streaming aggregation that upserts changed rows into a table after each micro-batch."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key_cols: Sequence[str]
    ):
        super().__init__(spark, folder)
        self.totals = UpsertTable(
            spark, f"{folder}/totals", schema, key_cols, sort_by=key_cols
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.totals.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.totals.read()
