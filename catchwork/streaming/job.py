"""Base class and helpers for streaming jobs: fixed-schema sources, checkpointing and incremental runs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from catchwork.sinks.merged import MergedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import SCHEMAS
from catchwork.storage import (
    join_path,
    count_matches,
    literal,
    make_folder,
    scratch_folder,
)

# By default Spark skips files over a week older than the newest one, which could drop late uploads from a device.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, **options: str | int
) -> DataFrame:
    """Read a directory of Parquet files as a stream with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .options(**MAX_FILE_AGE_OPTIONS, **options)
        .parquet(literal(input_dir))
    )


def replay_batches(
    spark: SparkSession, batches: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Replay batches in order as one stream. Micro-batches are split by file count, so boundaries are approximate."""
    input_dir = scratch_folder(spark, "inbox")
    file_counts = [0]
    make_folder(spark, input_dir)
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        file_counts.append(count_matches(spark, input_dir, "*.parquet"))
    max_files = max(
        (after - before for before, after in pairwise(file_counts)), default=1
    )
    return read_parquet_stream(spark, input_dir, schema, maxFilesPerTrigger=max_files)


def current_batch_timestamp() -> Column:
    """Return the micro-batch timestamp, which distinguishes it from earlier batches and is stable across retries."""
    return F.current_timestamp()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late they arrive.

    Spark sends all duplicates of a row to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_arrow_batches, stream.schema.toNullable()
    ).dropDuplicates()


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `handler`, which must be idempotent.

    For stateful streams, `handler` must evaluate the batch exactly once, since evaluation is what advances the state.
    """
    return stream.writeStream.outputMode(mode).foreachBatch(handler)


def upsert_writer(aggregated: DataFrame, table: MergedTable) -> DataStreamWriter:
    """Build a writer that upserts the aggregate rows updated by each micro-batch into `table`."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, updates)

    return foreach_batch_writer(aggregated, upsert_batch, "update")


def append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet table with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoints in one output folder so it can resume after a restart."""

    feeds: Sequence[str]
    # Whether a backfill must run each batch in full through all of the job's queries before starting the next.
    batch_by_batch = False

    def __init__(self, output: OutputFolder):
        self.output = output

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return writers by query name, given one stream per table in `feeds`. A query may depend on an earlier one."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def open_feeds(self, *input_dirs: str) -> list[DataFrame]:
        """Open one stream per feed from its input directory."""
        feeds = zip(input_dirs, self.feeds, strict=True)
        return [
            read_parquet_stream(self.output.spark, input_dir, SCHEMAS[table])
            for input_dir, table in feeds
        ]

    def _start(
        self, name: str, writer: DataStreamWriter, **trigger: str | bool
    ) -> StreamingQuery:
        return (
            writer.option("checkpointLocation", self.output.path("checkpoints", name))
            .trigger(**trigger)
            .start()
        )

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with a trigger such as `processingTime='5 minutes'`."""
        return [
            self._start(name, writer, **trigger)
            for name, writer in self.writers(*streams).items()
        ]

    def _drain(self, *streams: DataFrame) -> DataFrame:
        for name, writer in self.writers(*streams).items():
            query = self._start(name, writer, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()

    def catch_up(self, *input_dirs: str) -> DataFrame:
        """Process the files added to the input directories since the last run and return the result."""
        return self._drain(*self.open_feeds(*input_dirs))

    def backfill(self, *feed_batches: Sequence[DataFrame]) -> DataFrame:
        """Run a new job over historical data, given one sequence of batches per feed in arrival order."""
        if not self.batch_by_batch:
            feeds = zip(feed_batches, self.feeds, strict=True)
            return self._drain(
                *(
                    replay_batches(self.output.spark, batches, SCHEMAS[table])
                    for batches, table in feeds
                )
            )
        root = scratch_folder(self.output.spark, "inbox")
        input_dirs = [join_path(root, table) for table in self.feeds]
        for current_batches in zip_longest(*feed_batches):
            for input_dir, batch_df in zip(input_dirs, current_batches):
                if batch_df is not None:
                    batch_df.write.mode("append").parquet(input_dir)
            self.catch_up(*input_dirs)
        return self.result()
