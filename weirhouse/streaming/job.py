"""Base classes for streaming jobs: working directory, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirhouse.session import run_concurrently, preferring
from weirhouse.sources.folders import Folder
from weirhouse.sources.schemas import union_all

# RocksDB keeps growing state off the heap, changelog checkpointing uploads only the changes, and
# disabling row count tracking avoids a key lookup before each write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint, state and output in one directory and resumes from it on restart.

    ``inputs`` names the source table that defines the schema of each input stream.
    """

    inputs: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.checkpoint = folder / "checkpoint"

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``. Defaults to a union of the inputs."""
        return union_all(streams)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the job's stores.

        A batch that is used more than once must be ``materialized``. Caching it is not enough:
        a plan that references it twice misses the cache and reruns the stateful operators.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the rows the job has stored or emitted so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"30 seconds"``, or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with ExitStack() as stack:
            for key, value in STATE_SETTINGS.items():
                stack.enter_context(preferring(self.spark, key, value))
            return writer.foreachBatch(self.apply).start(
                checkpointLocation=self.checkpoint.path
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()

    @contextmanager
    def running(self, *streams: DataFrame) -> Iterator[Callable[[], None]]:
        """Run a query within the context, yielding a function that blocks until all available input is processed."""
        query = self.start(*streams, every="0 seconds")

        def drain() -> None:
            # Wait twice: a source poll that began before this call may end the first wait early.
            query.processAllAvailable()
            query.processAllAvailable()

        try:
            yield drain
        finally:
            query.stop()

    def together(self, *steps: Callable) -> list:
        """Run independent steps of a micro-batch concurrently and return their results."""
        return run_concurrently(self.spark, steps)


class ClosingJob(StreamJob):
    """A job that buffers rows while awaiting more input and flushes them when the input ends."""

    @abstractmethod
    def release(self, batch_name: str) -> None:
        """Flush the remaining buffered rows as a final batch."""

    def finish(self) -> None:
        """Mark the job as permanently finished and flush its buffered rows. Idempotent."""
        (self.folder / "finished").create()
        self.release("final")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if (self.folder / "finished").exists():
            raise RuntimeError(
                f"the job in {self.folder.path} is finished and takes no more input"
            )
        return super().start(*streams, every=every)
