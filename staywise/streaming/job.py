"""Base class for streaming jobs, covering the output directory, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staywise.sources.scratch import resolve_output_folder

# State grows with the number of keys, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streaming queries whose tables and checkpoints share an output directory. Reusing it resumes the job."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    @abstractmethod
    def sinks(self, *inputs: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def run(self, *inputs: DataFrame, every: str | None = None) -> DataFrame:
        """Process all available data and return the result, or run on a trigger interval such as ``every="1 minute"``.

        If one query fails, the others are stopped and its error is raised.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            with _apply_default_settings(self.spark, _STATE_STORE_SETTINGS):
                for name, sink in self.sinks(*inputs).items():
                    checkpoint_dir = f"{self.folder}/checkpoints/{name}"
                    queries.append(
                        sink.trigger(**trigger)
                        .option("checkpointLocation", checkpoint_dir)
                        .start()
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries retain the configs they were started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
