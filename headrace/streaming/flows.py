"""Run streaming queries continuously, or once over all available data."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from headrace.session import new_shared_path, scratch_space

DEFAULT_INTERVAL = "15 seconds"
MIN_CLUSTER_PARTITIONS = 200

# State that is never evicted outgrows the heap, so use RocksDB unless the session config
# overrides it. As with any state store, checkpoints are written to the shared directory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingStep:
    """A stream with its sink and checkpoint. Triggers when data is available, at most once per ``interval``."""

    stream: DataFrame
    sink: Callable[[DataStreamWriter], DataStreamWriter]
    checkpoint: str
    interval: str = DEFAULT_INTERVAL

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger, resuming from the checkpoint if there is one."""
        return self._start(processingTime=interval or self.interval)

    def run_once(self) -> None:
        """Process all new data since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def catch_up(self, query: StreamingQuery) -> None:
        """Block until the running query has processed all available data."""
        query.processAllAvailable()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.sink(self.stream.writeStream).option(
            "checkpointLocation", self.checkpoint
        )
        spark = self.stream.sparkSession
        with _use_default_settings(
            spark,
            STATE_SETTINGS
            | {"spark.sql.shuffle.partitions": _get_state_partition_count(spark)},
        ):
            return writer.trigger(**trigger).start()


class Poll:
    """A step that polls for work, such as new remote files. Runs every ``interval``, even without new data.

    ``action`` must be idempotent and safe to interrupt. Data it materializes is only kept until it returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        action: Callable[[], object],
        interval: str = DEFAULT_INTERVAL,
    ) -> None:
        self._spark = spark
        self._action = action
        self._interval = interval
        self._lock = threading.Lock()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start polling, driven by a rate source that emits one row per trigger."""
        rate_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        writer = rate_stream.writeStream.foreachBatch(lambda *_: self.run_once())
        writer = writer.option(
            "checkpointLocation", new_shared_path(self._spark, "ticks")
        )
        return writer.trigger(processingTime=interval or self._interval).start()

    def run_once(self) -> None:
        """Run the action once to process pending work."""
        with self._lock, scratch_space():
            self._action()

    def catch_up(self, query: StreamingQuery) -> None:
        """Process pending work now, between triggers of the running query."""
        self.run_once()


class StreamingFlow:
    """A pipeline of steps, ordered upstream to downstream, that start and stop together."""

    def __init__(self, *steps: StreamingStep | Poll) -> None:
        self.steps = list(steps)
        self._queries: list[StreamingQuery] = []

    def start(self, interval: str | None = None) -> None:
        """Start or resume all steps. ``interval`` overrides each step's trigger interval."""
        self.stop()
        for step in self.steps:
            self._queries.append(step.start(interval))

    def stop(self) -> None:
        """Stop all steps. Interrupted batches are reprocessed on restart."""
        while self._queries:
            self._queries.pop(0).stop()

    def refresh(self) -> None:
        """Process all available data through every step, whether or not the flow is running."""
        for step, query in zip(self.steps, self._queries):
            step.catch_up(query)
        if not self._queries:
            for step in self.steps:
                step.run_once()

    def run(self, *, continuous: bool = False) -> None:
        """Refresh once or, if ``continuous``, run until a step fails or the flow is stopped."""
        if not continuous:
            self.refresh()
            return
        try:
            self.start()
            queries = list(self._queries)
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            self.stop()


def _get_state_partition_count(spark: SparkSession) -> str:
    """Use one state partition per core. The count cannot change later, so clusters get a minimum to allow scaling."""
    sc = spark.sparkContext
    return str(
        max(
            sc.defaultParallelism,
            1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS,
        )
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
