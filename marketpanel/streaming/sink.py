"""Exactly-once streaming sink that publishes one warehouse release per micro-batch."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketpanel.runtime.scratch import materialize, is_local_mode
from marketpanel.schema import Table
from marketpanel.sources.warehouse import Release, Warehouse

# Revisions may arrive arbitrarily late, so no watermark bounds the state. Keep it on disk in
# RocksDB rather than on the heap, unless the session is configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the logic that writes each micro-batch to the warehouse.

    Attributes:
        name: Identifies the job's checkpoint and progress within a warehouse.
        tables: The tables that the job creates if they don't exist yet.
        apply: Stages the changes for one micro-batch.
        capture: Materializes a micro-batch once, so that ``apply`` can reuse it.
    """

    name: str
    stream: DataFrame
    tables: Sequence[Table]
    apply: Callable[[Release, DataFrame], None]
    output_mode: str = "append"
    capture: Callable[[DataFrame, SparkSession], DataFrame] = materialize

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or run until caught up if None."""
        with warehouse.release() as release:
            release.create(*self.tables)
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", warehouse.root.path(f"checkpoints/{self.name}")
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(
                lambda batch_df, batch_id: self.publish(warehouse, batch_df, batch_id)
            )
        )
        with _start_lock, _apply_default_settings(
            warehouse.spark, _get_stream_settings(warehouse.spark)
        ):
            return writer.start()

    def publish(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes together with its ID, unless it is already committed.

        Spark replays a batch if the query stops before checkpointing it. A replayed batch must
        still be fully consumed, since reading it is what updates the streaming state.
        """
        with warehouse.release() as release:
            materialized_df = self.capture(batch_df, warehouse.spark)
            if batch_id > release.notes.get(self.name, -1):
                self.apply(release, materialized_df)
                release.notes[self.name] = batch_id


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults, with one shuffle partition per core in local mode.

    State partitions are never coalesced, so Spark's default of 200 would overload one machine.
    """
    if is_local_mode(spark):
        cores = spark.sparkContext.defaultParallelism
        return STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}
    return STATE_SETTINGS


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set; a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
