"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.session import path_exists


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on replay keeps output exactly-once."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def earlier_batches(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (partition-pruned by batch id)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(root)
    return df.where(df.batch_id < batch_id).drop("batch_id")


def trigger_options(available_now: bool, interval: str = "1 minute") -> dict:
    """Trigger keywords: process what is there and stop, or keep polling at ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB instead of the executors' heap.

    One that goes on from a checkpoint keeps the kind of state store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
