"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.sources.outputs import Outputs

# Every state store partition writes files in every micro-batch, so use only a few for small state (one row per hour).
SMALL_STATE_PARTITIONS = 4

# State that grows with the data is kept off-heap in RocksDB. Changelog checkpointing uploads only each batch's changes.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def state_partitions_conf(num_partitions: int) -> dict[str, str]:
    """Return the config for a query's state partition count. It takes effect only when the query first starts."""
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    name: str,
    every: str | None,
    output_mode: str = "append",
    conf_overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``progress/<name>``.

    With a trigger interval such as ``every="15 minutes"``, it runs until stopped; otherwise it processes all available
    data and terminates. ``conf_overrides`` apply only to this query: it copies the session config at startup, and the
    original values are then restored.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", outputs.path(f"progress/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    session_conf, conf_overrides = stream_df.sparkSession.conf, conf_overrides or {}
    with _query_start_lock:
        original_conf = {key: session_conf.get(key, None) for key in conf_overrides}
        try:
            for key, value in conf_overrides.items():
                session_conf.set(key, value)
            return writer.start()
        finally:
            for key, value in original_conf.items():
                if value is None:
                    session_conf.unset(key)
                else:
                    session_conf.set(key, value)
