"""A streaming sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadledger.runtime.scratch import materialize, scratch_scope
from roadledger.runtime.session import temporary_settings
from roadledger.sources.store import Changes, Store

# Streaming state is never evicted, so keep it in RocksDB unless the session overrides this.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    job_name: str,
    build_changes: Callable[[DataFrame], Changes],
    trigger: Mapping[str, Any],
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes together with its batch ID.

    Spark replays the last batch after a failure, and the ID shows whether that batch is already
    committed. The checkpoint is kept inside the store's directory, so the two can't be separated.

    Each batch is materialized first. Stateful operators then run exactly once, even for a skipped
    batch, and the remaining work runs in the store's session, where adaptive query execution is
    enabled and the actual batch size determines the join strategy.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized = materialize(batch, store.spark)
            store.commit_once(job_name, batch_id, lambda: build_changes(materialized))

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    # A query copies its session's settings at startup.
    with temporary_settings(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        return writer.option(
            "checkpointLocation", f"{store.root}/_streams/{job_name}"
        ).start()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: spark.conf.get(key, None) or default
        for key, default in _ROCKSDB_STATE_SETTINGS.items()
    }
