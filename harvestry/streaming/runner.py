"""Start a streaming query with its checkpoint, trigger and state store configuration."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from harvestry.storage.spec import TableSpec
from harvestry.warehouse.catalog import Warehouse

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    sink: TableSpec,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume the query for ``sink``. Session state store settings take precedence."""
    warehouse[sink].create()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = warehouse.root / "_checkpoints" / sink.name
    conf = warehouse.spark.conf
    unset_keys = [key for key in _ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None]
    # A query copies the session config on start, so these settings can be reverted immediately.
    try:
        for key in unset_keys:
            conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        return (
            writer.option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
