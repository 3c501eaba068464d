"""Spark session setup with recommended settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each expression costs several JVM calls per Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many outputs exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streams with state for every event id or listing need to store it on disk, not on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "trackmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone a session for stateful streaming, using RocksDB unless another state store is configured.

    Every micro-batch commits every state partition, so shuffle partitions default to one per core when unset.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        **STREAMING_SETTINGS,
    }
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if key in defaults or (
            inherited_conf.get(key) != value and new_session.conf.isModifiable(key)
        ):
            new_session.conf.set(key, value)
    return new_session
