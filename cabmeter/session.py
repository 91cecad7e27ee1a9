"""Session settings and shared-storage locations for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Streaming state (seen record keys, open windows, route counts) can outgrow
# executor memory; RocksDB keeps it on local disk with changelog checkpoints.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings every job relies on: UTC for any timestamp rendering and adaptive
# execution so that small join sides and skewed partitions are re-planned at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    **STATE_CONF,
    # Let Spark remove the checkpoint files of lineage cuts once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "cabmeter", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the job defaults applied (existing sessions are reused)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Set the session's state store for the streaming queries it starts from now on.

    Jobs that carry values of their own on need it, also in sessions that
    ``build_session`` did not make. A restarted query keeps the store it began with.
    """
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming checkpoints, lineage cuts and job tables.

    It is the cluster's ``spark.checkpoint.dir``. Where that is unset, a folder
    in the warehouse is used, which executors share as well; never a temporary
    folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
