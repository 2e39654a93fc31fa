"""Session helpers: a tuned session for command-line runs and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Scheduled runs submit several reports at once; share the cluster fairly.
    "spark.scheduler.mode": "FAIR",
    # Measured broadcast sides are checkpointed; remove their files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for inputs of many terabytes: start shuffles with many partitions so
# that no reducer spills heavily, let adaptive execution merge them to about
# 256 MB each, split any partition five times the median (and over 512 MB),
# and read files in 256 MB splits.
LARGE_INPUT = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def build_session(master: str | None = None, app_name: str = "tabulon",
                  shuffle_partitions: int | None = None, large_input: bool = False,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports are tuned for.

    Adaptive execution stays on so that joins against small aggregated sides
    become broadcasts at run time, skewed partitions are split, and shuffle
    partitions are coalesced to the data actually produced.  ``large_input``
    adds :data:`LARGE_INPUT`; ``shuffle_partitions`` and ``extra`` override.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**_RECOMMENDED, **(LARGE_INPUT if large_input else {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written results.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    one set with ``SparkContext.setCheckpointDir``).  Only a local-mode
    session without either gets a fresh temporary folder; on a cluster a
    machine-local folder would not be visible to every executor, so the
    setting is required there.  The folder is also installed as the
    SparkContext checkpoint folder, which ``DataFrame.checkpoint`` uses.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if configured:
        if not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if (context.master or "").startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-"))
        return context.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
