"""Session settings and the storage locations a job may write to.

Jobs never invent machine-local folders. Scratch output (hand-off files,
lineage cuts, stream checkpoints) goes below the shared folder named by
``spark.checkpoint.dir``; published tables go below the catalog's warehouse.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming de-duplication keeps every key seen; RocksDB holds it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "courtside",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (``spark.checkpoint.dir``).

    The setting must point at storage every executor can reach. It is read,
    never invented: a session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_token() -> str:
    """A unique, time-ordered token naming one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/courtside/{purpose}/{run_token()}"


def ship_by_value(*modules) -> None:
    """Serialize the code of ``modules`` into the tasks that call it.

    Functions that run in Python workers (``mapInPandas``, ``applyInPandas``)
    are normally pickled by reference, which needs the package installed on
    every executor. Registering their modules by value ships the code with
    the task instead, so a job also runs where only the driver has it.
    """
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
