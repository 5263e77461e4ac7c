"""Session set-up and the shared work folder.

Every job that cuts lineage or writes intermediate tables does so under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to every
executor (HDFS, S3, a shared mount); a machine-local temporary folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Review feeds may repeat a key inside an object that no rating needs.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trustgraph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def _require_local(spark: SparkSession) -> None:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share; "
                         f"a folder of one machine cannot serve the cluster at {master}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    Without either, a local session works under its warehouse folder, and a warning says so;
    a session on a cluster fails.
    """
    root = _configured_root(spark)
    if not root:
        _require_local(spark)
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/trustgraph-work"
        log.warning("spark.checkpoint.dir is not set; writing intermediate tables under %s",
                    root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; a local session without one gets ``fallback``
    (``spark.checkpoint.dir`` is fixed at start-up, so the fallback goes to the SparkContext)."""
    root = _configured_root(spark)
    if not root:
        _require_local(spark)
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
