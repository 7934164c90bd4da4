"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or publish to a folder write
under the folder the cluster names in ``spark.checkpoint.dir``. It is read
from the session; a private folder is made only when nothing is configured,
as on a laptop or in tests.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC instants, runtime re-planning of joins
# and partition counts, skew splitting, and streaming state kept off the JVM
# heap in RocksDB with incremental (changelog) checkpoints.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "footfall",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect; the web UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    When none is set, a private folder is made and registered so that later
    calls agree; that only suits single-machine runs.
    """
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError):
        sc = None  # Spark Connect: only the configuration is visible
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and sc is not None:
            sc.setCheckpointDir(root)
    if not root:
        root = tempfile.mkdtemp(prefix="footfall-")
        log.warning("spark.checkpoint.dir is not set; using %s, which only suits one machine", root)
        if sc is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under :func:`checkpoint_root` and reads it back.

    This cuts the lineage like ``checkpoint()``, and the columnar copy is
    compressed and lets later reads prune columns and push filters down.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`checkpoint_root` for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
