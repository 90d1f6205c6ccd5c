"""Session settings and the shared work folder.

The library never changes settings of a session it is given. ``build_session``
is a convenience for command-line runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE re-plans joins at run time: it turns a
#: shuffle join into a broadcast join only when the measured side is small,
#: splits skewed join partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: State store for the unbounded stream-stream join: RocksDB keeps join state
#: off the JVM heap, checkpoints only what changed in each batch, and shares
#: one bounded memory budget among all state stores of an executor. Not
#: tracking the total row count saves a read before every write (about a
#: quarter of the state time at a million rows); the state-row gauge in the
#: query progress then reads 0, while memory and size metrics remain. Join
#: state format 3 keeps a join's four stores in one RocksDB instance per
#: partition (about half the memory at a million rows); like the provider, it
#: is fixed in the checkpoint at the first start.
ROCKSDB_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

#: Many small files: a few tasks list the new files of a batch, and each task
#: reads many of them. By default every file is listed in a task of its own, up
#: to 10,000, and counts as 4 MB or more when files are dealt to tasks, so that
#: task results on their way to the driver grow with the number of files.
SMALL_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "262144",
}


def build_session(
    app_name: str = "streamfeeds",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    When neither is set, a local-mode session gets a fresh folder of its own;
    on a cluster that is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; streaming jobs need a shared "
                "folder for checkpoints and sink tables"
            )
        root = tempfile.mkdtemp(prefix="streamfeeds-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under ``checkpoint_root`` for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
