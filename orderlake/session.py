"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Of stored tables and steps; wide order rows take much less room than with Spark's default, snappy.
COMPRESSION = "zstd"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without the
    setting gets a fresh folder of its own; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder (HDFS, S3, ...) on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="orderlake-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    return shared_dir(spark)


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Set these on the session inside the block, and put back what was there."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_SCOPES = threading.local()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/orderlake-work/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    for scope in getattr(_SCOPES, "stack", []):
        scope.append(path)
    return path


@contextlib.contextmanager
def work_scope(spark: SparkSession):
    """Remove the work folders created inside the block when it ends.

    Only for blocks whose results no longer read those folders, such as a
    job that has written its tables and collected its report.  Folders made
    outside the block, and every path given by a caller, are left alone.
    """
    made: list[str] = []
    stack = getattr(_SCOPES, "stack", None)
    if stack is None:
        stack = _SCOPES.stack = []
    stack.append(made)
    try:
        yield made
    finally:
        stack.remove(made)
        jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


MIB = 1024 * 1024


def scale_settings(
    input_bytes: int,
    shuffle_fraction: float = 0.3,
    split_bytes: int = 256 * MIB,
    shuffle_partition_bytes: int = 256 * MIB,
) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Scan splits of ``split_bytes``; an initial shuffle width that gives about
    ``shuffle_partition_bytes`` per reducer for the share of the input that
    is shuffled after pruning; adaptive execution then coalesces small
    partitions and splits skewed join partitions at runtime.
    """
    shuffle_bytes = max(1, int(input_bytes * shuffle_fraction))
    partitions = max(200, -(-shuffle_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Also split a hot key where an aggregation follows its join without a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, **kwargs) -> dict[str, str]:
    """Set :func:`scale_settings` on the session (before starting stateful streams)."""
    settings = scale_settings(input_bytes, **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
