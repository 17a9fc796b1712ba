"""Session settings every job relies on, and the shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Rental times are UTC wall-clock text; day keys and epoch seconds must not move with the host zone.
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone every rental time is recorded in."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, also made the folder that
    ``DataFrame.checkpoint()`` writes to.

    On a cluster this folder must be set by the deployment, since it has to be visible to every
    executor. Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # The context's folder is a unique child of the configured root.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hirelens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage, so later steps and
    task retries read the stored rows instead of recomputing them (never a machine-local copy)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder, for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_fs_path(path: str) -> str:
    """A ``file:`` URI as a plain local path; other paths unchanged."""
    return path[len("file:"):] if path.startswith("file:") else path


# Bytes per shuffle partition and per scan split that keep a task's working set well inside an
# executor core's share of memory (a few GB), with spill as the fallback.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Shuffle bookkeeping grows with map tasks x reduce partitions; beyond this, adaptive coalescing and
# larger advisory sizes do better than more partitions.
MAX_SHUFFLE_PARTITIONS = 50_000


def scale_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    The shuffle starts with about one partition per ``target_partition_bytes`` of input (at least 200,
    at most ``MAX_SHUFFLE_PARTITIONS``); adaptive execution then coalesces small partitions, splits
    skewed ones in joins and rebalanced writes, and turns sort-merge joins into broadcasts when a
    side proves small at run time.
    """
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files below ``paths``, from file-system metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return int(total)


def configure_for_input(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Apply ``scale_settings`` for the inputs below ``paths``; returns what was set."""
    settings = scale_settings(input_bytes(spark, paths))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
