"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, AQE for runtime re-planning
# (broadcast of small sides once their real size is known, skew splitting,
# partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "branchmart",
                  extra_conf: dict | None = None) -> SparkSession:
    """A local session with the package defaults; clusters pass their own builder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage and is only read.
    A local session without it gets a fresh folder of its own, set as the
    context's checkpoint folder (core settings cannot change at runtime), so
    every later call finds the same one.
    """
    context_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # setCheckpointDir makes a new sub-folder on every call, so only once
        if not context_dir.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context_dir.isDefined():
        # set earlier in this session: the context keeps a sub-folder of the root
        root = context_dir.get().rstrip("/").rsplit("/", 1)[0]
        return root[len("file:"):] if root.startswith("file:") else root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="branchmart-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run's state or output."""
    root = checkpoint_root(spark)
    if root.startswith("file:") or "://" not in root:
        local_root = root[len("file:"):] if root.startswith("file:") else root
        os.makedirs(local_root, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{purpose}-", dir=local_root)
    # Object stores have no real folders; a unique prefix is enough.
    import uuid

    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def release_files(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps now.

    It deletes them once the driver's JVM has collected the objects that stood
    for them, which may not happen for half an hour. Jobs of many shuffles
    call this between their steps, so that executors don't keep all of them.
    """
    spark.sparkContext._jvm.java.lang.System.gc()


def sized_conf(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings sized to the input, for a cluster session builder.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two waves of the cluster's cores); AQE then coalesces the
    small ones and splits skewed ones, so partitions stay within executor
    memory at any scale.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 256 << 20)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(target_partition_bytes, 256 << 20)),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
