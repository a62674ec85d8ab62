"""Session settings and the shared work folder.

Jobs that must save intermediate or final tables write them under the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a lost executor never loses a saved table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# join sides, skew-join splitting, partition coalescing) and ANSI semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming de-duplication keeps one key per event id: RocksDB keeps that
    # state on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "shiftwise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for saved tables: the session's checkpoint folder."""
    folder = _configured_dir(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor "
            "can reach (for example with SparkContext.setCheckpointDir)"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/shiftwise-runs/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a glob ``pattern``, on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().toString() for found in fs.globStatus(hpath) or []]
