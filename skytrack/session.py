"""Session construction and shared working folders.

Jobs that stage intermediate results, cut lineage or keep streaming checkpoints
write below the folder the cluster names in ``spark.checkpoint.dir``: a location
every executor can reach (HDFS, object storage or a shared mount). The setting
is read from the running session; a local folder is created only when the
session runs in local mode and leaves it unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "skytrack", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits shuffle partitions
    from runtime sizes; skew-join handling splits oversized join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged data.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set and the session is local, a fresh folder is created and
    registered as the checkpoint dir; on a cluster an unset value is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="skytrack-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, below the shared root (not created)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result once and read it back: later steps, and retries after a lost
    executor, start from the files instead of computing the step again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used inside iterative jobs so that plans do not grow with the number of
    iterations and a lost executor recomputes from the checkpoint, not from the
    start of the loop.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all: under another name, then renamed."""
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/.{name}.tmp"
    hpath, fs = _fs(spark, unfinished)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, unfinished, path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, sorted; empty when the folder does not exist."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder into a (possibly new) parent folder, complete at once."""
    hpath, fs = _fs(spark, source)
    to, _ = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(hpath, to):
        raise OSError(f"cannot move {source} to {target}")


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time."""
    hpath, fs = _fs(spark, path)
    fs.setTimes(hpath, millis, -1)
