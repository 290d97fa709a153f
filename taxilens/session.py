"""Session helpers: the shared working folder and Hadoop file-system checks.

Jobs that write intermediate or result tables (streaming sinks, checkpoints,
landed tables) put them under the cluster's shared checkpoint folder, which
the session names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
The folder must be on storage every executor can reach; a machine-local
temporary folder would lose data when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/taxilens/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop-compatible file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on any Hadoop-compatible file system."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders and globs as they are.

    The file source lists a folder or a glob; a single file is turned into a
    one-file glob of itself by bracketing its last character.
    """
    if any(ch in path for ch in "*?[{") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def rename_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Move folder ``path`` to ``new_path``, which must not exist yet."""
    p, fs = _hadoop_path(spark, path)
    if not fs.rename(p, _hadoop_path(spark, new_path)[0]):
        raise OSError(f"could not rename {path} to {new_path}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete folder ``path``; callers pass only folders they wrote in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
