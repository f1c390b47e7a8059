"""Shared scratch space for jobs that write intermediate or published tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Only a local-mode session without that setting gets a
folder of its own, because there all tasks run on one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyfold-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


# Folders created by this process; only paths inside them may ever be removed.
_OWNED: set[str] = set()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    path = f"{checkpoint_root(spark)}/keyfold-runs/{label}-{uuid.uuid4().hex}"
    _OWNED.add(path)
    return path


def new_hidden_dir(root: str, label: str) -> str:
    """A fresh folder inside ``root`` that readers skip."""
    path = f"{root}/_{label}-{uuid.uuid4().hex}"
    _OWNED.add(path)
    return path


def adopt(path: str) -> None:
    """Mark a folder that this process wrote under another name as its own."""
    _OWNED.add(path.rstrip("/"))


def _is_owned(path: str) -> bool:
    norm = path.rstrip("/")
    return any(norm == root or norm.startswith(root + "/") for root in _OWNED)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """``remove_owned``, or False when another run created ``path``."""
    return _is_owned(path) and remove_owned(spark, path)


def remove_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively, but only a folder, or inside one, that this process created."""
    if not _is_owned(path):
        raise PermissionError(f"refusing to delete {path}: not created by this run")
    fs, jpath = hadoop_fs(spark, path.rstrip("/"))
    return bool(fs.delete(jpath, True))


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Looked up once: each step of the name is a call to the JVM, and jobs move thousands of files."""
    return jvm.org.apache.hadoop.fs.Path


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` and the path object itself.

    PySpark has no public API for listing, renaming or deleting files, which
    atomic publishing needs; Hadoop's ``FileSystem``, reached through the
    session's JVM gateway, works the same on local disks, HDFS and object stores.
    """
    jpath = _path_class(spark.sparkContext._jvm)(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_empty_file(spark: SparkSession, path: str) -> None:
    """Create ``path``, which then is this run's own, also if an earlier run had left it."""
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, True).close()
    _OWNED.add(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic on HDFS and local disks; object stores copy instead."""
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(jpath)]
