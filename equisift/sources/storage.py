"""Working storage for materialised stages.

Intermediate tables, models and snapshots go under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system every executor can
reach.  A session on one machine may leave it unset and gets a fresh local folder; on a
cluster that would scatter the files over the executors' disks, so there it is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class NoSharedFolder(RuntimeError):
    """A cluster session names no folder that all its executors share."""


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="equisift-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the checkpoint folder; ``unique`` appends a fresh run id."""
    segs = [checkpoint_root(spark), "equisift", *parts]
    if unique:
        segs.append(uuid.uuid4().hex[:12])
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def files_mark(spark: SparkSession, paths: list) -> str:
    """A mark that changes when a file under ``paths`` is added, removed or rewritten: made
    from every file's path, size and modification time, listed by Spark."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(each)).first()
    return f"{n}-{total}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def completed_at(spark: SparkSession, path: str) -> int:
    """When the last Spark write to ``path`` finished, in milliseconds; 0 if none did."""
    fs, marker = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
