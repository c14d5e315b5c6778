"""Session helpers: a shared scratch folder and the session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders that a task writes to at once, before it sorts its rows by folder instead.
OPEN_FILES = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, since intermediate tables have to survive the
    loss of an executor.  Only a local session without the setting gets a
    folder of its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    local = tempfile.mkdtemp(prefix="fieldatlas-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or os.environ.get("TZ", "UTC")


@contextmanager
def open_files(spark: SparkSession, files: int = OPEN_FILES) -> Iterator[None]:
    """Lets tasks write to several folders at once, so that rows with long lists or texts are not sorted."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, files)
    try:
        yield
    finally:
        spark.conf.set(key, before)
