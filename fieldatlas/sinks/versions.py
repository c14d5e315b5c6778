"""Tables kept as whole versions, so that readers see the old one until the new one is complete.

A version is a subfolder ``v=<n>``.  It counts once its writer has left the success marker,
which Spark writes last; a run that breaks off therefore changes nothing for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The versions under ``root``, and whether each is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [st.getPath() for st in fs.listStatus(path) if st.isDirectory() and st.getPath().getName().startswith("v=")]
    return {int(f.getName()[2:]): fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")) for f in folders}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest complete version under ``root``."""
    return max((n for n, complete in _versions(spark, root).items() if complete), default=None)


def write_version(df: DataFrame, root: str) -> int:
    """Writes ``df`` as the next version under ``root`` and returns its number.

    ``df`` may read the version before.  Two writers at a time get the same number, and one of
    them fails.
    """
    number = max(_versions(df.sparkSession, root), default=-1) + 1
    df.write.parquet(f"{root}/v={number}")
    return number


def read_version(spark: SparkSession, root: str, schema, version: int | None = None) -> DataFrame:
    """The newest complete version under ``root``, or ``version``; no rows if there is none."""
    version = latest_version(spark, root) if version is None else version
    return spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(f"{root}/v={version}")


def drop_version(spark: SparkSession, root: str, number: int) -> None:
    """Removes a version that the caller has written itself in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/v={number}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
