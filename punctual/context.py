"""Where jobs write intermediate tables and checkpoints.

Jobs cut long lineages by writing a table into the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent (a local
run or a test) does the job create a fresh folder of its own and register it.
Every run writes under a new, uniquely named subfolder, so nothing written by
an earlier run is ever overwritten or removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedFolderMissing(RuntimeError):
    """A cluster run needs ``spark.checkpoint.dir`` to name shared storage."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only for local runs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise SharedFolderMissing("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="punctual-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting the lineage.

    A lost executor then recomputes from the written files instead of
    replaying the whole plan that produced them.  With ``partition_by`` a
    later filter on those columns reads only the matching folders.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Give a folder that this run has finished writing its final name, in one step; ``target`` must not exist."""
    fs, source = _filesystem(spark, finished)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(name) or not fs.rename(source, name):
        raise FileExistsError(f"cannot publish {finished} as {target}")


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or fitted parameters); never overwrites."""
    fs, hpath = _filesystem(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _filesystem(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
