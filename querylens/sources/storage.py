"""The shared working folder and atomic folder commits.

Jobs that must cut a long lineage, or that stage output before making it
visible, write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so the
data survives the loss of any one of them.  Only a local session without
that setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="querylens-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are written once as a Parquet table under the checkpoint
    folder and read back, which takes one job (an RDD checkpoint computes
    its input a second time to write it) and gives later steps a columnar
    source with column pruning, filter pushdown and exact size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []


def staging_path(path: str) -> str:
    """A hidden sibling of ``path``, unique to this run.

    Directory readers skip names starting with ``.``, so staged output is
    never seen as part of the table before it is committed.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.staging-{uuid.uuid4().hex}"


def discard_staged(spark: SparkSession, staged: str) -> None:
    """Remove a staging folder that this run made and won't commit."""
    fs, jpath = _fs(spark, staged)
    fs.delete(jpath, True)


def commit_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Make the staged folder visible as ``final`` with one rename.

    Fails when ``final`` already exists, leaving it untouched.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"output folder already exists: {final}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not commit {staged} as {final}")
