"""Session-level helpers: where jobs keep their files.

Jobs that write (the published master table, run ledgers, streaming
checkpoints) keep their files under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage. Only a local
session without the setting (as in tests) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedFolderMissing(RuntimeError):
    """Raised on a cluster whose session names no ``spark.checkpoint.dir``."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    is not visible to the other machines.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise SharedFolderMissing("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="emporium-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's output under the shared root.

    With ``run_id`` None a new unique folder is returned, so separate runs
    never share or overwrite each other's files.
    """
    run_id = run_id or uuid.uuid4().hex
    return f"{shared_root(spark)}/emporium/{job}/{run_id}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Cuts lineage before iterative work (model fitting, graph rounds): later
    passes read the checkpoint instead of recomputing the plan, and a lost
    executor does not force recomputation from the raw tables.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, as a Parquet table in the shared folder.

    For loops of many rounds: a checkpoint carries the constraints of the plan
    behind it along, which multiply from round to round; a table has none.
    """
    path = job_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["shared_root", "job_folder", "materialize", "stored", "exists"]
