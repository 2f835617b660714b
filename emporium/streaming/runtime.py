"""Stream sources, keyed change sinks and the runner shared by streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.sources.schemas import RAW_SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HDFS_DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table of ``folder`` read as a stream of its Parquet files.

    A table stored as one file ``<name>.parquet`` is picked out of the folder
    by name; a table stored as a folder of files streams that folder.
    """
    jvm = spark.sparkContext._jvm
    path = f"{folder.rstrip('/')}/{name}.parquet"
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) instead of executor memory, unless another store was chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, HDFS_DEFAULT) == HDFS_DEFAULT:
        spark.conf.set(key, ROCKSDB)


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoint."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def append_changes(output: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending a batch's rows tagged with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    return write


def latest_per_key(spark: SparkSession, output: str, keys: Sequence[str], schema_cols: Sequence[str]) -> DataFrame:
    """Each key's row from the newest batch that wrote it.

    Rows written twice by a replayed batch are identical, so any of them
    may be kept.
    """
    changes = spark.read.parquet(output)
    newest = changes.groupBy(*keys).agg(F.max("_batch").alias("_newest"))
    cond = [changes[k].eqNullSafe(newest[k]) for k in keys] + [changes["_batch"] == newest["_newest"]]
    latest = changes.join(newest, cond, "left_semi")
    return latest.dropDuplicates(list(keys)).select(*schema_cols)


class VersionedTable:
    """A table with one row per key, kept as whole versions plus the changes since the newest one.

    Batches append their rows under ``changes/batch=<id>``. :meth:`fold` merges
    the newest version with later changes into the next one, so a run reads what
    is new and one copy of the table, not the whole log. A version counts once its
    marker file stands. A replayed batch appends equal rows to its own folder, and
    one row per key and batch is kept, so it changes nothing. Older versions and
    folded changes are never read again; drop them by age.
    """

    MARKER = "_FINISHED"

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str):
        self.spark, self.keys, self.schema = spark, list(keys), schema
        self.changes, self.versions = f"{root}/changes", f"{root}/versions"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.changes}/batch={batch_id}")

    def _found(self, pattern: str) -> list:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath() for status in fs.globStatus(path) or []]

    def _newest_version(self) -> tuple[int, str | None]:
        """Last batch of the newest finished version, and its folder."""
        found = [p.getParent() for p in self._found(f"{self.versions}/*/{self.MARKER}")]
        return max(((int(p.getName().split("-")[0]), p.toString()) for p in found), default=(-1, None))

    def fold(self) -> DataFrame:
        """Write a new version if batches came in since the newest one; return the table as it stands."""
        base, folder = self._newest_version()
        last = max((int(p.getName().split("=")[1]) for p in self._found(f"{self.changes}/batch=*")), default=-1)
        read = self.spark.read.schema(f"{self.schema}, batch bigint")
        if last > base:
            rows = read.parquet(self.changes).filter(F.col("batch") > base)
            if folder:
                rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(folder).withColumn("batch", F.lit(base)))
            values = [c for c in rows.columns if c not in (*self.keys, "batch")]
            newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
            folder = f"{self.versions}/{last}-{uuid.uuid4().hex}"
            newest.select(*self.keys, "row.*").write.parquet(folder)
            marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, self.MARKER)
            marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)


def start_to_end(
    df: DataFrame,
    paths: StreamPaths,
    output_mode: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start processing everything available now, in as many batches as the
    source allows; the query then stops by itself. Progress is kept in the
    checkpoint, so the next run resumes after the last committed batch."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", paths.checkpoint)
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", paths.output)
    return writer.trigger(availableNow=True).start()


def run_to_end(
    df: DataFrame,
    paths: StreamPaths,
    output_mode: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_to_end`, and wait until the query has stopped."""
    query = start_to_end(df, paths, output_mode, sink, name)
    query.awaitTermination()
    return query
