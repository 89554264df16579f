"""Session and shared-folder helpers.

Jobs that write tables, models or streaming checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the session; callers that run
without one (local tests) set it themselves before calling a job.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: Bytes of compressed files that ``spread`` gives to one partition.
SPREAD_BYTES = 4 << 20
#: Setting that removes the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folder of the innermost ``scratch`` block.
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE on, UTC, Arrow transfer, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session has no cluster folder: give it a fresh one of its own.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables, models or stream "
            "checkpoints need a shared folder")
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "tables", "census_clean")``."""
    return os.path.join(shared_dir(spark), "tessera", *parts)


def source_path(spark: SparkSession, root: str, *parts: str) -> str:
    """``output_path`` for what a job makes from the tables in ``root``: every input folder has
    its own, so a run over one leaves the results of another readable."""
    return output_path(spark, hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16], *parts)


def write_table(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet, replacing earlier output (a rerun never appends), and return
    the written table read back, which also cuts the lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Tables saved inside the block go to a new folder that is removed at its end, but for those
    that are said to outlive it."""
    folder = f"{shared_dir(spark)}/scratch-{uuid4().hex}"
    token = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, outlives: bool = False) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back, so
    that later steps neither repeat its work nor depend on the executors that did it. The shuffle
    files of the write are dropped as soon as it is done."""
    spark = df.sparkSession
    parent = None if outlives else _scratch.get()
    path = f"{parent or shared_dir(spark)}/table-{uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Inside the block, column names that differ in case only are different columns."""
    name = "spark.sql.caseSensitive"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def input_bytes(df: DataFrame) -> int:
    """Bytes of the files that ``df`` reads. They come from the plan, so no job runs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def parts_for(df: DataFrame, part_bytes: int | None = None) -> int:
    """Partitions for the rows of ``df``, which reads files only: one per core, or more when a task
    would get over ``part_bytes`` (``SPREAD_BYTES``) of the files."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(input_bytes(df) / (part_bytes or SPREAD_BYTES)))


def spread(df, key: str | None = None, part_bytes: int | None = None):
    """Spread a small input over the cluster before CPU-heavy per-row work (text parsing, pixel
    kernels). A file with one row group is one scan split, however many cores wait. When the files
    that ``df`` reads hold too little for a full split per core, it is repartitioned by ``key`` (or
    round robin), with a partition per core or more: none gets much over ``part_bytes``
    (``SPREAD_BYTES``) of the files, so that a task's share doesn't grow with the input. Larger
    inputs keep their splits and pay no extra shuffle. File sizes come from the plan, so no job runs."""
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if input_bytes(df) >= target * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        return df
    parts = parts_for(df, part_bytes)
    return df.repartition(parts, key) if key else df.repartition(parts)
