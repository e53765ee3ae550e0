"""Spark session helpers: a local session for command-line use and the shared
work folder that jobs write intermediate and output tables into."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WORK_SUBDIR = "practice_atlas"

#: Arrow batch between Spark and a Python worker. Spark's usual 64 MB is held
#: several times over on both sides, for each core.
BATCH_BYTES = 8 << 20


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local-mode session with the settings every job here assumes."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("practice_atlas")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse directory is
    used and registered as the checkpoint directory, so that lineage cuts and
    streaming checkpoints land on the same shared storage as tables.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            folder = checkpoint
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_checkpoints"
        require_shared(spark.sparkContext.master, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def require_shared(master: str, folder: str) -> None:
    """Raise if executors on other machines would each write to a disk of their own."""
    if not master.startswith("local") and (folder.startswith("file:") or "://" not in folder):
        raise ValueError(f"set spark.checkpoint.dir to storage that all executors share; {folder} is on a local disk")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work folder."""
    return f"{shared_dir(spark)}/{_WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialise(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a parquet table in the shared work folder and
    read back: the plan is computed a single time, later steps read the
    stored rows, and a lost executor never sends them back to the inputs."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def staged(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """Like :func:`materialise`, also returning the folder, for callers that
    remove it with :func:`remove_staged` once nothing reads it any more."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder written by :func:`staged` in this same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def first_file(spark: SparkSession, path: str) -> str | None:
    """A file with content under ``path`` that Spark's readers would take, or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return path
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            continue
        found = first_file(spark, status.getPath().toString()) if status.isDirectory() else None
        if found or (status.isFile() and status.getLen() > 0):
            return found or status.getPath().toString()
    return None


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables opened inside have their folders listed by a few tasks for each core.
    Spark's usual 10,000 tasks take far longer to start than to list a folder each."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def map_batches(rows: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with batches of ``BATCH_BYTES`` at most.
    The limit holds for the rest of the session."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(run, schema)
