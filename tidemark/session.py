"""Session helpers: a tuned local session and the shared folder for durable state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every report relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time; UTC keeps calendar days stable; the
# RocksDB state store keeps large streaming state (one entry per delivered
# update for de-duplication) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "tidemark", driver_memory: str = "16g"
) -> SparkSession:
    """A local session with the recommended settings, for development and tests.

    In local mode the driver JVM runs every task, so its heap is the memory
    that matters; it only applies when this call starts the JVM.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    The context's checkpoint folder is set from it when unset, so that
    ``DataFrame.checkpoint()`` writes to the same shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a Spark Connect session has no local context; the server uses its own setting
    if not d and sc is not None:
        d = sc.getCheckpointDir()
    if not d:
        raise ValueError("spark.checkpoint.dir must name a shared folder for checkpoints and job state")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


_steps: list[list[str]] = []  # folders written by ``stored`` inside each open ``stored_alone``
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """The session with other values of SQL settings, for the jobs that run inside."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def small_batches(spark: SparkSession):
    """Jobs inside hand rows to Python 4 MB at a time.

    Spark's own limit is far higher.  Both sides hold a batch in memory outside the
    heap, for each task that runs, and keep much of that memory afterwards.
    """
    return settings(spark, **{BATCH_BYTES: "4m"})


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder and read back.

    It cuts lineage, so that later stages reread files instead of computing
    again, also after an executor is lost.  The shuffle files of the written step
    are removed at its end, so that a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    with settings(spark, **{SHUFFLE_CLEANUP: "true"}), small_batches(spark):
        df.write.parquet(path)
    if _steps:
        _steps[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The result of ``make`` stored, and the steps that ``make`` itself stored removed.

    For results that are much smaller than the steps to them.
    """
    steps: list[str] = []
    _steps.append(steps)
    try:
        df = make()
    finally:
        _steps.pop()
    result = stored(df, job)
    sc = df.sparkSession.sparkContext
    for folder in steps:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    return result
