"""Session settings and the shared folder used for materialised stages.

Jobs cut lineage and persist state in the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or object storage).
The library reads that setting from the session and never invents a machine-local
folder; only tests and local runs set it.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

JOBS_AT_ONCE = 8

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

REQUIRED_CONF = {
    # Event times are instants; dates of instants are taken in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A key given twice in one JSON object keeps its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Documents are stored and read whole. Cut into columns, each read would put them together again.
    "spark.sql.variant.inferShreddingSchema": "false",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the settings the mapping rules depend on (UTC session time zone)."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app: str = "shredline", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the library's required and recommended settings."""
    b = (SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master.startswith("local"):
        b = b.config("spark.driver.memory", "8g")
    for k, v in {**REQUIRED_CONF, **RECOMMENDED_CONF}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    On a cluster the setting is required. Only a ``local`` master without it gets a
    fresh scratch folder of its own, since there the local disk is the shared disk.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        d = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's tables and state."""
    return f"{shared_dir(spark)}/shredline-runs/{name}-{uuid.uuid4().hex[:12]}"


_writers: list[str] = []
"""For every stage being written, how ``SHUFFLE_CLEANUP`` was set before the first of them."""
_writers_lock = threading.Lock()


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Jobs inside delete their shuffle files when they end, not when the driver next collects
    garbage. For writes that run once: running the same DataFrame again would shuffle anew."""
    with _writers_lock:
        _writers.append(_writers[0] if _writers else spark.conf.get(SHUFFLE_CLEANUP, "false"))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _writers_lock:
            before = _writers.pop()
            if not _writers:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def _write_stage(df: DataFrame, partition_by: str | None = None) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shredline-stages/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    with _shuffles_deleted(spark):
        writer.parquet(path)
    return path, spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Computes ``df`` once into a Parquet table in the shared folder and reads it
    back. This cuts lineage (later stages neither recompute nor re-plan it) and,
    unlike a cache, survives the loss of the executors that computed it. With
    ``partition_by``, filters on that column read only the matching files."""
    return _write_stage(df, partition_by)[1]


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """``materialize`` for a stage that only the block needs: its files are deleted at the end.
    What the block passes on has to be materialised itself."""
    path, rows = _write_stage(df)
    try:
        yield rows
    finally:
        made = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(made, True)


def in_parallel(spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Runs a Spark job for each item, several at once, and returns their results in order.
    Jobs that do not need each other then share the cluster instead of queueing for it."""
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(min(JOBS_AT_ONCE, len(items))) as pool:
        waiting = [pool.submit(inheritable_thread_target(spark)(lambda item=item: job(item))) for item in items]
        return [w.result() for w in waiting]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartitions ``df`` when its scan yields fewer partitions than the
    cluster has task slots (e.g. one large single-row-group file), so parsing runs on
    every core. Inputs that already arrive in many splits are left untouched, so this
    adds no shuffle to a large multi-file read."""
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df
