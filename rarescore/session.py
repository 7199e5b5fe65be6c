"""SparkSession setup and job utilities: shared scratch storage and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rarescore.errors import SettingsError
from rarescore.sources import files

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10

# A cached feature value takes up to 12 bytes: a double in the sample plus MLlib's bin index.
CACHED_VALUES_PER_CORE = 50_000_000

_shared_folder_lock = threading.Lock()


def session_builder(app_name: str = "rarescore") -> SparkSession.Builder:
    """Return a session builder tuned for wide tables. No job requires these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # With hundreds of columns, the default 4096-row batch does not fit in the CPU cache.
        .config("spark.sql.parquet.columnarReaderBatchSize", "500")
        # Jobs generate more than the default 100 classes, which would evict a few very large ones.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Find the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise SettingsError(
                    "set spark.checkpoint.dir to a folder that executors share"
                )
            folder = tempfile.mkdtemp(prefix="rarescore-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/rarescore-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a temporary folder, under the shared folder by default, and delete it on exit."""
    folder = (
        f"{parent}/_scratch-{uuid.uuid4().hex}" if parent else new_scratch_path(spark)
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def at_least_tasks(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily raise file scan and shuffle parallelism to at least ``n_tasks``.

    This is a no-op if the session already has that many cores and scan and shuffle partitions.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = get_shuffle_partitions(spark)
    min_splits = int(spark.conf.get("spark.sql.files.minPartitionNum") or n_cores)
    if n_tasks <= min(n_cores, n_partitions, min_splits):
        yield
        return
    with (
        setting(spark, "spark.sql.files.minPartitionNum", max(n_tasks, min_splits)),
        setting(spark, "spark.sql.shuffle.partitions", max(n_tasks, n_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def stage_to_parquet(
    df: DataFrame,
    path: str | None = None,
    by: Sequence[str] = (),
    file_rows: int | None = None,
) -> DataFrame:
    """Materialize ``df`` as Parquet at a new path, under the shared folder by default.

    Unlike a checkpoint, the copy is compact and supports column pruning and partition pruning on
    the ``by`` columns. ``file_rows`` caps the rows per file, so that downstream reads can use tasks
    of that size.
    """
    path = path or new_scratch_path(df.sparkSession)
    writer = df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write
    writer.parquet(path, partitionBy=list(by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def cache_capacity(spark: SparkSession, n_values: float) -> int:
    """Return how many tables of ``n_values`` values fit in the cache, or 0 if one is too large."""
    return int(
        CACHED_VALUES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(n_values, 1)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling the group stops them all.
    """
    pool = ThreadPoolExecutor(min(max(at_once, 1), MAX_CONCURRENT_ACTIONS))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a fitted model's rows, with accurate size statistics."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    table = pa.table([pa.array(column) for column in columns], names=struct.names)
    return spark.createDataFrame(table, struct)
