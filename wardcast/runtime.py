"""Spark session setup, and helpers for checkpointing, caching, partitioning and concurrent execution."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.sources import files

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 8

_PACKAGE_ARCHIVE = "wardcast-modules.zip"

_scratch: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Hyperparameter searches, iterative fits and micro-batches repeat the same query plans. With a single class
    # loader and a large enough codegen cache, Spark compiles each plan only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wardcast").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardcast-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/wardcast-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it isn't installed."""
    sc = spark.sparkContext
    if any(path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, resources.files(__package__), __package__)
    path = f"{new_shared_path(spark)}/{_PACKAGE_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def materialize(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Unless ``keep`` is set, the checkpoint is deleted when the enclosing ``releasing_scratch`` context exits.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if not keep:
        register_cleanup(lambda: files.remove_checkpoint(checkpointed))
    return checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows``, preserving partitioning and order, and unpersist on exit.

    Use this for data that is read several times in quick succession. Lost partitions are recomputed.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing ``releasing_scratch`` context exits. No-op outside one."""
    if (cleanup_stack := _scratch.get()) is not None:
        cleanup_stack.callback(callback)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Run registered cleanups on exit, deleting the checkpoints that ``materialize`` wrote within the context.

    Use this for jobs whose results are persisted elsewhere.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch.reset, _scratch.set(cleanup_stack))
        yield


def evaluate_once(rows: DataFrame, column_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    With a plain ``withColumn``, Catalyst would inline the expression into every filter and lambda that uses it.
    Wrapping it in a generator acts as an optimization barrier.
    """
    return rows.withColumn(column_name, F.explode(F.array(expr)))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions.

    Use this before expanding rows: adaptive query execution sees only the small input size and would
    coalesce it into one partition. In local mode, the partition count is capped at the number of cores.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _is_local(spark):
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartition(n_partitions, *keys)


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes that adaptive query execution uses to coalesce or split partitions."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to parse if its file scan would leave most cores idle.

    Large tables already have more input splits than there are cores, so they are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 < n_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
