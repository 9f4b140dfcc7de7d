"""Spark session setup, size estimation, scratch space on shared storage, and concurrent execution of actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import ScratchFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. The tuning is optional; resource sizing is left to the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A load has more stages than fit in the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Spark regenerates the plan description after every stage, even with the UI disabled.
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tillhouse").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_small(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`, so one task may hold the rows.

    The estimate starts from file sizes and takes no credit for filters, joins or grouping. No data is read.
    """
    return (
        estimate_size_in_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    # In local mode, every task can access Spark's own local directory.
    return spark.conf.get(
        "spark.local.dir", spark._jvm.System.getProperty("java.io.tmpdir")
    ).split(",")[0]


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint directory. It is removed when its scratch scope or the application ends."""
    return _create_scratch_folder(spark, purpose).uri


def _create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    folder = ScratchFolder(spark, _get_scratch_root(spark), purpose)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in this context, so they do not accumulate in long-running jobs."""
    scoped_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Useful when each step of a pipeline writes its result: only one step's shuffle files are on disk at a time.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def stage(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Materialise `rows` as a scratch Parquet table and read it back, in the `read_in` session if given.

    Unlike a cache, the table survives executor loss. It also gives downstream joins accurate size statistics and
    allows column pruning on later reads.
    """
    spark = read_in or rows.sparkSession
    path = create_scratch_dir(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in sequence, staging each result, and return the final staged result.

    Once a step's result is written, its scratch and shuffle files are removed, along with the previous result. Peak
    disk usage therefore depends on the largest step, not on the number of steps.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = _create_scratch_folder(spark, "stage")
        with scratch_scope(), releasing_shuffles(spark):
            result = step(rows)
            result.write.mode("append").parquet(folder.uri)
        if previous_folder:
            previous_folder.remove()
        rows = spark.read.schema(result.schema).parquet(folder.uri)
        previous_folder = folder
    return rows


def stage_unless_small(rows: DataFrame) -> DataFrame:
    """Stage `rows` if their estimated size is large, so that later `is_small` checks use their actual size."""
    return rows if is_small(rows) else stage(rows)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so stragglers do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
