"""SparkSession defaults and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from waybill.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_PER_CORE_KEY = "spark.waybill.batchBytesPerCore"

DEFAULT_BATCH_BYTES_PER_CORE = 256 << 20
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streamed tables have many small directories: bin-pack their files and cap listing tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # The live job's seven queries together generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_step_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the project defaults. Sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("waybill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return the file stream option that scales the micro-batch size limit to the cluster."""
    per_core = int(
        spark.conf.get(BATCH_BYTES_PER_CORE_KEY, str(DEFAULT_BATCH_BYTES_PER_CORE))
    )
    return {"maxBytesPerTrigger": str(per_core * spark.sparkContext.defaultParallelism)}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running tasks as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    Only single-machine sessions fall back to a temporary directory, because executors on a
    cluster would not share it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/waybill-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table on shared storage and read it back.

    The result survives executor loss, truncates the lineage, and gives the optimizer accurate
    size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _step_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the tables that `materialize` wrote for `dfs`, which must not be read afterwards."""
    for df in dfs:
        parent, _, name = _step_paths.pop(df).rpartition("/")
        Folder(df.sparkSession, parent).remove(name)


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that does not require a Python worker."""
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run `action` on a few items concurrently, one thread each, in the caller's job group."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
