"""Spark session utilities: configuration, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum measured size, in bytes, of the broadcast side of a join.
BROADCAST_BYTES = "spark.tillhouse.broadcastBytes"
# Minimum row count for a hot key. Smaller keys are never worth splitting across tasks.
HOT_KEY_ROWS = "spark.tillhouse.hotKeyRows"

_PASSES_PER_TABLE = 5


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session for the CLI. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Legacy INT96 timestamps have no statistics, which prevents data skipping.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # A load runs many short queries; these two settings reduce query construction and codegen overhead.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a config value unless the cluster or the caller has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the ``BROADCAST_BYTES`` setting. Defaults to 64 MiB, or 0 if automatic broadcast joins are disabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return int(
        spark.conf.get(
            BROADCAST_BYTES, "0" if broadcast_disabled else str(64 * 1024 * 1024)
        )
    )


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the ``HOT_KEY_ROWS`` setting. Defaults to 20,000."""
    return int(spark.conf.get(HOT_KEY_ROWS, "20000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir or ""
    ).rstrip("/")
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_pass(rows: DataFrame, iteration: int) -> DataFrame:
    """:func:`materialize` the result of one pass of an iterative algorithm. ``iteration`` is 1-based.

    Checkpoints retain Spark's size estimates. Joins multiply them on each iteration until they have millions of
    digits and query planning stalls. Writing to Parquet every few iterations resets the estimate to the actual size.
    """
    if iteration % _PASSES_PER_TABLE:
        return materialize(rows)
    path = new_work_folder(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on a small number of items, one thread each, so their Spark jobs share the cluster.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
