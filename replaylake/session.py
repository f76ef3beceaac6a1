"""Spark session setup, task sizing, and checkpointing to shared storage that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from replaylake.sources.files import Folder

Result = TypeVar("Result")

# A task can sort and aggregate this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also accept a session you build yourself."""
    builder = SparkSession.builder.appName("replaylake").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="replaylake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that downstream steps do not recompute it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to compressed Parquet and read it back. Use for large results and iterative self-joins.

    A checkpoint retains its plan's size estimate, which each self-join squares until query planning stalls.
    A Parquet table reports its actual size.
    """
    path = new_checkpoint_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitions(rows: DataFrame, names: Sequence[str]) -> list[DataFrame]:
    """Write `rows` partitioned by `part` in one pass, and return a DataFrame for each partition value in `names`.

    `names` lists the values of `part`, which should have low cardinality. Each DataFrame scans only its own
    partition and reports its actual size. This temporarily changes a session setting, so concurrent jobs that write
    partitioned tables need their own session.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_checkpoint_path(spark))
    # Spark sorts by the partition column unless the concurrent writer limit exceeds the number of partition values.
    with temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(names) + 1)}
    ):
        rows.write.parquet(folder.path, partitionBy="part", compression="zstd")
    for name in names:
        folder.make(f"part={name}")
    return [
        spark.read.schema(rows.drop("part").schema).parquet(
            f"{folder.path}/part={name}"
        )
        for name in names
    ]


def clean_up_shuffle_files(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was just collected or materialized and will not be reused.

    Spark would otherwise keep them on the executors' disks until its next garbage collection.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimate_task_count(materialized: DataFrame) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution (AQE) sizes tasks by their input, and would leave cores idle on such a stage.
    """
    return max(
        materialized.rdd.getNumPartitions(),
        materialized.sparkSession.sparkContext.defaultParallelism,
    )


def estimate_task_count_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses all cores and limits each task to roughly `rows_per_task` rows."""
    return max(
        -(-n_rows // (rows_per_task or ROWS_PER_TASK)),
        spark.sparkContext.defaultParallelism,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def tasks_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily tune shuffle settings to keep partitions small, based on the row count of a stored `table`.

    A row of ids takes ten bytes in a shuffle and ten times that in memory, so Spark's default partition size is far
    too large. Unlike an explicit repartition, this still lets AQE split skewed partitions.
    """
    spark = table.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(
                get_shuffle_partitions(spark),
                estimate_task_count_for_rows(spark, table.count()),
            )
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    }
    with temporary_settings(spark, settings):
        yield
