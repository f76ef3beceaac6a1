"""Measure the shuffle files an action writes in a local Spark session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def get_shuffle_file_sizes(
    spark: SparkSession, suffix: str = "data"
) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk."""
    sizes = {}
    for path in Path(spark.conf.get("spark.local.dir")).glob(
        f"blockmgr-*/*/shuffle_*.{suffix}"
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable) -> int:
    return sum(_poll_new_file_sizes(spark, action, "data"))


def measure_max_shuffle_partitions(spark: SparkSession, action: Callable) -> int:
    """Return the highest shuffle partition count. Index files hold 8 bytes per partition plus an 8-byte end offset."""
    return max(_poll_new_file_sizes(spark, action, "index")) // 8 - 1


def _poll_new_file_sizes(
    spark: SparkSession, action: Callable, suffix: str
) -> list[int]:
    """Poll the sizes of new shuffle files while `action` runs, since Spark may delete them before it finishes."""
    before, seen = get_shuffle_file_sizes(spark, suffix), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.2).not_done:
            seen |= get_shuffle_file_sizes(spark, suffix)
    future.result()
    sizes = [
        size
        for path, size in (seen | get_shuffle_file_sizes(spark, suffix)).items()
        if path not in before
    ]
    assert sizes
    return sizes
