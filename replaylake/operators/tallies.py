"""Count video co-occurrences in viewing histories without shuffling a row per video pair.

Each history is shuffled to its videos as one packed `history` value, using a few bytes per id. Each video's
histories are aggregated within a task, which emits only the counts that can affect the result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lpad,
    pmod,
    sequence,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from replaylake.operators.joins import skew_join
from replaylake.session import materialize_as_table, estimate_task_count_for_rows

# Longer histories are either handled separately or split into tiles of roughly this size.
LONG_HISTORY_THRESHOLD = 512
# A video whose viewers' histories contain more ids than this is split into partial aggregations.
MAX_IDS_PER_AGGREGATION = 4_000_000
# Looking up one candidate in a history shuffles about as many bytes as sending this many of its ids.
IDS_PER_LOOKUP = 16

_IDS_PER_TASK = 32_000_000
# Approximate memory overhead of each history row in a task, measured in ids.
_IDS_PER_ROW = 24

CountFunction = Callable[[dict], Sequence[np.ndarray]]


def get_byte_width(df: DataFrame, column: str) -> int:
    """Return the number of bytes needed to represent any value in an integer column."""
    bits = df.agg(bit_or(column)).first()[0] or 1
    return 8 if bits < 0 else -(-bits.bit_length() // 8)


def pack_integers(numbers: Column, width: int) -> Column:
    """Encode an integer array as binary, using `width` bytes per element."""
    return unhex(
        array_join(
            transform(numbers, lambda number: lpad(F.hex(number), 2 * width, "0")), ""
        )
    )


def unpack_integers(values: Sequence[bytes], width: int) -> np.ndarray:
    """Decode `pack_integers` values into one concatenated array. Runs on executors."""
    packed_bytes = np.frombuffer(b"".join(values), np.uint8).reshape(-1, width)
    padded_bytes = np.zeros((len(packed_bytes), 8), np.uint8)
    padded_bytes[:, 8 - width :] = packed_bytes
    return padded_bytes.view(">i8").ravel().astype(np.int64)


def estimate_history_load(length: Column) -> Column:
    """Estimate a history's contribution to a video's `load`, including row overhead."""
    return length + _IDS_PER_ROW


def aggregate_histories(
    histories: DataFrame,
    videos: DataFrame,
    count_fn: CountFunction,
    columns: Sequence[str],
    most_per_tally: int = MAX_IDS_PER_AGGREGATION,
) -> DataFrame:
    """Apply `count_fn` to each video's histories, returning `content_id` and the resulting integer `columns`.

    `histories` has `content_id`, `user_id` and payload columns, including `history`. `videos` has one row per
    `content_id`, with its `load`. `count_fn` receives that row plus a list for each payload column. It is called once
    for each of the video's `n_parts`, and the caller must sum the partial results.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                results = [
                    (video["content_id"], count_fn(video))
                    for video in _iter_rows(batch.slice(start, 64))
                ]
                chunks = [
                    (np.full(len(arrays[0]), content_id), *arrays)
                    for content_id, arrays in results
                ]
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*chunks)],
                    names=output_columns,
                )

    output_columns = ["content_id", *columns]
    keys = ["content_id", "part"]
    videos = materialize_as_table(
        videos.withColumn("n_parts", ceil(col("load") / most_per_tally))
    )
    total_load, max_parts = videos.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max("n_parts"))
    ).first()
    n_tasks = estimate_task_count_for_rows(
        videos.sparkSession, total_load, _IDS_PER_TASK
    )
    list_aggs = [
        collect_list(name).alias(name)
        for name in histories.columns
        if name not in ("content_id", "user_id")
    ]
    salt = lit(0).cast("long")
    if max_parts > 1:
        skewed_videos = materialize_as_table(
            videos.filter(col("n_parts") > 1).select("content_id", "n_parts")
        )
        histories = skew_join(histories, skewed_videos, "content_id", "left")
        salt = pmod(
            xxhash64("user_id", substring("history", 1, 8)), coalesce("n_parts", lit(1))
        )
    else:
        keys.remove("part")
    histories = histories.withColumn("part", salt).drop("user_id", "n_parts")
    salted_videos = videos.withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    return (
        histories.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .agg(*list_aggs)
        .join(salted_videos.repartition(n_tasks, *keys).hint("shuffle_hash"), keys)
        .mapInArrow(count_batches, ", ".join(f"{name} long" for name in output_columns))
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    return (dict(zip(batch.schema.names, row)) for row in zip(*columns))
