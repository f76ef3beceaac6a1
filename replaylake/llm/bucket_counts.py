"""Aggregate hashed feature counts over a table into a fixed-length vector."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replaylake.llm.parcels import serialize_entries, unpack
from replaylake.session import clean_up_shuffle_files

_STRIPE_SCHEMA = "first_bucket long, counts binary"
_STRIPE_LENGTH = 1 << 14


def count_buckets(
    df: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_buckets: int,
) -> np.ndarray:
    """Count the occurrences of each bucket index returned by `bucket_fn` across all batches of `df`.

    Each task builds a vector of partial counts, and the vectors are summed by stripe. Each task's shuffle output
    and the collected result are bounded by `n_buckets` counts, regardless of table size or skew.
    """

    def to_record_batch(first_bucket: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "first_bucket": [first_bucket],
                "counts": [serialize_entries({"n": counts})],
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for buckets in bucket_fn(batch):
                np.add.at(counts, buckets, 1)
        for start in range(0, n_buckets, _STRIPE_LENGTH):
            if (stripe := counts[start : start + _STRIPE_LENGTH]).any():
                yield to_record_batch(start, stripe)

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = defaultdict(int)
        for batch in batches:
            for stripe in batch.to_pylist():
                stripes[stripe["first_bucket"]] += unpack(stripe["counts"])["n"]
        return map(to_record_batch, stripes, stripes.values())

    totals = np.zeros(n_buckets, np.int64)
    summed = (
        df.mapInArrow(count_partition, _STRIPE_SCHEMA)
        .repartition("first_bucket")
        .mapInArrow(sum_stripes, _STRIPE_SCHEMA)
    )
    for first_bucket, serialized in summed.collect():
        totals[first_bucket : first_bucket + _STRIPE_LENGTH] = unpack(serialized)["n"]
    clean_up_shuffle_files(summed)
    return totals
