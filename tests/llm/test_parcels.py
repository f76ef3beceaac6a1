import numpy as np
import pyarrow as pa
import pytest

from replaylake.llm.bucket_counts import count_buckets
from replaylake.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    concat_message_entries,
    serialize_entries,
    unpack,
)
from tests.support.compare import to_sorted_tuples


def test_serialization_round_trip_preserves_values_and_dtypes():
    extremes = np.array([np.iinfo(np.int64).min, 0, np.iinfo(np.int64).max])
    entries = {
        "rising": extremes,
        "falling": extremes[::-1],
        "narrow": np.array([3, -1, 2], np.int32),
    }
    for name, column in unpack(serialize_entries(entries)).items():
        np.testing.assert_array_equal(column, entries[name], strict=True)


@pytest.mark.parametrize("fan_out", [3, 64])
def test_router_groups_all_entries_by_address(spark, fan_out):
    router = MessageRouter(20, fan_out)

    def emit_messages(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            for kind in ("first", "second"):
                messages = router.send(
                    kind, {"address": (values % 20) << 40, kind: values}
                )
                if len(messages) > fan_out:
                    raise ValueError("too many parcels")
                yield messages

    def sum_entries(messages):
        totals = {
            kind: [concat_message_entries(messages, kind)[kind].sum()]
            for kind in ("first", "second")
        }
        return pa.table({"address": messages["route"][:1], **totals})

    groups = router.by_address(
        spark.range(1000, numPartitions=3).mapInArrow(emit_messages, MESSAGE_SCHEMA)
    )
    expected_totals = [sum(range(n, 1000, 20)) for n in range(20)]
    totals_df = groups.applyInArrow(
        sum_entries, "address long, first long, second long"
    )
    assert to_sorted_tuples(totals_df) == [
        (n << 40, total, total) for n, total in enumerate(expected_totals)
    ]


def test_bucket_counts_are_aggregated_across_tasks_and_stripes(spark):
    df = spark.range(9000, numPartitions=3)
    counts = count_buckets(
        df, lambda batch: [batch["id"].to_numpy() ** 2 % 40_001], 40_001
    )
    np.testing.assert_array_equal(
        counts, np.bincount(np.arange(9000) ** 2 % 40_001, minlength=40_001)
    )
