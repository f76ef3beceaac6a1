import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, struct, when

from replaylake.operators.folds import fold_in_order
from tests.support.compare import collect_column

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "key long, n int, value long"


def test_state_depending_on_all_prior_rows_is_exact_across_segments(spark):
    rng = random.Random(5)
    checksums = defaultdict(lambda: 1)
    expected = []
    keys = [1, 2, 2, 2, 2, 2, 3, 5_000_000_000, 5_000_000_000, 5_000_000_000]
    rows = [(rng.choice(keys), n, rng.randrange(100)) for n in range(3000)]
    for key, _, value in rows:
        checksums[key] = (checksums[key] * 31 + value) % 1_000_003
        expected.append(checksums[key])

    def update_checksum(state, row):
        return struct(((state["sum"] * 31 + row["value"]) % 1_000_003).alias("sum"))

    initial_state = struct(lit(1).cast("long").alias("sum"))
    result_df = fold_in_order(
        spark.createDataFrame(rows, SCHEMA),
        "key",
        ["n"],
        initial_state,
        update_checksum,
        rows_per_segment=300,
    )
    assert collect_column(result_df, "state.sum", by="n") == expected


def test_write_once_state_field_propagates_to_all_segments_in_two_passes(
    spark, segments_walked
):
    def make_state(first, previous, last):
        return struct(
            first.alias("first"), previous.alias("before"), last.alias("last")
        )

    def update_state(state, row):
        return make_state(
            when(row["n"] == 0, row["value"]).otherwise(state["first"]),
            state["last"],
            row["value"],
        )

    df = spark.createDataFrame([(1, n, n + 7) for n in range(800)], SCHEMA)
    zero = lit(0).cast("long")
    result_df = fold_in_order(
        df,
        "key",
        ["n"],
        make_state(zero, zero, zero),
        update_state,
        rows_per_segment=100,
    )
    assert collect_column(result_df, "state", by="n") == [
        (7, n + 6 if n else 0, n + 7) for n in range(800)
    ]
    assert len(segments_walked) == 2
