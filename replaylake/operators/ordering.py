"""Skew-resistant ranking and running aggregates within groups.

A window partitioned by user sends a shared account's entire history to a single task. These operators use a
global sort instead, which produces evenly sized range partitions regardless of key distribution.
Each partition is processed independently, and only per-group aggregates carry over to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from replaylake.operators.joins import skew_join
from replaylake.session import (
    materialize,
    materialize_as_table,
    estimate_task_count_for_rows,
)

SortOrder = Sequence[Column | str]
NamedColumns = Mapping[str, Column]

ROWS_PER_GROUP = 1_000_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, with the row number in `rank_col`.

    Spark limits each group to `k` rows per task before the shuffle, as long as `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`. For larger `k`, rows are numbered across range partitions.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_rows(df, keys, order, rank_col)
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most `max_rows`, repartitioned by `key`, and larger groups (None if absent).

    Nearly all rows are in small groups and need only this one shuffle for any windows and aggregations by `key`.
    The task count scales with the row count. Counting rows and finding large groups reads only the key column.
    """
    hot_keys = materialize_as_table(
        df.groupBy(key).count().filter(col("count") > max_rows).select(key)
    )
    n_tasks = estimate_task_count_for_rows(df.sparkSession, df.count())
    if hot_keys.isEmpty():
        return df.repartition(n_tasks, key), None
    small_df, large_df = (
        skew_join(df, hot_keys, key, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    return small_df.repartition(n_tasks, key), large_df


def range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort rows globally, adding the partition id as `slice` and a monotonically increasing `position`.

    Partition boundaries come from a sample, so the result is materialized to keep them fixed.
    """
    position_cols = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def count_partitions(df: DataFrame) -> int:
    return max(df.rdd.getNumPartitions(), 1)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    sums: NamedColumns | None = None,
    latest: NamedColumns | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    Each expression in `sums` yields its sum over those rows, or 0. Each expression in `latest` yields its last
    non-null value among them, or null.
    """
    sums, latest = sums or {}, latest or {}
    sorted_df = range_partition_and_sort(df, [*keys, *order])
    n_partitions = count_partitions(sorted_df)
    window = Window.partitionBy(*keys, "slice").orderBy("position")
    result = sorted_df.repartitionById(n_partitions, "slice").withColumns(
        _aggregate_preceding_rows(window, sums, latest)
    )
    if n_partitions > 1:
        # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
        carryover = broadcast(
            _compute_partition_carryover(sorted_df, keys, sums, latest)
        )
        result = (
            skew_join(result, carryover, [*keys, "slice"], "left", nulls_match=True)
            .withColumns(
                {name: col(name) + zeroifnull(f"carried.{name}") for name in sums}
            )
            .withColumns({name: coalesce(name, f"carried.{name}") for name in latest})
        )
    return result.drop("slice", "position", "carried")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Number the rows of each group consecutively from 1. If `keys` is empty, all rows form one group."""
    return with_preceding_aggregates(df, keys, order, sums={name: lit(1)}).withColumn(
        name, col(name) + 1
    )


def with_rank(df: DataFrame, column: str, *, descending: bool) -> DataFrame:
    """Add `place`, the global rank by `column`. Ties share a rank and leave gaps, as in SQL `RANK`.

    Only distinct values are ranked, which keeps large groups of tied rows out of the sort.
    """
    df = materialize(df)
    value_counts = df.groupBy(column).agg(count("*").alias("n_tied"))
    offsets = with_preceding_aggregates(
        value_counts,
        [],
        [desc(column) if descending else column],
        sums={"n_ahead": col("n_tied")},
    )
    return skew_join(
        df,
        offsets.select(column, (col("n_ahead") + 1).alias("place")),
        column,
        nulls_match=True,
    )


def _aggregate_preceding_rows(
    window: WindowSpec, sums: NamedColumns, latest: NamedColumns
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: zeroifnull(F.sum(value).over(preceding))
            for name, value in sums.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding)
            for name, value in latest.items()
        },
    }


def _compute_partition_carryover(
    sorted_df: DataFrame, keys: Sequence[str], sums: NamedColumns, latest: NamedColumns
) -> DataFrame:
    """For each group that continues into a partition, return its aggregates over earlier partitions as `carried`."""
    partition_totals = sorted_df.groupBy(*keys, "slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), col("position"))).alias(name)
            for name, value in latest.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    preceding_aggs = _aggregate_preceding_rows(
        window, {name: col(name) for name in sums}, {name: col(name) for name in latest}
    )
    return (
        partition_totals.withColumns(
            {**preceding_aggs, "continues": row_number().over(window) > 1}
        )
        .filter("continues")
        .select(*keys, "slice", struct(*preceding_aggs).alias("carried"))
    )
