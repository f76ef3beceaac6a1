"""Join helpers that adaptive query execution (AQE) can broadcast when small and split when skewed."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left join on `keys` so that AQE can always split a hot key across tasks.

    Spark splits a hot key only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. A plain join fails that condition next to any aggregation on the same key. A null-safe
    comparison is partitioned differently from aggregations, so this join never shares a shuffle with them.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"joined_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if not nulls_match:
        conditions += [
            col(column).isNotNull() for column in (*aliases, *aliases.values())
        ]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_exists_flag(
    rows: DataFrame, column: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether `column` is in `ids`, which must be a single column of unique values."""
    lookup = ids.toDF(column).withColumn(flag_col, lit(True))
    return skew_join(rows, lookup, column, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def with_counts(
    rows: DataFrame,
    key: str,
    sources: Mapping[str, DataFrame],
    only: Column | None = None,
) -> DataFrame:
    """Add one column per DataFrame in `sources`, counting its rows that match on `key`.

    Rows that do not satisfy `only` get 0.
    """
    selected_keys = (rows if only is None else rows.filter(only)).select(key)
    counts = (
        skew_join(_union_with_source_tag(sources, key), selected_keys, key, "left_semi")
        .groupBy(key)
        .agg(*_count_by_source_tag(sources))
    )
    return rows.join(counts, key, "left").fillna(0, list(sources))


def count_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with one row-count column per DataFrame in `sources`."""
    return _union_with_source_tag(sources).agg(*_count_by_source_tag(sources))


def filter_by_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the rows whose `user_id` is in `users`, or all rows if `users` is None."""
    return (
        rows
        if users is None
        else skew_join(rows, users.select("user_id"), "user_id", "left_semi")
    )


def _union_with_source_tag(
    sources: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    return union_by_name(
        df.select(*columns, lit(name).alias("counted")) for name, df in sources.items()
    )


def _count_by_source_tag(names: Iterable[str]) -> list[Column]:
    return [count_if(col("counted") == name).alias(name) for name in names]
