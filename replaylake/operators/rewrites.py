"""Conditional row updates for stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from replaylake.functions.rules import null_as_false
from replaylake.operators.joins import with_exists_flag


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column | None]
) -> DataFrame:
    """Set `values` on rows matching `condition` and flag them as `changed`, preserving flags from earlier updates.

    The flag lets a snapshot reuse the files of unchanged daily partitions.
    """
    changed = (
        col("changed") | null_as_false(condition)
        if "changed" in df.columns
        else null_as_false(condition)
    )
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
    return df.withColumns({**updates, "changed": changed})


def anonymise(viewings: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Set `user_id` to null in the viewings of the given users. `user_ids` must be distinct."""
    flagged = with_exists_flag(viewings, "user_id", user_ids, "is_erased")
    return update_where(flagged, col("is_erased"), {"user_id": None}).drop("is_erased")
