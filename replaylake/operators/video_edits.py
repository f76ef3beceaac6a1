"""Partial video updates, implemented as a step for `fold_in_order`.

An edit's validity depends on the current state of the row, and therefore on which earlier edits were applied.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_intersect, lit, struct, when
from pyspark.sql.types import StructField, StructType

from replaylake.functions.rules import first_match, invalid, too_short, unreleased
from replaylake.operators.folds import bind_once
from replaylake.sources.requests import REQUEST_ORDER
from replaylake.sources.schema import VIDEO_ATTRIBUTES

_ATTRIBUTE_NAMES = [field.name for field in VIDEO_ATTRIBUTES]


def null_video() -> Column:
    return lit(None).cast(
        StructType([StructField(field.name, field.type) for field in VIDEO_ATTRIBUTES])
    )


def to_events(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert stored videos or parsed requests to events with `values` and the supplied field names in `given`."""
    supplied_fields = (
        array_intersect(lit(_ATTRIBUTE_NAMES), "given")
        if "given" in df.columns
        else lit(_ATTRIBUTE_NAMES)
    )
    order_by = (column for column in REQUEST_ORDER if column in df.columns)
    return df.select(
        "content_id",
        *order_by,
        struct(*_ATTRIBUTE_NAMES).alias("values"),
        supplied_fields.alias("given"),
        *extra_columns
    )


def edit_result(outcome: Column, video: Column) -> Column:
    return struct(outcome.cast("string").alias("outcome"), video.alias("video"))


def apply_edit(video: Column, edit: Column, now: datetime) -> Column:
    """Return the edit's `outcome` and the resulting `video`, which is updated only if all checks pass."""

    def validate_edit(updated: Column) -> Column:
        rules = {
            "unknown_video": video.isNull(),
            "malformed": edit["malformed"],
            "too_short": too_short(updated.getField),
            "unreleased": unreleased(now, updated.getField),
            "invalid": invalid(VIDEO_ATTRIBUTES, updated.getField),
        }
        outcome = first_match(rules, "applied")
        return bind_once(
            outcome,
            lambda name: edit_result(
                name, when(name == "applied", updated).otherwise(video)
            ),
        )

    def merge_field(name: str) -> Column:
        return (
            when(array_contains(edit["given"], name), edit["values"][name])
            .otherwise(video[name])
            .alias(name)
        )

    return bind_once(struct(*map(merge_field, _ATTRIBUTE_NAMES)), validate_edit)
