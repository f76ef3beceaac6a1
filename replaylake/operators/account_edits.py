"""Account settings updates. The latest valid value of each setting wins, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from replaylake.functions.rules import any_of, invalid
from replaylake.operators.admission import reject_invalid
from replaylake.sources.requests import REQUEST_ORDER, given, parse_payloads
from replaylake.sources.schema import SITE_USERS

SETTINGS = SITE_USERS.only("newsletter", "country")


def validate_edits(requests: DataFrame) -> DataFrame:
    """Parse `edit_user` requests and reject those that are malformed or contain an invalid setting value."""
    has_invalid_value = any_of(
        given(field.name) & invalid([field]) for field in SETTINGS
    )
    return reject_invalid(
        parse_payloads(requests, SETTINGS),
        {"malformed": col("malformed"), "invalid": has_invalid_value},
    )


def edits_to_changes(edits: DataFrame) -> DataFrame:
    """Convert valid edits to change records: `n_edits`, and each new setting value versioned by request order."""
    versioned_values = (
        when(
            given(field.name), struct(*REQUEST_ORDER, col(field.name).alias("value"))
        ).alias(f"new_{field.name}")
        for field in SETTINGS
    )
    return edits.select(
        "user_id", *versioned_values, lit(1).cast("long").alias("n_edits")
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """Merge changes into one record per user. The result can be merged again with later changes."""
    latest_values = (
        F.max(f"new_{field.name}").alias(f"new_{field.name}") for field in SETTINGS
    )
    return changes.groupBy("user_id").agg(
        *latest_values, F.sum("n_edits").alias("n_edits")
    )


def apply_changes(accounts: DataFrame, merged_changes: DataFrame) -> DataFrame:
    """Apply the merged changes to `accounts` and add an `n_edits` column."""
    settings = {
        field.name: coalesce(f"new_{field.name}.value", field.name)
        for field in SETTINGS
    }
    updated_accounts = accounts.join(merged_changes, "user_id", "left").withColumns(
        settings
    )
    return updated_accounts.select(
        *accounts.columns, zeroifnull("n_edits").alias("n_edits")
    )
