"""Business rules as row-level predicates. A predicate that evaluates to null does not reject the row.

Rules that take `value` can also validate a struct by passing its `getField`.
"""

import operator
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, col, length, lit, when

from replaylake.functions.links import bad_reference
from replaylake.functions.times import timestamp_literal
from replaylake.policy import GUARANTEED_REPLAY, REFUSAL_CODES
from replaylake.sources.schema import RuntimeDefault, Field, Table

ColumnResolver = Callable[[str], Column]


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return null_as_false(reduce(operator.or_, conditions))


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first true condition, or `default` if there is none."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(default)
    )


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    names = array(
        *(when(condition, name).otherwise("") for name, condition in conditions.items())
    )
    return array_remove(names, "")


def rejection_code(outcome_col: str = "outcome") -> Column:
    """Map the outcome in `outcome_col` to its error code, or null if it has none."""
    codes = (
        when(col(outcome_col) == name, code) for name, code in REFUSAL_CODES.items()
    )
    return coalesce(*codes).alias("code")


def default_value(field: Field, now: datetime) -> Column:
    return (
        timestamp_literal(now)
        if field.default is RuntimeDefault.RUN_TIME
        else lit(field.default).cast(field.type)
    )


def too_wide(field: Field, value: ColumnResolver = col) -> Column:
    return length(value(field.name)) > field.width


def unlisted(field: Field, value: ColumnResolver = col) -> Column:
    return ~value(field.name).isin(*field.allowed)


def field_rules(field: Field, value: ColumnResolver = col) -> dict[str, Column]:
    """Return the predicates for a field's constraint violations, keyed by rule name."""
    rules = {}
    if field.required:
        rules[f"{field.name}_missing"] = value(field.name).isNull()
    if field.width:
        rules[f"{field.name}_too_wide"] = too_wide(field, value)
    if field.allowed:
        rules[f"{field.name}_unlisted"] = unlisted(field, value)
    return rules


def invalid(fields: Iterable[Field], value: ColumnResolver = col) -> Column:
    """Return true if any field violates its not-null, maximum length or allowed values constraint."""
    return any_of(
        rule for field in fields for rule in field_rules(field, value).values()
    )


def row_rules(table: Table) -> dict[str, Column]:
    """Return the predicates for a table's row-level constraint violations, keyed by rule name."""
    rules = {
        name: rule
        for field in table.fields
        for name, rule in field_rules(field).items()
    }
    if table.expires_after_release:
        rules["date_order"] = has_invalid_date_range()
    if table.links_video:
        rules["bad_reference"] = bad_reference()
    return rules


def date_rules(table: Table, now: datetime) -> dict[str, Column]:
    """Return the date validation rules enforced on writes to a table, keyed by rule name."""
    rules = {
        "videos": {"too_short": too_short(), "unreleased": unreleased(now)},
        "archived_videos": {"bad_dates": not_archivable(now)},
        "viewings": {"future": is_future_viewing()},
    }
    return rules.get(table.name, {})


def has_invalid_date_range() -> Column:
    return col("expires_at") <= col("released_at")


def too_short(value: ColumnResolver = col) -> Column:
    """Return true if a video's availability window does not exceed the guaranteed week of replay."""
    return value("expires_at") <= value("released_at") + GUARANTEED_REPLAY


def unreleased(now: datetime, value: ColumnResolver = col) -> Column:
    return value("released_at") > timestamp_literal(now)


def is_expired(now: datetime, value: ColumnResolver = col) -> Column:
    return value("expires_at") <= timestamp_literal(now)


def is_available(now: datetime, value: ColumnResolver = col) -> Column:
    return ~unreleased(now, value) & ~is_expired(now, value)


def is_due_for_release(now: datetime, value: ColumnResolver = col) -> Column:
    """Return true if an archived video is eligible to go live."""
    return is_available(now, value) & ~too_short(value)


def is_expiring_soon(now: datetime, notice_period: timedelta) -> Column:
    return ~is_expired(now) & is_expired(now + notice_period)


def not_archivable(now: datetime) -> Column:
    """Return true unless the video is expired, or is unreleased with a long enough availability window."""
    return ~is_expired(now) & (~unreleased(now) | too_short())


def is_future_viewing() -> Column:
    """Return true if the device-reported event time is later than the ingestion time."""
    return col("viewed_at") > col("logged_at")
