"""Audits of column-level constraints. Each scans every table once, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from replaylake.functions.records import explode_records
from replaylake.functions.rules import any_of, too_wide, unlisted
from replaylake.operators.joins import union_by_name
from replaylake.sources.schema import ENTITY_TABLES, Field, Table
from replaylake.sources.snapshots import Snapshot, Source, open_site


def audit_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report nulls in required columns. Empty strings do not count as missing."""
    return _find_violations(
        open_site(spark, source),
        checked=lambda field: field.required,
        wrong=lambda field: col(field.name).isNull(),
    )


def audit_text_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Report strings that exceed their column's maximum length in code points, omitting the values themselves."""
    return _find_violations(
        open_site(spark, source),
        checked=lambda field: field.width is not None,
        wrong=too_wide,
        details=lambda field: {"n_chars": length(field.name), "max_chars": field.width},
    )


def audit_allowed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report flags, video types and show statuses that do not exactly match an allowed value."""
    return _find_violations(
        open_site(spark, source),
        checked=lambda field: bool(field.allowed),
        wrong=unlisted,
        details=lambda field: {"bad_value": col(field.name)},
    )


def _find_violations(
    site: Snapshot,
    checked: Callable[[Field], bool],
    wrong: Callable[[Field], Column],
    details: Callable[[Field], dict] = lambda field: {},
) -> DataFrame:
    """Return one row per invalid value, with its table name, row id and column name.

    `checked` selects the fields to audit, `wrong` builds the violation predicate and `details` adds output columns.
    """

    def audit_table(table: Table) -> DataFrame:
        fields = [field for field in table.fields if checked(field)]
        row_key = {"table_name": table.name, "row_id": col(table.id_column)}
        records = (
            {
                **row_key,
                "column_name": field.name,
                **details(field),
                "wrong": wrong(field),
            }
            for field in fields
        )
        invalid_rows = site[table.name].filter(any_of(map(wrong, fields)))
        return (
            invalid_rows.select(explode_records(*records)).filter("wrong").drop("wrong")
        )

    return union_by_name(
        audit_table(table) for table in ENTITY_TABLES if any(map(checked, table.fields))
    )
