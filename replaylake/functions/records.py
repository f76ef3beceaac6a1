"""Explode one row into multiple rows."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_records(*records: dict) -> Column:
    """Generate one row per record, with its keys as columns. Values are column expressions or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))
