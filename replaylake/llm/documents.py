"""Shared helpers for document operators: keys, temporary columns, and flagging documents by ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from replaylake.operators.joins import with_exists_flag
from replaylake.session import materialize

MAX_BROADCAST_IDS = 1_000_000


def document_key() -> Column:
    """Return `doc_id`, falling back to a hash of the text when it is null."""
    # Hashing null returns the seed, a small number that could collide with a real ID.
    return coalesce(col("doc_id").cast("long"), xxhash64(coalesce("text", lit(""))))


def sort_partitions_deterministically(df: DataFrame) -> DataFrame:
    """Sort within each partition so that a retried task produces the same batches."""
    return df.sortWithinPartitions(*df.columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names or f"joined_{name}" in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def mark_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add an `is_trusted` flag indicating whether the `doc_id` appears in `trusted`.

    Up to `MAX_BROADCAST_IDS` IDs are broadcast to avoid shuffling the texts. Larger sets use a shuffle join.
    """
    ids = materialize(trusted.select("doc_id").distinct())
    return with_exists_flag(
        docs,
        "doc_id",
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        "is_trusted",
    )
