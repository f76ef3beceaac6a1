"""Helpers that convert query results into comparable forms."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from replaylake.sources.schema import STORED_TABLES, TABLES
from replaylake.sources.snapshots import Snapshot


def run_sql(site_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{site_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[dict]) -> Counter:
    """Return the rows as a multiset, keeping column names and rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(
        tuple(sorted((name, _normalise_value(value)) for name, value in row.items()))
        for row in rows
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_column(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of `column`, ordered by the `by` column."""
    return [value for _, value in to_sorted_tuples(df, by, column)]


def collect_stored_tables(site: Snapshot | dict[str, list[dict]]) -> dict[str, Counter]:
    return {table.name: to_multiset(site[table.name]) for table in STORED_TABLES}


def _normalise_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
