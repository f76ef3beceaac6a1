"""Reference SQL implementations of the queries.

Each query that can be expressed in SQL has a DuckDB `<query>.sql` file next to its module. The SQL favours
clarity over scalability, uses the default parameters, and provides the expected results for tests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query`, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
