import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def python_steps(spark, monkeypatch) -> Callable[[DataFrame], list[str]]:
    """Find Python, Cartesian and nested-loop operators in the plans of a result and of all checkpoints and writes."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    def find_operators(result: DataFrame) -> list[str]:
        record_plan(result)
        return re.findall(
            r"\w*(?:Python|Pandas|Arrow|Cartesian|NestedLoop)\w*", "".join(plans)
        )

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write.fget(record_plan(df)))
    )
    return find_operators
