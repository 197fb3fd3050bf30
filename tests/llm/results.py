"""Helpers for inspecting operator results."""

from collections import Counter

from pyspark.sql import DataFrame

from tests.llm.corpora import CONFLICTING_COLUMNS


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count rows by `columns`, asserting that `CONFLICTING_COLUMNS` are unchanged if present."""
    rows = df.toArrow().to_pylist()
    if "a.b c" in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
