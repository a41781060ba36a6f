"""Helpers for building one Spark SQL expression per column.

Feature tables have 152 columns. A SQL string reaches the JVM in a single Py4J call, whereas the Column API
needs about twenty calls per operator and takes seconds to build a plan.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a SQL double that equals ``value`` exactly; a bare ``0.1`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null. Spark orders NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, double(NULL))"


def quantile(sorted_array: str, probability: float) -> str:
    """Return SQL for the linearly interpolated quantile of a sorted array; null if the array is empty."""
    position = f"({double(probability)} * (size({sorted_array}) - 1))"
    lower, upper = (
        f"get({sorted_array}, int({round_fn}{position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into one array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def count_matching_columns(
    columns: Iterable[str], predicate: Callable[[str], str]
) -> Column:
    """Count the columns in each row that satisfy ``predicate``, a function from identifier to SQL."""
    return F.expr(
        " + ".join(f"if({predicate(quoted(name))}, 1, 0)" for name in columns)
    )


def assign(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expressions."""
    if not expressions:
        return rows
    projection = {name: quoted(name) for name in rows.columns}
    projection |= {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return rows.selectExpr(*projection.values())


def transform_columns(
    rows: DataFrame, columns: Iterable[str], expr_fn: Callable[[str], str]
) -> DataFrame:
    """Replace each column with ``expr_fn(identifier)`` in a single projection."""
    return assign(rows, {name: expr_fn(quoted(name)) for name in columns})
