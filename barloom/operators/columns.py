"""Column selection and reshaping helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barloom.errors import SchemaError
from barloom.functions.sql import assign, quoted, to_double_array

# Spark disables vectorised reads and whole-stage code generation at 100 fields.
COLUMNS_PER_SCAN = 80

# Maps each array column name to the columns packed into it.
ColumnGroups = Mapping[str, Sequence[str]]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``SchemaError`` listing all missing columns, if there are any."""
    existing_columns = set(df.columns)
    if missing_columns := [name for name in columns if name not in existing_columns]:
        raise SchemaError(f"missing columns: {', '.join(missing_columns)}")


def select_features(
    df: DataFrame, columns: Sequence[str], *, skip_absent: bool = False
) -> DataFrame:
    """Select the given columns in the given order."""
    if not skip_absent:
        require_columns(df, columns)
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(quoted(name) for name in columns if name in existing_columns)
    )


def drop_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given columns, such as the target, the keys and features that leak the target."""
    return df.drop(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and all numeric columns."""
    return select_features(df, list(dict.fromkeys([*keep, *numeric_columns(df)])))


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    Unlike ``dropna``, per-column predicates are pushed down to the file scan and do not make the optimiser's
    constraint inference exponential in the number of columns.
    """
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def pack_columns(df: DataFrame, column_groups: ColumnGroups) -> DataFrame:
    """Replace each group of same-typed columns with a single array column."""
    array_exprs = {
        name: f"array({', '.join(map(quoted, members))})"
        for name, members in column_groups.items()
    }
    return assign(df, array_exprs).drop(
        *(member for members in column_groups.values() for member in members)
    )


def unpack_columns(
    df: DataFrame, column_groups: ColumnGroups, columns: Sequence[str]
) -> DataFrame:
    """Expand the arrays created by ``pack_columns`` and select ``columns`` in order."""
    element_exprs = {
        member: f"{quoted(name)}[{i}]"
        for name, members in column_groups.items()
        for i, member in enumerate(members)
    }
    return select_features(assign(df, element_exprs), columns)


def cells(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    *,
    sliced: bool = True,
) -> DataFrame:
    """Unpivot ``columns`` to long format: the keys, ``column_no`` and ``value`` as a double.

    Grouping long-format rows by column is many times faster than hundreds of aggregate expressions, whose
    generated code is too large to compile. A wide materialised table is read fastest in slices of columns;
    set ``sliced=False`` if ``df`` would be recomputed for every slice.
    """
    slice_size = COLUMNS_PER_SCAN if sliced else len(columns)
    slice_dfs = [
        df.select(
            *keys, to_double_array(columns[start : start + slice_size]).alias("values")
        )
        .select(*keys, F.posexplode("values").alias("column_no", "value"))
        .withColumn("column_no", F.col("column_no") + start)
        for start in range(0, len(columns), slice_size)
    ]
    return reduce(lambda left, right: left.unionByName(right), slice_dfs)


def column_name(columns: Sequence[str], index_col: str = "column_no") -> Column:
    """Map an index into ``columns``, such as ``column_no`` from ``cells``, to a ``column_name`` column."""
    names = F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
    return F.get(names, F.col(index_col)).alias("column_name")
