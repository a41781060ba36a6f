"""Arrow helpers for the few steps that run NumPy code on one bounded group at a time."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from barloom.functions.sql import quoted
from barloom.functions.timeline import SeriesSpec

GroupFunction = Callable[[pa.Table], Mapping[str, Any]]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    result_schema: StructType | str,
    order: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``order`` if given.

    ``func`` returns one sequence per column of ``result_schema``. Key columns are prepended and NaN becomes null.
    """
    if isinstance(result_schema, str):
        result_schema = StructType.fromDDL(result_schema)
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    result_fields = list(arrow_schema)[len(keys) :]

    def process_group(group: pa.Table) -> pa.Table:
        values = func(group.sort_by(order) if order else group)
        result_arrays = [
            _to_arrow(values[field.name], field.type) for field in result_fields
        ]
        key_arrays = [pa.repeat(group[key][0], len(result_arrays[0])) for key in keys]
        return pa.Table.from_arrays(key_arrays + result_arrays, schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)


def with_series_columns(
    df: DataFrame, by: SeriesSpec, func: GroupFunction, result_ddl: str
) -> DataFrame:
    """Add or replace the columns in ``result_ddl`` by applying ``func`` to each full series in date order.

    This uses an aggregate rather than a grouped map so that Spark preserves the partitioning by series, and
    downstream windows and aggregations need no extra shuffle.
    """
    result_schema = StructType.fromDDL(result_ddl)
    input_columns = [name for name in df.columns if name not in by.keys]
    output_schema = StructType(
        [
            *(
                df.schema[name]
                for name in input_columns
                if name not in result_schema.names
            ),
            *result_schema,
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(ArrayType(output_schema))
    def process_series(*columns: pa.Array) -> pa.Scalar:
        series = pa.table(list(columns), input_columns).sort_by(by.time)
        values = {**{name: series[name] for name in input_columns}, **func(series)}
        output_table = pa.Table.from_arrays(
            [_to_arrow(values[field.name], field.type) for field in arrow_schema],
            schema=arrow_schema,
        )
        return pa.ListArray.from_arrays(
            [0, len(output_table)], output_table.to_struct_array().combine_chunks()
        )[0]

    packed_df = df.groupBy(*by.keys).agg(
        process_series(*map(quoted, input_columns)).alias("_rows")
    )
    return packed_df.select(*by.keys, F.inline("_rows"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, replacing null with NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def _to_arrow(values: Any, data_type: pa.DataType) -> pa.Array | pa.ChunkedArray:
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return values
    return pa.array(values, data_type, from_pandas=True)
