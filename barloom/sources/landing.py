"""Read landing tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import NoDataError, SchemaError

_BAR_FIELDS_DDL = (
    "trade_date date, open_price double, high_price double, low_price double, close_price double, "
    "volume bigint, fetched_at timestamp"
)

SCHEMAS = {
    "daily_bars": f"symbol string, {_BAR_FIELDS_DDL}, download_id bigint",
    "exo_bars": f"instrument string, {_BAR_FIELDS_DDL}",
    "exo_series": "series_name string, instrument string",
    "core_symbols": "symbol string",
    "broad_members": "symbol string",
    "tech_members": "ticker string",
    "download_log": "download_id bigint, symbol string, fetched_at timestamp, error_text string",
    "bar_files": "file_id bigint, file_path string, landed_at timestamp, file_text string",
}

# Lossless type promotions allowed on read. Timestamps without a time zone are interpreted as UTC.
TYPE_PROMOTIONS = {"int": "bigint", "float": "double", "timestamp_ntz": "timestamp"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def validate_schema(
    actual: StructType, expected: StructType | str, table_name: str
) -> StructType:
    """Return the expected schema, or raise ``SchemaError`` listing every missing or mistyped column."""
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if field.dataType.simpleString()
        not in (dtype := actual_types.get(field.name), TYPE_PROMOTIONS.get(dtype))
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: " + "; ".join(mismatches))
    return expected


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table after validating its schema. Extra columns are ignored."""
    path = table_path(data_dir, name)
    try:
        actual_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        raise NoDataError(f"cannot read {name}: {error.getMessage()}") from error
    return spark.read.schema(
        validate_schema(actual_schema, SCHEMAS[name], name)
    ).parquet(path)


def fingerprint_table_files(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only metadata."""
    paths = [table_path(data_dir, name) for name in names]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def fingerprint_rows(df: DataFrame) -> str:
    """Return a fingerprint of the row contents, independent of file layout. Requires one full scan."""
    count, digest = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.struct("*")).cast("decimal(20)"))
    ).first()
    return f"{count}:{digest}"
