"""CSV dialect and role-suffixed column names for exported panels."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from barloom.errors import SchemaError

# Header of the symbol column for each role: targets are "core", candidates "sec".
SYMBOL_HEADERS = {"core": "Ticker", "sec": "ticker"}
DATE_HEADER = "Date"

# Export names that differ from the title-cased column name.
EXPORT_BASE_NAMES = {
    "sma": "SMA",
    "ema": "EMA",
    "rsi": "RSI",
    "bb_middle": "BBM",
    "bb_upper": "BBU",
    "bb_lower": "BBL",
    "macd": "MACD",
    "macd_signal": "MACD_Signal",
    "macd_hist": "MACD_Hist",
    "macd_hist_lag_avg": "MACD_Hist_Avg_1_3",
    "adx": "ADX_14",
    "cci": "CCI_20",
    "atr": "ATR_14",
    "obv": "OBV",
    "diff_close_ema": "Diff_Close_EMA",
    "ratio_close_ema": "Ratio_Close_EMA",
}

_CSV_OPTIONS = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}
# Multiline CSV files are not splittable across tasks, so keep each file small.
ROWS_PER_FILE = 500_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves leading and trailing whitespace and writes nulls as empty fields."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that fails on a header mismatch or a malformed value instead of returning nulls."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def get_export_name(column: str, role: str) -> str:
    """Return a column's export name, such as Date, Close_core, OBV_sec_Lag_3 or Open_Lag_Std_1_3_sec."""
    if key_header := {"trade_date": DATE_HEADER, "symbol": SYMBOL_HEADERS[role]}.get(
        column
    ):
        return key_header
    base_column, _, lag_suffix = column.partition("_lag_")
    if not lag_suffix or column in EXPORT_BASE_NAMES:
        return f"{EXPORT_BASE_NAMES.get(column, column.title())}_{role}"
    prefix = EXPORT_BASE_NAMES.get(base_column, base_column.title())
    return (
        f"{prefix}_{role}_Lag_{lag_suffix}"
        if lag_suffix.isdigit()
        else f"{prefix}_Lag_{lag_suffix.title()}_1_3_{role}"
    )


def with_export_names(panel: DataFrame, role: str) -> DataFrame:
    """Put the date and symbol first and rename all columns to their export names."""
    columns = list(dict.fromkeys(["trade_date", "symbol", *panel.columns]))
    return panel.select(columns).toDF(
        *(get_export_name(name, role) for name in columns)
    )


def read_panel(
    spark: SparkSession, paths: str | list[str], role: str, values_ddl: str
) -> DataFrame:
    """Read a CSV panel from any producer, mapping its export names to internal column names.

    ``values_ddl`` declares the value columns to read. The files may have them in any order, with extra columns.
    """
    output_schema = StructType.fromDDL(f"symbol string, trade_date date, {values_ddl}")
    column_types = {
        get_export_name(field.name, role): field.dataType for field in output_schema
    }
    header = csv_reader(spark).load(paths).columns
    if missing_columns := [name for name in column_types if name not in header]:
        raise SchemaError(f"{paths} lacks the columns {', '.join(missing_columns)}")

    file_schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    panel = (
        csv_reader(spark)
        .schema(file_schema)
        .load(paths)
        .select(*column_types)
        .toDF(*output_schema.names)
    )
    # The reader cannot distinguish an empty string from null, and a symbol is never null.
    return panel.fillna("", ["symbol"])
