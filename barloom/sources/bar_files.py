"""Parse manually uploaded CSV files of bars: one symbol per file, each file with its own header.

Spark's CSV source requires one schema for all files, so the text is parsed with string functions instead.
Parsing costs far more than shuffling text, so files are split into chunks and repartitioned first. This keeps
one very large file from creating a straggler task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.parsing import parse_date, parse_decimal, parse_whole
from barloom.names import BAR_COLUMNS, PRICE_COLUMNS

LINE_END = r"\r?\n"
BYTE_ORDER_MARK = r"\A\x{FEFF}"
ROLE_ENDING = r"_(core|sec)\z"
PIECE_LINES = 50_000


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``*.csv`` in a directory, using the schema of the bar_files table."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(folder)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def _split_into_fields(files: DataFrame) -> DataFrame:
    lines = _explode_lines(_with_header_layout(files)).withColumn(
        "fields", F.split("line", ",")
    )
    return lines.withColumn("trade_date", parse_date(_get_field("date")))


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per line, with typed values and a validation status in ``verdict``.

    The status is 'ok' for a valid bar, 'header' for line 1, 'blank' for an empty line, and
    otherwise the rejection reason. An empty file yields one empty header line.
    """
    numeric_exprs = {
        name: parse_decimal(_get_field(name)) for name in PRICE_COLUMNS
    } | {"volume": parse_whole(_get_field("volume"))}
    typed_df = _split_into_fields(files).withColumns(numeric_exprs)
    parse_error_flags = [
        F.when((_get_field(name) != "") & F.isnull(name), 1).otherwise(0)
        for name in BAR_COLUMNS
    ]
    return typed_df.select(
        "file_id",
        "file_path",
        "landed_at",
        "file_is_empty",
        "header_is_usable",
        "line_no",
        "line",
        _line_status_expr().alias("verdict"),
        sum(parse_error_flags).alias("n_bad_cells"),
        "symbol",
        "trade_date",
        *BAR_COLUMNS,
    )


def parse_lines_dynamic_schema(
    files: DataFrame, excluded_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse valid bar lines with arbitrary columns, storing all numeric values in the ``numbers`` map column.

    For duplicate column names, the first is used. The date, ``excluded_columns`` and unnamed columns are omitted.
    """
    excluded_names = ["", "date", *(name.lower() for name in excluded_columns)]
    column_names = F.array_except("header", F.lit(excluded_names))
    lines = (
        _split_into_fields(files)
        .filter(_line_status_expr() == "ok")
        .withColumn("names", column_names)
    )
    fields = F.transform(
        "names",
        lambda name: F.trim(F.col("fields")[F.array_position("header", name) - 1]),
    )
    parsed_values = F.map_from_arrays("names", F.transform(fields, parse_decimal))
    numeric_values = F.map_filter(parsed_values, lambda _, value: value.isNotNull())
    return lines.select(
        "file_id", "line_no", "symbol", "trade_date", numeric_values.alias("numbers")
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Split each file into ``lines``, and add its column count (``width``) and the index of each known column."""
    text = F.coalesce("file_text", F.lit(""))
    split_df = files.select(
        "file_id",
        "file_path",
        "landed_at",
        F.regexp_replace(F.substring_index("file_path", "/", -1), r"\.csv\z", "").alias(
            "symbol"
        ),
        (text == "").alias("file_is_empty"),
        F.split(text, LINE_END).alias("lines"),
    )
    layout_exprs = {
        f"{name}_at": F.array_position("header", name).cast("int") - 1
        for name in ("date", *BAR_COLUMNS)
    }
    layout_exprs["width"] = F.size("header")
    layout_exprs["header_is_usable"] = F.array_contains(
        "header", "date"
    ) & F.array_contains("header", "close")
    return split_df.withColumn("header", _parse_header(F.col("lines")[0])).withColumns(
        layout_exprs
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(PIECE_LINES))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, PIECE_LINES)
    )
    chunks_df = files.select("*", F.posexplode(chunks).alias("piece_no", "piece")).drop(
        "lines"
    )
    lines = chunks_df.repartition("file_id", "piece_no").select(
        "*", F.posexplode("piece").alias("offset", "line")
    )
    return lines.withColumn(
        "line_no", F.col("piece_no") * PIECE_LINES + F.col("offset") + 1
    )


def _parse_header(first_line: Column) -> Column:
    raw_names = F.split(F.regexp_replace(first_line, BYTE_ORDER_MARK, ""), ",")
    return F.transform(
        raw_names, lambda name: F.regexp_replace(F.lower(F.trim(name)), ROLE_ENDING, "")
    )


def _get_field(name: str) -> Column:
    return F.trim(F.get("fields", F.col(f"{name}_at")))


def _line_status_expr() -> Column:
    return (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("line") == "", "blank")
        .when(~F.col("header_is_usable"), "bad_header")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .when(F.isnull("trade_date"), "bad_date")
        .otherwise("ok")
    )


def _is_rejected() -> Column:
    return ~F.col("verdict").isin("ok", "header", "blank")


def get_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the valid bars with their source file ID and line number."""
    bars = lines.filter(F.col("verdict") == "ok")
    return bars.select(
        "file_id", "line_no", "symbol", "trade_date", *BAR_COLUMNS, "landed_at"
    )


def select_audit_columns(lines: DataFrame) -> DataFrame:
    """Keep only what ``get_rejected_lines`` and ``audit_files`` need, so the result is cheap to materialize."""
    return lines.withColumn("line", F.when(_is_rejected(), F.col("line"))).drop(
        "trade_date", "landed_at", *BAR_COLUMNS
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected_df = lines.filter(_is_rejected())
    return rejected_df.select(
        "file_id", "file_path", "line_no", F.col("verdict").alias("reason"), "line"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with counts of loaded rows, rejected rows and bad cells, and an overall status."""
    is_valid = F.col("verdict") == "ok"
    counts = lines.groupBy(
        "file_id", "symbol", "file_is_empty", "header_is_usable"
    ).agg(
        F.count_if(is_valid).alias("n_rows"),
        F.count_if(_is_rejected()).alias("n_rejected"),
        F.sum(F.when(is_valid, F.col("n_bad_cells")).otherwise(0)).alias("n_bad_cells"),
    )
    status = (
        F.when(F.col("file_is_empty"), "empty")
        .when(~F.col("header_is_usable"), "bad_header")
        .when(F.col("n_rows") == 0, "no_rows")
        .when(F.col("n_rejected") + F.col("n_bad_cells") > 0, "partial")
        .otherwise("ok")
    )
    n_lines = F.col("n_rows") + F.col("n_rejected")
    return counts.select(
        "file_id",
        "symbol",
        status.alias("status"),
        n_lines.alias("n_lines"),
        "n_rows",
        "n_rejected",
        "n_bad_cells",
    )
