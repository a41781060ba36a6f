"""Deduplicate raw downloads into one current bar per symbol and day.

This is the only stage where the row count per symbol is unbounded: a repeatedly downloaded symbol may
account for a large share of the table. To avoid skew, versions are deduplicated by aggregating on symbol and
date, which allows map-side partial aggregation and distributes a hot symbol across its dates. Per-symbol
windows run afterwards. Counting versions distributes a hot symbol across its dates in the same way.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.errors import NoDataError
from barloom.functions.sql import assign, finite, quoted, transform_columns
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.names import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS

# A symbol with more downloaded rows than this is treated as a hot key.
HOT_KEY_ROWS = 25_000


def latest_versions(
    versions: DataFrame, keys: Sequence[str], recency: str, *extra: Column
) -> DataFrame:
    """Return the row with the highest ``recency`` per key, preserving null values, plus any ``extra`` aggregates.

    Tied rows must be exact duplicates. Using one ``max_by`` per column instead of one over a struct keeps the
    aggregation in Spark's fixed-width hash map and allows column pruning.
    """
    value_cols = [quoted(name) for name in versions.columns if name not in keys]
    return versions.groupBy(*keys).agg(
        *(F.expr(f"max_by({name}, {recency}) AS {name}") for name in value_cols), *extra
    )


def _latest_with_version_count(
    versions: DataFrame, keys: Sequence[str], recency: str
) -> DataFrame:
    """Like ``latest_versions``, but add the number of distinct ``recency`` values as ``n_versions``.

    A single sort computes both, whereas a distinct count in the aggregation would shuffle every column twice.
    """
    spec = SeriesSpec(tuple(keys), recency)
    flag_exprs = {
        "_is_new": f"{recency} IS DISTINCT FROM {spec.lag(recency)}",
        "_is_last": f"lead(1) {spec.over()} IS NULL",
    }
    last_rows_df = assign(
        assign(versions, flag_exprs), {"n_versions": f"count_if(_is_new) {spec.so_far}"}
    ).filter("_is_last")
    value_cols = [name for name in versions.columns if name not in keys]
    latest_df = transform_columns(
        last_rows_df, value_cols, lambda x: f"if({recency} IS NOT NULL, {x}, NULL)"
    )
    return latest_df.select(*keys, *map(quoted, value_cols), "n_versions")


def get_latest_downloads(
    downloads_df: DataFrame, key: str = "symbol", *, count_versions: bool = False
) -> DataFrame:
    """Return the latest download of each bar with standard column names, leaving invalid prices unchanged."""
    renamed_df = downloads_df.withColumnsRenamed(
        {f"{price}_price": price for price in PRICE_COLUMNS}
    )
    deduplicate = _latest_with_version_count if count_versions else latest_versions
    return deduplicate(renamed_df, (key, "trade_date"), "fetched_at")


def get_current_bars(
    downloads_df: DataFrame, key: str = "symbol", *, count_versions: bool = False
) -> DataFrame:
    """Return the latest download of each bar, replacing NaN and infinite prices with null."""
    return transform_columns(
        get_latest_downloads(downloads_df, key, count_versions=count_versions),
        PRICE_COLUMNS,
        finite,
    )


def repartition_by_symbol(
    downloads_df: DataFrame, num_partitions: int, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Repartition downloads by symbol so ``get_current_bars`` and downstream windows need no further shuffle.

    Hot symbols are deduplicated first, so each symbol contributes at most ``hot_key_rows`` rows or one row per date.
    """
    counts_df = downloads_df.groupBy("symbol").count()
    if hot_symbols := [
        row.symbol for row in counts_df.filter(F.col("count") > hot_key_rows).collect()
    ]:
        is_hot = F.isnull("symbol") | F.col("symbol").isin(
            [symbol for symbol in hot_symbols if symbol is not None]
        )
        deduplicated_df = latest_versions(
            downloads_df.filter(is_hot), BAR_KEY, "fetched_at"
        )
        downloads_df = downloads_df.filter(~is_hot).unionByName(deduplicated_df)
    return downloads_df.repartition(num_partitions, "symbol")


def filter_newer_than_stored(
    incoming_df: DataFrame, stored_df: DataFrame, recency: str
) -> DataFrame:
    """Keep incoming bars with no equally recent or newer stored version, making loads idempotent."""
    stored_versions_df = stored_df.select(*BAR_KEY, recency).toDF(
        "_symbol", "_trade_date", "_recency"
    )
    is_stale = F.expr(
        f"symbol = _symbol AND trade_date = _trade_date AND {recency} <= _recency"
    )
    return incoming_df.join(stored_versions_df, is_stale, "left_anti")


def get_latest_file_bars(file_bars_df: DataFrame) -> DataFrame:
    """Return the bar from the latest landed file and line per symbol and day, with its landing time as ``as_of``."""
    latest_df = latest_versions(
        file_bars_df, BAR_KEY, "struct(landed_at, file_id, line_no)"
    )
    return latest_df.select(*BAR_KEY, *BAR_COLUMNS, F.col("landed_at").alias("as_of"))


def filter_date_range(df: DataFrame, start: date, end: date | None = None) -> DataFrame:
    """Keep rows with ``trade_date`` in ``[start, end)``. Applied after indicators, this trims the warm-up period."""
    df = df.filter(F.col("trade_date") >= F.lit(start))
    return df if end is None else df.filter(F.col("trade_date") < F.lit(end))


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "symbol"
) -> DataFrame:
    """Union a small number of tables, such as single-symbol histories, storing each table's name in ``label_col``."""
    if not tables:
        raise NoDataError("there are no tables to stack")
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def get_earliest_rows(
    df: DataFrame, count: int, spec: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return the earliest ``count`` rows of each series, numbered in ``row_no``."""
    return assign(df, {"row_no": spec.row_number}).filter(F.col("row_no") <= count)


def summarise_downloads(requests_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Count loaded, empty and failed requests per symbol, and report the latest outcome and error."""
    delivered_df = (
        downloads_df.select("download_id")
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    is_failed = F.isnotnull("error_text")
    outcome = (
        F.when(is_failed, "failed")
        .when(F.col("delivered"), "loaded")
        .otherwise("empty")
    )
    recency = F.struct("fetched_at", "download_id")
    return (
        requests_df.join(delivered_df, "download_id", "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(outcome == status).alias(f"n_{status}")
                for status in ("loaded", "empty", "failed")
            ),
            F.max_by(outcome, recency).alias("last_outcome"),
            F.max_by("error_text", F.when(is_failed, recency)).alias("last_error"),
        )
    )
