"""DuckDB SQL for the data profiling jobs."""

from barloom.names import FEATURE_COLUMNS, PANEL_COLUMNS
from barloom.plans.features_sql import ALL_FEATURES
from barloom.plans.indicators_sql import INDICATOR_PANEL
from barloom.plans.inputs_sql import STOCK_BARS, UNREPAIRED_BARS, cells, logged


def histogram_sql(source_sql: str, key: str, bins: int) -> str:
    """Build a query for an equal-width histogram of the ``value`` column per key."""
    return f"""
        WITH known AS (SELECT * FROM ({source_sql}) WHERE value IS NOT NULL),
        ranges AS (
            SELECT {key}, count(*) AS total, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS padding,
                   min(value) - padding AS lo, max(value) + padding AS hi
            FROM known GROUP BY {key}
        ), counts AS (
            SELECT {key}, least({bins - 1}, floor({bins} * (value - lo) / (hi - lo))) AS bin_no, count(*) AS found
            FROM known JOIN ranges USING ({key}) GROUP BY 1, 2
        )
        SELECT {key}, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_start,
               bin_start + (hi - lo) / {bins} AS bin_end, coalesce(found, 0) AS n_values,
               100 * n_values / total AS pct, n_values / total / ((hi - lo) / {bins}) AS density
        FROM (SELECT *, unnest(range({bins})) AS bin_no FROM ranges) LEFT JOIN counts USING ({key}, bin_no)
    """


SYMBOL_COVERAGE = """
    SELECT symbol, count(*) AS n_rows, count(DISTINCT trade_date) AS n_bars, min(trade_date) AS first_date,
           max(trade_date) AS last_date, min(fetched_at) AS first_fetched_at,
           row_number() OVER (ORDER BY min(fetched_at), symbol) AS seen_order
    FROM daily_bars GROUP BY symbol
"""

PANEL_PREVIEW = f"""
    SELECT symbol, trade_date, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INTEGER AS row_no,
           open, high, low, close, volume
    FROM ({STOCK_BARS}) QUALIFY row_no <= 5
"""

NULL_PROFILE = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(DISTINCT symbol) FILTER (value IS NULL) AS n_symbols_affected,
           count(DISTINCT symbol) - count(DISTINCT symbol) FILTER (value IS NOT NULL) AS n_symbols_empty
    FROM ({cells(INDICATOR_PANEL, PANEL_COLUMNS)}) GROUP BY column_name
"""

MISSING_CELLS = f"""
    SELECT symbol, trade_date, column_name,
           CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' ELSE 'infinite' END AS reason
    FROM ({cells(UNREPAIRED_BARS)}) WHERE isfinite(value) IS NOT TRUE
"""

FEATURE_RANGE_REPORT = f"""
    SELECT coalesce(name, 'all') AS column_name, count(value) AS n_values, min(value) AS min_value,
           max(value) AS max_value, count(*) FILTER (value > 1e9) AS n_large,
           count(DISTINCT symbol) FILTER (value > 1e9) AS n_symbols_large
    FROM (SELECT * RENAME (column_name AS name) FROM ({cells(ALL_FEATURES, FEATURE_COLUMNS)})) GROUP BY ROLLUP (name)
"""

OUTLIER_COUNTS = f"""
    WITH cells AS ({cells(STOCK_BARS)}),
    moments AS (
        SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_pop(value) AS std_value,
               min(value) < max(value) AS varies
        FROM cells GROUP BY column_name
    )
    SELECT column_name, n_values, mean_value, std_value, count(*) FILTER (is_outlier) AS n_outliers,
           count(DISTINCT symbol) FILTER (is_outlier) AS n_symbols
    FROM (
        SELECT *, varies AND abs(value - mean_value) > 3 * std_value AS is_outlier
        FROM cells JOIN moments USING (column_name)
    )
    GROUP BY ALL
"""

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"

DESCRIBE_COLUMNS = f"""
    SELECT symbol, column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
    FROM ({cells(STOCK_BARS)}) GROUP BY symbol, column_name
"""

RAW_VOLUMES = f"SELECT 'raw' AS variant, volume::DOUBLE AS value FROM ({STOCK_BARS}) WHERE volume >= 0"
LOG_VOLUMES = f"SELECT 'log' AS variant, ln(1 + value) AS value FROM ({RAW_VOLUMES})"

VOLUME_HISTOGRAM = f"""
    SELECT variant, bin_no, bin_start, bin_end, n_values AS n_bars, pct
    FROM (({histogram_sql(RAW_VOLUMES, "variant", 100)}) UNION ALL ({histogram_sql(LOG_VOLUMES, "variant", 500)}))
"""


def box_summary_sql(source_sql: str, key: str) -> str:
    """Build a query for the quartiles, whiskers and 1.5 IQR outlier counts of the ``value`` column per key."""
    return f"""
        WITH known AS (SELECT * FROM ({source_sql}) WHERE value IS NOT NULL),
        boxes AS (SELECT {key}, {_QUARTILES}, 1.5 * (q3 - q1) AS reach FROM known GROUP BY {key})
        SELECT {key}, count(*) AS n_values, q1, median, q3,
               least(q1, min(value) FILTER (value >= q1 - reach)) AS whisker_low,
               greatest(q3, max(value) FILTER (value <= q3 + reach)) AS whisker_high,
               count(*) FILTER (value < q1 - reach) AS n_below, count(*) FILTER (value > q3 + reach) AS n_above
        FROM known JOIN boxes USING ({key}) GROUP BY {key}, q1, median, q3
    """


VOLUME_BOX_SUMMARY = box_summary_sql(
    f"SELECT symbol, volume::DOUBLE AS value FROM ({STOCK_BARS})", "symbol"
)

MARKET_VOLUME_BOX = box_summary_sql(f"{RAW_VOLUMES} UNION ALL {LOG_VOLUMES}", "variant")

LOG_TRANSFORMED_CELLS = cells(
    logged(STOCK_BARS, ["close", "volume"]), ["close", "volume"]
)

LOG_BAR_HISTOGRAM = f"""
    SELECT column_name, bin_no, bin_start, bin_end, n_values AS n_bars, pct
    FROM ({histogram_sql(LOG_TRANSFORMED_CELLS, "column_name", 30)})
"""

LARGE_BAR_VALUES = f"SELECT * FROM ({cells(STOCK_BARS)}) WHERE value > 1e9"
