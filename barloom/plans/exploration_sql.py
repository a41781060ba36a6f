"""DuckDB SQL for the EDA jobs. The trend p-value and the kernel density estimate have no SQL equivalent."""

from barloom.names import PANEL_COLUMNS
from barloom.plans.features_sql import DAILY_RETURNS
from barloom.plans.indicators_sql import BOLLINGER_BANDS, INDICATOR_PANEL, RSI, RSI_ZONE
from barloom.plans.inputs_sql import STOCK_BARS, cells, each
from barloom.plans.profiling_sql import histogram_sql


def candles(daily_sql: str, *last_value_columns: str) -> str:
    """Build a query that returns one OHLCV candle for each symbol and month that has bars."""
    return f"""
        SELECT symbol, last_day(trade_date) AS month_end, count(*) AS n_bars,
               first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
               {each("last($ ORDER BY trade_date) FILTER ($ IS NOT NULL) AS $", ("close", *last_value_columns))},
               coalesce(sum(volume), 0)::BIGINT AS volume
        FROM ({daily_sql}) GROUP BY 1, 2
    """


def _resample_all_months(daily_sql: str, *last_value_columns: str) -> str:
    return f"""
        WITH candles AS ({candles(daily_sql, *last_value_columns)}),
        starts AS (
            SELECT symbol,
                   unnest(generate_series(date_trunc('month', min(month_end)), max(month_end), INTERVAL 1 MONTH)) AS day
            FROM candles GROUP BY symbol
        )
        SELECT * REPLACE (coalesce(n_bars, 0) AS n_bars, coalesce(volume, 0) AS volume)
        FROM (SELECT symbol, last_day(day) AS month_end FROM starts) LEFT JOIN candles USING (symbol, month_end)
    """


MONTHLY_VOLUME = f"SELECT symbol, month_end, n_bars, volume FROM ({_resample_all_months(STOCK_BARS)})"

MONTH_END_RSI_ZONES = f"""
    SELECT symbol, month_end, close, rsi, {RSI_ZONE} AS zone
    FROM ({_resample_all_months(f"SELECT * FROM ({STOCK_BARS}) JOIN ({RSI}) USING (symbol, trade_date)", "rsi")})
"""

MONTHLY_CANDLES = f"""
    SELECT symbol, month_end, open, high, low, close, volume, sma, ema
    FROM ({_resample_all_months(INDICATOR_PANEL, "sma", "ema")})
"""

BAND_BREACHES = f"""
    SELECT symbol, trade_date, CASE WHEN close > bb_upper THEN 'above' ELSE 'below' END AS side,
           close, bb_lower, bb_upper
    FROM ({STOCK_BARS}) JOIN ({BOLLINGER_BANDS}) USING (symbol, trade_date)
    WHERE close > bb_upper + 1e-6 OR close < bb_lower - 1e-6
"""

INDICATOR_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED ({cells(INDICATOR_PANEL, PANEL_COLUMNS)})
    SELECT a.symbol, a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_obs,
           CASE WHEN stddev_pop(a.value) FILTER (b.value IS NOT NULL) >= 1e-9
                 AND stddev_pop(b.value) FILTER (a.value IS NOT NULL) >= 1e-9
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.column_name < b.column_name
    GROUP BY 1, 2, 3
"""

TREND_LINE = f"""
    SELECT symbol, trade_date, close,
           CASE WHEN count(close) OVER w >= 3 THEN regr_slope(close, day) OVER w END AS slope,
           CASE WHEN count(close) OVER w >= 3 THEN regr_intercept(close, day) OVER w END AS intercept,
           intercept + slope * day AS trend
    FROM (SELECT *, trade_date - DATE '0001-01-01' + 1 AS day FROM ({STOCK_BARS})) WINDOW w AS (PARTITION BY symbol)
"""

RETURN_HISTOGRAM = f"""
    SELECT symbol, bin_no, bin_start, bin_end, n_values AS n_returns, density
    FROM ({histogram_sql(f"SELECT symbol, daily_return AS value FROM ({DAILY_RETURNS})", "symbol", 50)})
"""

EDA_REPORT = f"""
    WITH days AS (
        SELECT symbol, count(*) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
               CASE WHEN count(close) >= 3 THEN regr_slope(close, trade_date - DATE '1970-01-01') END AS trend_slope,
               avg(daily_return) AS return_mean, stddev_samp(daily_return) AS return_std
        FROM ({STOCK_BARS}) JOIN ({DAILY_RETURNS}) USING (symbol, trade_date) GROUP BY symbol
    ), months AS (
        SELECT symbol, {each("count(*) FILTER (zone = '$') AS $_months", ("overbought", "oversold"))},
               first(month_end ORDER BY volume DESC, month_end) AS busiest_month
        FROM ({MONTH_END_RSI_ZONES}) JOIN ({MONTHLY_VOLUME}) USING (symbol, month_end) GROUP BY symbol
    ), breaches AS (SELECT symbol, count(*) AS n_breaches FROM ({BAND_BREACHES}) GROUP BY symbol),
    pairs AS (
        SELECT symbol, {each("max(correlation) FILTER (column_b = '$') AS close_$_corr", ("sma", "obv"))}
        FROM ({INDICATOR_CORRELATIONS}) WHERE column_a = 'close' GROUP BY symbol
    )
    SELECT days.*, overbought_months, oversold_months, coalesce(n_breaches, 0) AS breach_days, busiest_month,
           close_sma_corr, close_obv_corr
    FROM days JOIN months USING (symbol) JOIN pairs USING (symbol) LEFT JOIN breaches USING (symbol)
"""
