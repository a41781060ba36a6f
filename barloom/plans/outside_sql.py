"""DuckDB SQL for the exogenous series jobs."""

from barloom.names import EXTERNAL_FEATURES, EXTERNAL_SERIES
from barloom.plans.features_sql import rolling_statistics
from barloom.plans.inputs_sql import (
    IN_ANALYSIS_PERIOD,
    STOCK_BARS,
    current,
    each,
    extended,
    filled,
    replaced,
    standardized,
)

UNFILLED_CLOSES = f"""
    WITH bars AS (
        SELECT * FROM ({current("exo_bars", "instrument")})
        WHERE {IN_ANALYSIS_PERIOD} AND instrument IN (SELECT instrument FROM exo_series)
    ), grid AS (SELECT *, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS trade_date FROM exo_series)
    SELECT series_name, trade_date, close, close IS NULL AS was_missing
    FROM grid LEFT JOIN bars USING (instrument, trade_date)
"""

EXOGENOUS_INGEST = filled(UNFILLED_CLOSES, ["close"], "series_name")

EXOGENOUS_SUMMARY = f"""
    SELECT series_name, count(close) AS n_values, avg(close) AS mean_value, stddev_samp(close) AS std_value,
           min(close) AS min_value, quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.5) AS median,
           quantile_cont(close, 0.75) AS q3, max(close) AS max_value
    FROM ({UNFILLED_CLOSES}) GROUP BY series_name
"""

_CHANGE_FEATURE_EXPRS = f"""
    {each("lag(close, $) OVER w AS lag_$", (1, 2, 3))}, {rolling_statistics(7, 30)},
    100 * (close / nullif(lag_1, 0) - 1) AS rate_of_change, close - lag_1 AS difference
"""

EXOGENOUS_FEATURES = f"""
    SELECT series_name, trade_date, {each("$", EXTERNAL_FEATURES)}
    FROM ({extended(EXOGENOUS_INGEST, _CHANGE_FEATURE_EXPRS, "series_name")})
"""

_BOUNDED_FEATURES = replaced(
    EXOGENOUS_FEATURES,
    "CASE WHEN $ <= 0 THEN 1e-10 WHEN $ <= 1e9 THEN $ END",
    EXTERNAL_FEATURES,
    "series_name",
)

EXOGENOUS_PREPROCESS = standardized(
    filled(_BOUNDED_FEATURES, EXTERNAL_FEATURES, "series_name"),
    EXTERNAL_FEATURES,
    "series_name",
)

EXOGENOUS_CORRELATIONS = f"""
    WITH closes AS ({EXOGENOUS_INGEST})
    SELECT a.series_name AS series_a, b.series_name AS series_b, count(a.close + b.close) AS n_obs,
           CASE WHEN min(a.close) < max(a.close) AND min(b.close) < max(b.close)
                THEN corr(a.close, b.close) END AS correlation
    FROM closes a JOIN closes b ON a.trade_date = b.trade_date AND a.series_name < b.series_name
    GROUP BY 1, 2
"""

CALENDAR_DIFFERENCE = """
    WITH own AS (SELECT DISTINCT symbol, trade_date FROM daily_bars),
    spans AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM own GROUP BY symbol),
    days AS (SELECT DISTINCT trade_date FROM exo_bars WHERE instrument IN (SELECT instrument FROM exo_series)),
    outside AS (SELECT symbol, trade_date FROM spans JOIN days ON trade_date BETWEEN first_date AND last_date)
    SELECT *, 'exogenous_only' AS side FROM (FROM outside EXCEPT FROM own)
    UNION ALL SELECT *, 'stock_only' FROM (FROM own EXCEPT FROM outside)
"""

ALIGN_EXOGENOUS = f"""
    SELECT symbol, trade_date, close, {each("$", EXTERNAL_SERIES)}
    FROM ({STOCK_BARS})
    JOIN (
        SELECT trade_date, {each("max(close) FILTER (series_name = '$') AS $", EXTERNAL_SERIES)}
        FROM ({EXOGENOUS_INGEST}) GROUP BY trade_date
    ) USING (trade_date)
"""
