"""DuckDB SQL for the models' train/test splits and cross-validation folds."""

TIME_SPLITS = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS position,
               count(*) OVER (PARTITION BY symbol) * 4 // 5 AS n, n // 6 AS m, position <= n AS trains
        FROM (SELECT DISTINCT symbol, trade_date FROM daily_bars)
    )
    SELECT symbol, trade_date, position::INTEGER AS row_no, CASE WHEN trains THEN 'train' ELSE 'test' END AS split,
           CASE WHEN trains AND position > n - 5 * m THEN (position - 1 - (n - 5 * m)) // m END::INTEGER
               AS expanding_fold,
           CASE WHEN trains THEN ntile(3) OVER (PARTITION BY symbol, trains ORDER BY trade_date) - 1 END::INTEGER
               AS tuning_fold,
           (ntile(5) OVER (PARTITION BY symbol ORDER BY trade_date) - 1)::INTEGER AS check_fold
    FROM numbered
"""
