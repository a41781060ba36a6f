"""DuckDB SQL for the final state of the streaming jobs' tables after all input is processed."""

from barloom.plans.exploration_sql import candles
from barloom.plans.indicators_sql import INDICATOR_PANEL, RSI_ZONE
from barloom.plans.inputs_sql import STOCK_BARS, current

STREAM_BAR_UPSERT = f"""
    SELECT symbol, trade_date, open, high, low, close, volume, fetched_at FROM ({current("daily_bars")})
"""

STREAM_MONTHLY_CANDLES = candles(STOCK_BARS)

STREAM_LATEST_SIGNALS = f"""
    SELECT symbol, trade_date, count(*) OVER (PARTITION BY symbol) AS n_bars,
           close, sma, ema, rsi, macd, macd_signal, obv, {RSI_ZONE} AS zone
    FROM ({INDICATOR_PANEL}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""
