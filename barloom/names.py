"""Column names shared across the library, and the study's default feature lists."""

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = (*PRICE_COLUMNS, "volume")

MOMENTUM_STEPS = (1, 3, 7, 30, 50)
MOMENTUM_COLUMNS = tuple(f"momentum_{step}" for step in MOMENTUM_STEPS)
BOLLINGER_COLUMNS = ("bb_middle", "bb_upper", "bb_lower")
MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")
# Indicators that require the daily high and low.
RANGE_INDICATORS = ("adx", "cci", "atr", "stoch_k", "stoch_d")

# The 25 columns of an indicator panel: OHLCV plus 20 indicators.
PANEL_COLUMNS = (
    *BAR_COLUMNS,
    "sma",
    "ema",
    "rsi",
    *BOLLINGER_COLUMNS,
    *MACD_COLUMNS,
    *RANGE_INDICATORS,
    *MOMENTUM_COLUMNS,
    "obv",
)

LAG_SUFFIXES = ("lag_1", "lag_2", "lag_3", "lag_avg", "lag_std")
EMA_SPREAD_COLUMNS = ("diff_close_ema", "ratio_close_ema")


def suffixed_columns(suffix: str, *columns: str) -> tuple[str, ...]:
    """Append a suffix to each column name: ``suffixed_columns("lag_3", "atr")`` returns ``("atr_lag_3",)``."""
    return tuple(f"{column}_{suffix}" for column in columns)


def lag_columns(*columns: str) -> tuple[str, ...]:
    """Return the names of all five lag features for each column."""
    return tuple(f"{column}_{suffix}" for column in columns for suffix in LAG_SUFFIXES)


# The 152 columns of a feature table.
FEATURE_COLUMNS = (*PANEL_COLUMNS, *lag_columns(*PANEL_COLUMNS), *EMA_SPREAD_COLUMNS)

# Volatility features whose means are summed to give a symbol's screening score.
SCREEN_FEATURES = (
    "atr_lag_3",
    *suffixed_columns("lag_std", "open", "momentum_1", "momentum_30", "momentum_50"),
)

# Input features for the ridge regression models.
MODEL_FEATURES = (
    "obv",
    *suffixed_columns(
        "lag_std",
        "open",
        "high",
        "low",
        "volume",
        "ema",
        "bb_upper",
        "bb_lower",
        "macd",
        "macd_signal",
    ),
    "macd_hist_lag_3",
    "macd_hist_lag_std",
    "atr_lag_3",
    "atr_lag_std",
    "momentum_1_lag_2",
    "momentum_1_lag_3",
    "momentum_1_lag_std",
    "momentum_3_lag_avg",
    "momentum_7_lag_3",
    "momentum_30_lag_std",
    "momentum_50_lag_1",
    "momentum_50_lag_3",
    "momentum_50_lag_std",
    "obv_lag_3",
    "diff_close_ema",
)

# Columns returned by the feature jobs; the saved tables contain all of FEATURE_COLUMNS.
HEADLINE_FEATURES = ("close", *MODEL_FEATURES, "ratio_close_ema")

# The 47 candidate features for feature selection.
CANDIDATE_FEATURES = (
    *MOMENTUM_COLUMNS,
    "macd_hist",
    "adx",
    "obv",
    "diff_close_ema",
    *suffixed_columns(
        "lag_1", "momentum_1", "momentum_7", "momentum_30", "momentum_50", "obv"
    ),
    *suffixed_columns("lag_2", "momentum_1", "momentum_3"),
    *suffixed_columns(
        "lag_3", "macd", "macd_hist", "atr", "stoch_k", *MOMENTUM_COLUMNS, "obv"
    ),
    *suffixed_columns("lag_avg", "momentum_3", "obv"),
    *suffixed_columns(
        "lag_std",
        "open",
        "high",
        "low",
        "volume",
        "ema",
        "bb_upper",
        "bb_lower",
        *MACD_COLUMNS,
    ),
    *suffixed_columns("lag_std", "adx", "atr", "stoch_k", "stoch_d", *MOMENTUM_COLUMNS),
)
NON_CANDIDATE_FEATURES = tuple(
    name for name in FEATURE_COLUMNS if name not in CANDIDATE_FEATURES
)

# Partner features that a regression tree uses to predict the target's close.
TREE_FEATURES = (
    "volume",
    "momentum_30",
    *suffixed_columns("lag_std", *MACD_COLUMNS, *MOMENTUM_COLUMNS),
)

# External series that each become a column when aligned with the stock data.
EXTERNAL_SERIES = (
    "long_yield",
    "tin",
    "cobalt",
    "zinc",
    "nickel",
    "lamp_oil",
    "propane",
    "barley",
    "rye",
    "fear_gauge",
    "fx_north",
    "fx_south",
    "broad_index",
    "tech_index",
    "factory_index",
    "mood_index",
    "world_fund",
    "bond_fund",
)

# The ten daily features of an external series.
EXTERNAL_FEATURES = (
    "close",
    "lag_1",
    "lag_2",
    "lag_3",
    "mean_7",
    "mean_30",
    "std_7",
    "std_30",
    "rate_of_change",
    "difference",
)
