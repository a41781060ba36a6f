"""Feature tables for stocks and external series. All features are computed per series, without look-ahead."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.errors import SchemaError
from barloom.functions import indicators as formulas
from barloom.functions.sql import transform_columns
from barloom.functions.timeline import BY_SERIES, BY_SYMBOL, SeriesSpec
from barloom.names import (
    BAR_COLUMNS,
    FEATURE_COLUMNS,
    EXTERNAL_FEATURES,
    PANEL_COLUMNS,
    RANGE_INDICATORS,
    EMA_SPREAD_COLUMNS,
    lag_columns,
)
from barloom.operators.columns import ColumnGroups, select_features
from barloom.operators.indicators import with_formulas


def required_panel_columns(features: Sequence[str]) -> list[str]:
    """Return the indicator panel columns needed to compute the given features."""
    required = set(features)
    if unknown := sorted(required - set(FEATURE_COLUMNS)):
        raise SchemaError(f"unknown features: {', '.join(unknown)}")
    if not required.isdisjoint(EMA_SPREAD_COLUMNS):
        required |= {"close", "ema"}
    return [
        column
        for column in PANEL_COLUMNS
        if not required.isdisjoint((column, *lag_columns(column)))
    ]


def required_bar_columns(features: Sequence[str]) -> list[str]:
    """Return the bar columns needed to compute the given features, always including close and volume."""
    required = {"close", "volume", *required_panel_columns(features)}
    if not required.isdisjoint(RANGE_INDICATORS):
        required |= {"high", "low"}
    return [column for column in BAR_COLUMNS if column in required]


def group_redundant_features(features: Sequence[str]) -> ColumnGroups:
    """Group unscaled features that duplicate each other's values, naming each group after its first member.

    Lag columns are shifted copies of their base column, and the middle Bollinger band equals the SMA.
    """
    groups = defaultdict(list)
    for name in features:
        groups[re.sub(r"_lag_\d$", "", name).replace("bb_middle", "sma")].append(name)
    return {
        f"{names[0]}_and_repeats": tuple(names)
        for names in groups.values()
        if len(names) > 1
    }


def build_feature_table(
    panel_df: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    by: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Compute the given features from an indicator panel, all as doubles."""
    base_columns = required_panel_columns(features)
    requested = set(features)
    steps = [
        formulas.lags(
            [
                column
                for column in base_columns
                if not requested.isdisjoint(lag_columns(column))
            ],
            by=by,
        )
    ]
    if not requested.isdisjoint(EMA_SPREAD_COLUMNS):
        steps.append(formulas.ema_spreads())
    features_df = with_formulas(
        transform_columns(panel_df, base_columns, lambda name: f"double({name})"),
        *steps,
    )
    return select_features(features_df, [*by.columns, *features])


def build_external_features(
    closes_df: DataFrame, by: SeriesSpec = BY_SERIES
) -> DataFrame:
    """Compute three lags, 7- and 30-row rolling statistics and returns from each external series' close."""
    lags = [{f"lag_{offset}": by.lag("close", offset) for offset in (1, 2, 3)}]
    features_df = with_formulas(
        closes_df, lags, formulas.rolling_stats((7, 30), by=by), formulas.returns(by=by)
    )
    return select_features(features_df, [*by.columns, *EXTERNAL_FEATURES])
