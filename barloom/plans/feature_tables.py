"""Persisted 152-column feature tables used as input for screening, feature selection and models.

Each table is tagged with a fingerprint of the study period's downloads and the settings that affect it. It is reused
for as long as the tag matches: bars that land for later dates and changes to unrelated settings do not invalidate it.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.names import (
    BAR_KEY,
    FEATURE_COLUMNS,
    PANEL_COLUMNS,
    EMA_SPREAD_COLUMNS,
    lag_columns,
)
from barloom.operators import cleaning, scaling
from barloom.operators.bars import filter_date_range
from barloom.operators.columns import pack_columns, select_features, unpack_columns
from barloom.operators.features import build_feature_table, group_redundant_features
from barloom.operators.profiling import build_range_report
from barloom.operators.universe import exclude_symbols
from barloom.plans import inputs
from barloom.settings import Settings
from barloom.sources.landing import read_table, fingerprint_rows
from barloom.sources.scratch import scratch_scope
from barloom.sources.store import Outputs, BatchBuilders

FEATURE_SCHEMA = "symbol string, trade_date date, " + ", ".join(
    f"{name} double" for name in FEATURE_COLUMNS
)
# Before scaling, lags repeat the base column's earlier values, so all four columns compress to about the size of one.
LAG_COLUMN_GROUPS = group_redundant_features(FEATURE_COLUMNS)


def fingerprint(*parts: object) -> str:
    """Return a short hash of the given settings and tags."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def clean_as_target(
    table: DataFrame, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Floor non-positive values if enabled, nullify oversized values, and fill nulls from neighbouring rows."""
    if settings.floor_features:
        table = cleaning.floor_nonpositive(table, columns)
    return cleaning.fill_gaps(
        cleaning.nullify_large_values(table, columns, settings.replace_above), columns
    )


def clean_as_secondary(
    table: DataFrame, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Nullify oversized values and interpolate nulls. Negative values are kept."""
    nullified = cleaning.nullify_large_values(table, columns, settings.replace_above)
    return cleaning.interpolate_gaps(nullified, columns, sparse=True)


def _count_large_feature_values(panel: DataFrame, threshold: float) -> DataFrame:
    """Count oversized values per feature, skipping features that cannot exceed ``threshold``.

    Lags, their mean and their standard deviation never exceed twice the base column's maximum absolute value.
    """
    max_abs = panel.selectExpr(
        *(f"max(abs({name})) AS {name}" for name in PANEL_COLUMNS)
    ).first()
    base_columns = [
        name for name in PANEL_COLUMNS if 2 * (max_abs[name] or 0) > threshold
    ]
    columns_to_check = [*base_columns, *lag_columns(*base_columns), *EMA_SPREAD_COLUMNS]
    report = build_range_report(
        build_feature_table(panel, columns_to_check), columns_to_check, threshold
    )
    return report.select("column_name", "n_large", "n_symbols_large").filter(
        F.col("n_large") > 0
    )


@dataclass
class FeatureTables:
    """The unscaled table, scaler and scaled table for a role: 'target' (all stocks) or 'secondary' (non-targets).

    Each method returns the saved table, first building it and its upstream tables if they are missing or stale.
    Pass ``stored_panel`` to reuse an already materialized study panel for the role.
    """

    outputs: Outputs
    data_dir: str
    settings: Settings
    role: Literal["target", "secondary"]
    stored_panel: DataFrame | None = None

    @cached_property
    def panel_tag(self) -> str:
        """Fingerprint of the data and settings that the features depend on before cleaning."""
        spark = self.outputs.spark
        settings = self.settings
        raw_bars = read_table(spark, self.data_dir, "daily_bars")
        downloads = filter_date_range(raw_bars, settings.start_date, settings.end_date)
        exclusion_tag = self.role == "secondary" and fingerprint_rows(
            inputs.targets(spark, self.data_dir, settings)
        )
        return fingerprint(
            fingerprint_rows(downloads),
            exclusion_tag,
            settings.analysis_start,
            settings.windows,
        )

    @property
    def unscaled_tag(self) -> str:
        is_floored = self.role == "target" and self.settings.floor_features
        return fingerprint(self.panel_tag, self.settings.replace_above, is_floored)

    @property
    def scaled_tag(self) -> str:
        return fingerprint(self.unscaled_tag, self.settings.logged(FEATURE_COLUMNS))

    def _bars(self) -> DataFrame:
        bars = inputs.read_bars_by_symbol(self.outputs.spark, self.data_dir)
        if self.role == "secondary":
            bars = exclude_symbols(
                bars, inputs.targets(self.outputs.spark, self.data_dir, self.settings)
            )
        return bars

    def _store_panel(self, bars: DataFrame) -> DataFrame:
        return inputs.store_by_symbol(
            inputs.build_study_panel(bars, self.settings), self.data_dir, "panel"
        )

    def _panel(self) -> DataFrame:
        if self.stored_panel is None:
            self.stored_panel = self._store_panel(self._bars())
        return self.stored_panel

    @contextmanager
    def _panel_scope(self) -> Iterator[None]:
        """On exit, delete any panel materialized inside the block to free space for the next table."""
        original_panel = self.stored_panel
        try:
            with scratch_scope():
                yield
        finally:
            self.stored_panel = original_panel

    def unscaled(self) -> DataFrame:
        """Return all cleaned features. The panel is materialized one batch at a time unless it is already stored."""
        clean = clean_as_target if self.role == "target" else clean_as_secondary

        def build_from_panel(panel: DataFrame) -> DataFrame:
            return clean(build_feature_table(panel), FEATURE_COLUMNS, self.settings)

        def build_from_bars(bars: DataFrame) -> DataFrame:
            return build_from_panel(self._store_panel(bars))

        def build() -> DataFrame | BatchBuilders:
            if self.stored_panel is not None:
                return build_from_panel(self.stored_panel)
            bars = self._bars()
            batch_filters = inputs.get_symbol_batch_filters(
                self.outputs.spark, self.data_dir
            )
            return [
                partial(build_from_bars, bars.filter(batch_filter))
                for batch_filter in batch_filters
            ]

        name = f"{self.role}_unscaled"
        return self.outputs.stage(
            name,
            self.unscaled_tag,
            build,
            FEATURE_SCHEMA,
            LAG_COLUMN_GROUPS,
            dense=True,
        )

    def scaler(self) -> DataFrame:
        """Return each feature's log-transform flag and standardization statistics."""

        def build() -> DataFrame:
            return scaling.fit_log_scaler(
                self.unscaled(), FEATURE_COLUMNS, self.settings.logged(FEATURE_COLUMNS)
            )

        return self.outputs.stage(f"{self.role}_scaler", self.scaled_tag, build)

    def scaled(self) -> DataFrame:
        """Return all features, log-transformed where configured and then standardized."""

        def build() -> DataFrame:
            return scaling.apply_log_scaler(
                self.unscaled(), FEATURE_COLUMNS, self.scaler()
            )

        return self.outputs.stage(
            f"{self.role}_scaled", self.scaled_tag, build, FEATURE_SCHEMA, dense=True
        )

    def save_with_reports(self) -> DataFrame:
        """Save and return the scaled table, and write the reports on large values, outliers and extremes.

        The unscaled table is read twice: once for all statistics, and once to scale it and count its outliers.
        """
        outputs = self.outputs
        settings = self.settings
        role = self.role
        scaled_table = outputs.table(f"{role}_scaled")
        last_report = outputs.table(f"reports/{role}_extremes")
        reports_tag = fingerprint(
            self.scaled_tag, settings.report_above, settings.outlier_deviations
        )
        if (scaled_table.tag(), last_report.tag()) == (self.scaled_tag, reports_tag):
            self.unscaled()
            return scaled_table.read()

        with self._panel_scope():
            reports = {
                "rows_per_symbol": self._panel()
                .groupBy("symbol")
                .agg(F.count("*").alias("n_rows")),
                "large_values": _count_large_feature_values(
                    self._panel(), settings.report_above
                ),
            }
            self.unscaled()
            outputs.report_all(**{f"{role}_{name}": df for name, df in reports.items()})
        raw_stats = self.scaler().select("column_name", "raw.*")
        observed_df, get_outliers = scaling.observe_outliers(
            self.unscaled(), raw_stats, settings.outlier_deviations
        )
        scaled_df = scaling.apply_log_scaler(
            observed_df, FEATURE_COLUMNS, self.scaler()
        )
        saved_df = scaled_table.replace(scaled_df, tag=self.scaled_tag, dense=True)
        outputs.report(f"{role}_outliers", get_outliers())
        extremes = raw_stats.agg(
            F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")
        )
        outputs.report(f"{role}_extremes", extremes, tag=reports_tag)
        return saved_df


def compute_unscaled_columns(
    spark: SparkSession, data_dir: str, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Compute only the given columns of the unscaled target table, directly from the downloads."""
    return _compute_cleaned_columns(
        inputs.read_stock_bars(spark, data_dir), settings, columns
    )


def _compute_cleaned_columns(
    bars: DataFrame, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    return clean_as_target(
        inputs.build_study_features(bars, settings, columns), columns, settings
    )


def _read_saved_columns(
    spark: SparkSession, data_dir: str, settings: Settings, columns: Sequence[str]
) -> DataFrame | None:
    if not settings.output_dir:
        return None
    outputs = Outputs(spark, settings.output_dir)
    table = outputs.table("target_scaled")
    if (
        table.exists()
        and table.tag()
        == FeatureTables(outputs, data_dir, settings, "target").scaled_tag
    ):
        return select_features(table.read(), [*BAR_KEY, *columns])
    return None


def _compute_log_columns(
    bars: DataFrame, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    return scaling.log_transform(
        _compute_cleaned_columns(bars, settings, columns), settings.logged(columns)
    )


def get_scaled_columns(
    spark: SparkSession, data_dir: str, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns from the scaled target table, or compute just those if it is missing or stale.

    Computed columns are bucketed by symbol, so per-symbol models can be fitted and applied without a shuffle.
    They are materialized before the log transform for better compression: at that point prices and counts still
    have few digits, and a column's lags still repeat the same values.
    """
    columns = list(dict.fromkeys(columns))
    if (
        saved_df := _read_saved_columns(spark, data_dir, settings, columns)
    ) is not None:
        return saved_df
    cleaned = _compute_cleaned_columns(
        inputs.read_bars_by_symbol(spark, data_dir), settings, columns
    )
    column_groups = group_redundant_features(columns)
    packed = inputs.store_by_symbol(
        pack_columns(cleaned, column_groups), data_dir, "cleaned"
    )
    unpacked = unpack_columns(packed, column_groups, cleaned.columns)
    return scaling.standardize(
        scaling.log_transform(unpacked, settings.logged(columns)), columns
    )


def get_columns_for_standardization(
    spark: SparkSession, data_dir: str, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Like ``get_scaled_columns`` up to a per-column shift and scale, for callers that standardize on read."""
    columns = list(dict.fromkeys(columns))
    saved_df = _read_saved_columns(spark, data_dir, settings, columns)
    return (
        _compute_log_columns(inputs.read_stock_bars(spark, data_dir), settings, columns)
        if saved_df is None
        else saved_df
    )
