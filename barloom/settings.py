"""Study settings, their defaults, and config file loading."""

import json
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from datetime import UTC, date, datetime
from fnmatch import fnmatchcase
from pathlib import Path
from typing import Any, get_args, get_origin

from barloom import names
from barloom.errors import SettingsError
from barloom.operators.indicators import IndicatorWindows
from barloom.operators.ridge import ALPHAS


@dataclass(frozen=True)
class Settings:
    """Configuration passed to a job alongside its input path."""

    # data_dir is the CLI's input directory. Without an output_dir, a job's tables exist only for the
    # lifetime of the Spark application.
    data_dir: str | None = None
    output_dir: str | None = None

    # Target symbols; None reads them from the core_symbols table.
    targets: tuple[str, ...] | None = None

    # Indicators warm up from start_date. Results cover analysis_start (inclusive) to end_date (exclusive).
    start_date: date = date(2019, 1, 1)
    analysis_start: date = date(2019, 3, 14)
    end_date: date = date(2024, 8, 15)

    # Indicator windows, in rows: SMA and Bollinger Bands length, EMA span, and RSI length.
    sma_rows: int = 50
    ema_span: int = 50
    rsi_rows: int = 14

    # Bars fetched at or after this timestamp form the second load of the incremental indicator job.
    second_load_from: datetime = datetime(2024, 1, 1, tzinfo=UTC)

    # Cleaning: thresholds for reporting and replacing values, and whether non-positive features are floored.
    report_above: float = 1e9
    replace_above: float = 1e10
    outside_replace_above: float = 1e9
    floor_features: bool = True
    outlier_deviations: float = 3.0
    # Glob patterns for the features to log-transform before standardization. A leading "!" excludes matches.
    logged_features: tuple[str, ...] = ("*",)

    # CSV cleaning: a directory to read instead of the bar_files table, and the columns to exclude.
    csv_folder: str | None = None
    csv_denied: tuple[str, ...] = ("open", "high", "low")

    # Screening, from "raw" bars or from the "stored" feature table.
    screen_source: str = "raw"
    screen_size: int = 200
    screen_features: tuple[str, ...] = names.SCREEN_FEATURES

    outside_series: tuple[str, ...] = names.EXTERNAL_SERIES

    # Feature selection and models.
    candidate_features: tuple[str, ...] = names.CANDIDATE_FEATURES
    selected_count: int = 25
    variance_goal: float = 0.95
    vif_limit: float = 10.0
    model_features: tuple[str, ...] = names.MODEL_FEATURES
    # Additional ridge features, so that an experiment need not repeat the whole model_features list.
    extra_model_features: tuple[str, ...] = ()
    tree_features: tuple[str, ...] = names.TREE_FEATURES
    train_percent: int = 80
    ridge_alpha: float = 1.0

    # Feature selection for candidate stocks: features to log-transform and features to exclude.
    selection_logged: tuple[str, ...] = ("close", "*_lag_std")
    selection_denied: tuple[str, ...] = names.NON_CANDIDATE_FEATURES

    # Hyperparameter grids: ridge penalty, tree depth, minimum rows per split and minimum rows per leaf.
    ridge_alphas: tuple[float, ...] = ALPHAS
    tree_depths: tuple[int, ...] = (2, 3, 5)
    tree_min_splits: tuple[int, ...] = (10, 20)
    tree_min_leaves: tuple[int, ...] = (5, 10)

    # A config file with one section of overrides per experiment; None uses the bundled experiments.toml.
    experiments_file: str | None = None

    # Cointegration: p-value thresholds for a target's direct partners and for links between other stocks.
    significance: float = 0.05
    strong_significance: float = 0.01
    chain_layers: int = 4
    chain_partners: int = 3
    exhaustive_partners: int = 5
    # Whether chains align closes by "date", or by position from the "tail" of each series.
    chain_alignment: str = "date"

    # Streaming: maximum number of input files per micro-batch.
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        if not self.start_date <= self.analysis_start < self.end_date:
            raise SettingsError(
                "dates must satisfy start_date <= analysis_start < end_date"
            )
        if self.screen_source not in ("raw", "stored"):
            raise SettingsError(
                f"screen_source must be 'raw' or 'stored', not {self.screen_source!r}"
            )
        if self.chain_alignment not in ("date", "tail"):
            raise SettingsError(
                f"chain_alignment must be 'date' or 'tail', not {self.chain_alignment!r}"
            )
        if not 0 < self.train_percent < 100:
            raise SettingsError("train_percent must lie between 0 and 100")
        for field in fields(self):
            if field.type is int and getattr(self, field.name) < 1:
                raise SettingsError(f"{field.name} must be at least 1")
            if (
                field.type in (tuple[int, ...], tuple[float, ...])
                and min(getattr(self, field.name), default=0) <= 0
            ):
                raise SettingsError(
                    f"{field.name} needs at least one value, and all must be positive"
                )

    @property
    def windows(self) -> IndicatorWindows:
        """The indicator window lengths."""
        return IndicatorWindows(self.sma_rows, self.ema_span, self.rsi_rows)

    @property
    def ridge_features(self) -> tuple[str, ...]:
        """The deduplicated input features of the ridge models."""
        return tuple(dict.fromkeys((*self.model_features, *self.extra_model_features)))

    def logged(self, columns: Iterable[str]) -> list[str]:
        """Return the columns selected by ``logged_features``. The last matching pattern takes precedence."""

        def should_log_transform(column: str) -> bool:
            matching_patterns = [
                pattern
                for pattern in self.logged_features
                if fnmatchcase(column, pattern.removeprefix("!"))
            ]
            return bool(matching_patterns) and not matching_patterns[-1].startswith("!")

        return list(filter(should_log_transform, columns))

    def experiments(self) -> dict[str, "Settings"]:
        """Return these settings with each experiment's overrides applied, keyed by experiment name."""
        sections = _read_settings_file(
            self.experiments_file or Path(__file__).with_name("experiments.toml")
        )
        if not sections or not all(
            isinstance(overrides, dict) for overrides in sections.values()
        ):
            raise SettingsError(
                "an experiments file needs one section per experiment, and nothing else"
            )
        return {name: self.changed(overrides) for name, overrides in sections.items()}

    def changed(self, overrides: Mapping[str, Any]) -> "Settings":
        """Return a copy with the non-None overrides applied and coerced to field types; dates may be ISO strings."""
        field_types = {field.name: field.type for field in fields(self)}
        if unknown_keys := sorted(set(overrides) - set(field_types)):
            raise SettingsError(f"unknown settings: {', '.join(unknown_keys)}")
        non_null_overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        return replace(
            self,
            **{
                name: _coerce_value(name, value, field_types[name])
                for name, value in non_null_overrides.items()
            },
        )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from a mapping of raw config values."""
        return cls().changed(values)

    @classmethod
    def load(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML or JSON file, using defaults for omitted keys."""
        return cls.from_mapping(_read_settings_file(path))


def _read_settings_file(path: str | Path) -> dict[str, Any]:
    parse = json.loads if Path(path).suffix == ".json" else tomllib.loads
    try:
        return parse(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise SettingsError(f"cannot read settings from {path}: {error}") from error


def _coerce_value(name: str, value: Any, expected_type: Any) -> Any:
    if expected_type in (date, datetime):
        try:
            timestamp = datetime.fromisoformat(str(value))
        except ValueError as error:
            raise SettingsError(f"{name}: {error}") from error
        return (
            timestamp.date()
            if expected_type is date
            else timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        )
    if expected_type == tuple[str, ...] | None or get_origin(expected_type) is tuple:
        if isinstance(value, list | tuple):
            item_type = (
                get_args(expected_type)[0]
                if get_origin(expected_type) is tuple
                else str
            )
            return tuple(
                dict.fromkeys(_coerce_value(name, item, item_type) for item in value)
            )
    elif expected_type is float and type(value) is int:
        return float(value)
    elif isinstance(value, expected_type):
        return value
    raise SettingsError(f"{name} cannot be {value!r}")


DEFAULT_SETTINGS = Settings()
