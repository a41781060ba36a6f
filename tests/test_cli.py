"""Tests for settings loading and the CLI."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from barloom import cli
from barloom.errors import SettingsError
from barloom.plans import JOBS
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.store import Outputs


def test_loads_settings_from_toml_and_json(tmp_path):
    (tmp_path / "study.toml").write_text(
        'targets = ["A", "B", "A"]\nstart_date = 2018-06-01\nvif_limit = 15'
    )
    (tmp_path / "study.json").write_text(
        '{"second_load_from": "2023-05-01", "targets": null}'
    )
    expected = Settings(targets=("A", "B"), start_date=date(2018, 6, 1), vif_limit=15)
    assert Settings.load(tmp_path / "study.toml") == expected
    assert Settings.load(tmp_path / "study.json") == Settings(
        second_load_from=datetime(2023, 5, 1, tzinfo=UTC)
    )


def test_example_settings_match_defaults():
    assert (
        Settings.load(Path(__file__).parents[1] / "settings.example.toml")
        == DEFAULT_SETTINGS
    )


@pytest.mark.parametrize(
    "values",
    [
        {"colour": 1},
        {"targets": "A"},
        {"screen_size": 0},
        {"screen_size": "9"},
        {"end_date": "2019-01-02"},
        {"start_date": "soon"},
        {"ridge_alphas": []},
        {"ridge_alphas": [1, 0]},
        {"tree_depths": [1.5]},
    ],
)
def test_invalid_settings_raise_settings_error(values):
    with pytest.raises(SettingsError):
        Settings.from_mapping(values)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) < set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_user_errors_are_reported_without_stack_trace(capsys, tmp_path):
    assert (
        cli.main(["rsi"])
        == cli.main(["rsi", "--settings", str(tmp_path / "absent.toml")])
        == 1
    )
    assert [line.split()[1] for line in capsys.readouterr().err.splitlines()] == [
        "give",
        "cannot",
    ]


def test_last_matching_pattern_selects_log_transformed_features():
    settings = Settings(logged_features=("*_lag_*", "!obv*", "obv_lag_std"))
    assert settings.logged(["close", "close_lag_1", "obv_lag_1", "obv_lag_std"]) == [
        "close_lag_1",
        "obv_lag_std",
    ]


def test_cli_runs_screen_job(market, tmp_path, caplog):
    caplog.set_level("INFO", "barloom")
    (tmp_path / "study.toml").write_text(
        'screen_size = 2\nscreen_features = ["volume"]\ntargets = ["GAPPY"]'
    )
    arguments = [
        "--settings",
        str(tmp_path / "study.toml"),
        "--data",
        market.data_dir,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["screen", *arguments]) == 0
    screened_df = Outputs(market.spark, str(tmp_path)).table("screened_panel").read()
    ranks = dict(screened_df.select("score_rank", "symbol").distinct().collect())
    assert (len(ranks), ranks[1]) == (2, "HEAVY")
    assert "screened_panel holds 2 symbols" in caplog.text
