"""Tests for landing tables, CSV ingestion, scratch storage and output tables."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.errors import NoDataError, SchemaError, SettingsError
from barloom.functions.parsing import parse_date, parse_decimal, parse_whole
from barloom.names import BAR_KEY, FEATURE_COLUMNS
from barloom.session import run_concurrently
from barloom.sources import bar_files, csv_panel, landing, scratch, store
from barloom.sources.folders import Folder
from barloom.sources.store import MergedTable, Table
from tests.compare import assert_same_rows, column, collect_by_key
from tests.market import bars, append_landing_file, random_walk

INTEGER_CASES = {
    "300": 300,
    "+300.0": 300,
    "-1.5e1": -15,
    "1200e-2": 12,
    "5.": 5,
    "-0.0e99999999999": 0,
    "9223372036854775807.000": 2**63 - 1,
    "-9.223372036854775808e18": -(2**63),
} | dict.fromkeys(
    [
        "9223372036854775808",
        "1e19",
        "1e2000000000",
        "12.5",
        "300.00000000000000000001",
        ".",
        "",
        "1e",
    ]
)
DECIMAL_CASES = {"1.5": 1.5, "-.5E1": -5.0, "+7.": 7.0} | dict.fromkeys(
    ["nan", "inf", "1e999", "12.5d", "0x1", "١٢", "1\n"]
)
DATE_CASES = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
    ["2023-02-29", "2024-1-5", "0000-01-01", "2024-01-05 09:30"]
)


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_whole, INTEGER_CASES),
        (parse_decimal, DECIMAL_CASES),
        (parse_date, DATE_CASES),
    ],
)
def test_strict_parsing(spark, parse, cases):
    text_df = scratch.create_small_df(
        spark, [(text,) for text in cases], "text string"
    ).repartition(2)
    assert dict(text_df.select("text", parse(F.col("text"))).collect()) == cases


@pytest.mark.parametrize("piece_lines", [2, 1000])
def test_landing_folder_is_parsed_and_audited_per_file(
    spark, tmp_path, monkeypatch, piece_lines
):
    monkeypatch.setattr(bar_files, "PIECE_LINES", piece_lines)
    # Both files are synthetic and intentionally invalid.
    (tmp_path / "day one").mkdir()
    (tmp_path / "day one" / "A B.csv").write_bytes(
        b"close,date\n1.5,2024-01-02\n\xff,2024-01-03\n2,2024-13-01\n3"
    )
    (tmp_path / "notes.txt").write_text("Date,Close\n2024-01-02,1")
    lines_df = bar_files.parse_lines(
        bar_files.read_landing_folder(spark, str(tmp_path))
    )
    assert bar_files.audit_files(lines_df).drop("file_id").collect() == [
        ("A B", "partial", 4, 2, 2, 1)
    ]
    reasons = {
        line_no: row.reason
        for line_no, row in collect_by_key(
            bar_files.get_rejected_lines(lines_df), "line_no"
        ).items()
    }
    assert reasons == {4: "bad_date", 5: "wrong_field_count"}


def test_external_csv_panel_columns_are_mapped_by_header(spark, tmp_path):
    csv_path = tmp_path / "panel.csv"
    csv_path.write_bytes(
        b"Date,ATR_14_sec_Lag_3,Note,Stoch_K_Lag_Std_1_3_sec,BBU_sec,ticker\r\n2024-01-02,1.5,x,,3,A\r\n"
    )
    panel_df = csv_panel.read_panel(
        spark,
        str(csv_path),
        "sec",
        "bb_upper double, atr_lag_3 double, stoch_k_lag_std double",
    )
    assert panel_df.collect() == [("A", date(2024, 1, 2), 3.0, 1.5, None)]
    with pytest.raises(SchemaError, match="Close_sec"):
        csv_panel.read_panel(spark, str(csv_path), "sec", "close double")
    assert (
        len(
            {
                csv_panel.get_export_name(name, "core").lower()
                for name in FEATURE_COLUMNS
            }
        )
        == 152
    )


def test_symbols_with_special_characters_round_trip_through_csv(spark, tmp_path):
    symbols = ["a\rb", "a\r\nb", "\n", '"', '""', "#", " ", "\\", "NULL", "x,\ty "]
    df = bars(spark, **dict.fromkeys(symbols, [0.1])).select(
        "symbol", "trade_date", "close"
    )
    table = Table(spark, str(tmp_path))
    table.replace(csv_panel.with_export_names(df, "core"), csv=True)
    assert_same_rows(
        csv_panel.read_panel(spark, table.locations(), "core", "close double"),
        df,
        tolerance=0,
    )


def test_read_table_raises_on_missing_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(NoDataError, match="cannot read exo_series"):
        landing.read_table(spark, str(tmp_path), "exo_series")
    append_landing_file(tmp_path, "exo_series", pa.table({"series_name": [1]}))
    with pytest.raises(
        SchemaError,
        match="series_name should be string but is bigint; instrument .* absent",
    ):
        landing.read_table(spark, str(tmp_path), "exo_series")


def test_read_table_upcasts_narrower_types(spark, tmp_path):
    log_entry = {
        "download_id": pa.array([7], pa.int32()),
        "symbol": ["A"],
        "fetched_at": [datetime(1970, 1, 2)],
    }
    append_landing_file(
        tmp_path,
        "download_log",
        pa.table(log_entry | {"error_text": [""], "extra": [True]}),
    )
    df = landing.read_table(spark, str(tmp_path), "download_log")
    assert df.selectExpr("typeof(download_id)", "unix_seconds(fetched_at)").first() == (
        "bigint",
        86400,
    )


def make_session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        scratch.shared_root(
            make_session_stub("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    assert (
        Path(scratch.shared_root(make_session_stub("local[2]", {}))).parent == tmp_path
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_session_stub("yarn", {}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(scratch.materialize(spark.range(1), "test").inputFiles()[0]).path
        )

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_preexisting_folder_cannot_be_created_or_discarded(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not the table's")
    with pytest.raises(NoDataError):
        table.read()
    table.replace(spark.range(3), tag="first")
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, tag="second")
    assert (table.tag(), table.read().count()) == ("first", 3)

    table.replace(table.read().filter("id > 0"))
    assert table.read("id bigint").count() == 2
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(SchemaError, match="id should be string"):
        table.read("id string")


def test_replace_retains_last_two_versions_and_those_from_other_runs(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    (tmp_path / "v000001").mkdir()
    for num_rows in range(5):
        table.replace(spark.range(num_rows))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v000001",
        "v000005",
        "v000006",
    ]
    assert [Path(path).name for path in table.superseded()] == ["v000001", "v000005"]
    with pytest.raises(NoDataError, match="nothing came"):
        table.replace(spark.range(0), if_empty="nothing came")
    assert table.read().count() == 4


def test_upserting_one_symbol_writes_only_its_rows(spark, tmp_path, monkeypatch):
    def count_rows_per_part() -> list[int]:
        return [spark.read.parquet(part).count() for part in table.locations()]

    table = MergedTable(spark, str(tmp_path), BAR_KEY)
    table.merge(bars(spark, **{f"S{i}": random_walk(i, 40) for i in range(300)}))
    for close in (2, 3, 4):
        table.merge(updates_df := bars(spark, S7=[close] * 41))
    assert count_rows_per_part() == [12_000, 41, 41, 41]
    assert table.versions_for(updates_df).count() == 40 + 3 * 41
    monkeypatch.setattr(store, "MAX_NAMED_SYMBOLS", 0)
    assert table.versions_for(updates_df).count() == 12_000 + 3 * 41

    snapshot = table.read().toArrow()
    assert (
        snapshot.num_rows == 12_001
        and column(table.read().filter("symbol = 'S7'"), "close") == [4] * 41
    )
    for max_parts, expected in (
        (4, [12_000, 41, 41, 41]),
        (3, [12_000, 41]),
        (1, [12_001]),
    ):
        table.compact(max_parts)
        assert count_rows_per_part() == expected
        assert_same_rows(table.read(), snapshot, tolerance=0)
