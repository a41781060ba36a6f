"""Market data builders for tests. All symbols, prices, error messages and malformed files are synthetic."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.landing import SCHEMAS, table_path
from barloom.sources.scratch import create_small_df

FIRST_DAY = date(2023, 11, 1)
FETCHED_AT = datetime(2024, 10, 1, tzinfo=UTC)
BAR_SCHEMA = "symbol string, trade_date date, open double, high double, low double, close double, volume bigint"
DOWNLOAD_SCHEMA = pa.schema(
    [
        ("symbol", pa.string()),
        ("trade_date", pa.date32()),
        *(
            (f"{price}_price", pa.float64())
            for price in ("open", "high", "low", "close")
        ),
        ("volume", pa.int64()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("download_id", pa.int64()),
    ]
)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def random_walk(seed: int, length: int, start: float = 100.0) -> np.ndarray:
    return start + np.random.default_rng(seed).normal(size=length).cumsum()


def make_bar_rows(
    symbol: str, closes: Iterable[float | None], first: int = 0
) -> list[tuple]:
    """Build one bar per day, with high and low one unit from the close and volume increasing by 100 each day."""
    return [
        (
            symbol,
            day(offset),
            *(None if close is None else close + delta for delta in (0, 1, -1, 0)),
            100 * (offset + 1),
        )
        for offset, close in enumerate(closes, start=first)
    ]


def bars(spark: SparkSession, **closes: Sequence[float | None]) -> DataFrame:
    """Build a DataFrame of current bars for the given symbols, with rows reversed to expose any order dependence."""
    rows = [
        row
        for symbol, values in closes.items()
        for row in make_bar_rows(symbol, values)
    ]
    return create_small_df(spark, rows[::-1], BAR_SCHEMA)


def make_downloads(
    rows: Iterable[tuple], fetched_at: datetime = FETCHED_AT, download_id: int = 1
) -> pa.Table:
    """Convert bar rows to an Arrow table with the daily_bars schema."""
    records = [
        dict(zip(DOWNLOAD_SCHEMA.names, (*row, fetched_at, download_id), strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOWNLOAD_SCHEMA)


def append_landing_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet file to a landing table. The write is atomic because a stream may be reading the directory."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def make_edge_case_downloads() -> pa.Table:
    closes_with_gaps = [
        None if i < 3 or 40 <= i < 47 or i > 135 else x
        for i, x in enumerate(random_walk(1, 140))
    ]
    faulty_closes = random_walk(2, 120)
    faulty_closes[[5, 20, 21, 60, 61, 90]] = (
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -3.0,
        9000.0,
    )
    volumes = (None, 0, 3 * 10**10, 500)
    extreme_volume_rows = [
        (*row[:-1], volumes[i % 4])
        for i, row in enumerate(make_bar_rows("HEAVY", random_walk(3, 70)))
    ]
    initial_rows = [
        *make_bar_rows("GAPPY", closes_with_gaps),
        *make_bar_rows("FAULTY", faulty_closes),
        *extreme_volume_rows,
        *make_bar_rows("FLAT", [7.1] * 70),
        *make_bar_rows("RAMP", [10 + i / 4 for i in range(60)]),
        *make_bar_rows("BLANK", [None] * 35),
        *make_bar_rows(' a, "b" \\', random_walk(4, 3)),
        *make_bar_rows("Ünï\ncode", random_walk(5, 2)),
        *make_bar_rows("", [5.0]),
        *make_bar_rows("SKIPS", random_walk(6, 20)),
        *make_bar_rows("SKIPS", random_walk(7, 20), first=130),
        ("ANCIENT", date(1965, 1, 29), 2.0, 1.0, 3.0, 2.0, -5),
    ]
    restated_rows = [
        *make_bar_rows("GAPPY", [None, 101.0], first=10),
        *make_bar_rows("FAULTY", [99.0], first=5),
    ]
    initial_fetched_at = datetime(2023, 12, 31, 23, 59, tzinfo=UTC)
    return pa.concat_tables(
        [
            make_downloads(initial_rows, initial_fetched_at, -1),
            make_downloads(restated_rows * 2, FETCHED_AT, -2),
        ]
    )


# Synthetic, deliberately malformed files.
EDGE_CASE_FILES = {
    "x/y.z/FLAT.csv": (
        "\N{BYTE ORDER MARK} close_CORE , DATE,Close,volume\r\n7.5, 2023-11-02 ,1,3e2\r\n\r\n+.5,2023-11-03,1,12.5\r\n"
    ),
    "NEW.csv.csv": (
        "Date,Close,Open\n2024-02-29,1e999,12.5d\n2023-02-29,1,1\n2024-1-5,1,1\nDate,Close,Open\n2024-03-01,4\n "
    ),
    "x/FLAT.csv": "Date,Close\n2023-11-02,8\n2023-11-02,9\n",
    "x/PAGE.csv": "<html>\n<b>Too many requests</b>\n",
    "x/HEAD.csv": "Date,Close\n",
    "x/EMPTY.csv": "",
    "x/NULL.csv": None,
}

EDGE_CASE_ROWS = {
    "bar_files": [
        {"file_id": -i, "file_path": path, "landed_at": FETCHED_AT, "file_text": text}
        for i, (path, text) in enumerate(EDGE_CASE_FILES.items(), start=1)
    ],
    "download_log": [
        {
            "download_id": -i,
            "symbol": "GAPPY",
            "fetched_at": FETCHED_AT,
            "error_text": error,
        }
        for i, error in enumerate([None, "", None, "timed\nout"], start=1)
    ],
    "broad_members": [
        {"symbol": symbol}
        for symbol in (" gappy ", "FLAT", "flat", "BLANK", "", " ", None, "\tRAMP")
    ],
    "tech_members": [
        {"ticker": ticker}
        for ticker in ("Heavy", "GAPPY", "ANCIENT", "SKIPS[a]", "faulty", None)
    ],
    "core_symbols": [{"symbol": "FAULTY"}],
    "exo_series": [
        {"series_name": "odd.name `x`", "instrument": "STILL"},
        {"series_name": "TIN", "instrument": "STILL"},
    ],
    "exo_bars": [
        {
            "instrument": "STILL",
            "trade_date": day(4),
            "close_price": 0.3,
            "fetched_at": FETCHED_AT,
        }
    ]
    * 2,
}


def build_market_data(sample_dir: Path, data_dir: Path) -> None:
    """Copy the sample tables to data_dir and append edge-case rows to each."""
    for table_name in SCHEMAS:
        sample = pq.read_table(table_path(sample_dir, table_name))
        edge_cases = (
            make_edge_case_downloads()
            if table_name == "daily_bars"
            else pa.Table.from_pylist(EDGE_CASE_ROWS[table_name], sample.schema)
        )
        append_landing_file(data_dir, table_name, sample)
        append_landing_file(data_dir, table_name, edge_cases)
