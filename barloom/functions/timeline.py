"""Partitioning and ordering of time series, and the window expressions over them."""

from dataclasses import dataclass

from barloom.functions.sql import quoted


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series and the date column that orders it.

    Operators that take a ``SeriesSpec`` expect one row per key and date. This bounds the partition size: a
    series has at most 366 rows a year however large or skewed the raw data is, so it always fits in a
    task. ``operators.bars.get_current_bars`` deduplicates raw downloads to this grain.

    The methods return Spark SQL strings. All their windows share one shuffle and one sort, and window
    sizes are measured in rows, not calendar days.
    """

    keys: tuple[str, ...] = ("symbol",)
    time: str = "trade_date"

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.time)

    def over(self, frame: str = "") -> str:
        """Return an ``OVER`` clause partitioned by the series keys and ordered by date."""
        return f"OVER (PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY {quoted(self.time)} {frame})"

    @property
    def so_far(self) -> str:
        """The expanding window from the start of the series through the current row."""
        return self.over("ROWS UNBOUNDED PRECEDING")

    @property
    def whole(self) -> str:
        """The unbounded window. A range frame lets Spark evaluate ``first`` for all columns in one pass."""
        return self.over("RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def last(self, window_size: int) -> str:
        """Return the trailing window of ``window_size`` rows, including the current row."""
        return self.over(f"ROWS {window_size - 1} PRECEDING")

    @property
    def row_number(self) -> str:
        """The 1-based row number within the series."""
        return f"row_number() {self.over()}"

    def lag(self, expr: str, offset: int = 1) -> str:
        """Return ``expr`` lagged by ``offset`` rows within the series."""
        return f"lag({expr}, {offset}) {self.over()}"

    def rolling(self, aggregate: str, expr: str, window_size: int) -> str:
        """Return the rolling 'sum', 'max' or 'stddev'; null unless the window has ``window_size`` non-null values.

        Nulls are replaced with NaN, which propagates to the result and avoids a separate count over the frame.
        """
        agg_expr = (
            f"{aggregate}(coalesce({expr}, double('nan'))) {self.last(window_size)}"
        )
        return f"if({self.row_number} >= {window_size}, nanvl({agg_expr}, double(NULL)), double(NULL))"

    def rolling_mean(self, expr: str, window_size: int) -> str:
        """Return the rolling mean; null unless the window has ``window_size`` non-null values."""
        return f"({self.rolling('sum', expr, window_size)} / {window_size})"


BY_SYMBOL = SeriesSpec()
BY_SERIES = SeriesSpec(("series_name",))
BY_PAIR = SeriesSpec(("target", "partner"))
