"""Resample daily bars to monthly frequency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.timeline import BY_SYMBOL, SeriesSpec


def resample_monthly(
    bars: DataFrame, last_value_columns: Sequence[str] = (), by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Aggregate bars into one OHLCV candle per series and month with data, keyed by calendar month end.

    Nulls are ignored per column. Like the close, ``last_value_columns`` take the month's last non-null value.
    """

    def date_if_not_null(column: str) -> Column:
        return F.when(F.isnotnull(column), F.col(by.time))

    return bars.groupBy(*by.keys, F.last_day(by.time).alias("month_end")).agg(
        F.count("*").alias("n_bars"),
        F.min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", date_if_not_null("close")).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        *(
            F.max_by(column, date_if_not_null(column)).alias(column)
            for column in last_value_columns
        ),
    )


def fill_missing_months(candles: DataFrame, by: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Insert rows for the months missing between a series' candles, with zero bars, zero volume and null prices.

    Each candle is exploded into the months up to the next one, which avoids building and joining a calendar table.
    """
    next_month_end = F.lead("month_end").over(
        Window.partitionBy(*by.keys).orderBy("month_end")
    )
    months_to_next = F.coalesce(
        F.round(F.months_between(next_month_end, "month_end")).cast("int"), F.lit(1)
    )
    exploded_df = candles.withColumn("_months", months_to_next).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_months") - 1))
    )
    value_exprs = {
        name: F.when(F.col("_step") == 0, F.col(name)).otherwise(
            0 if name in ("n_bars", "volume") else None
        )
        for name in candles.columns
        if name not in by.keys
    }
    month_end = F.last_day(F.add_months("month_end", F.col("_step")))
    return exploded_df.withColumns(value_exprs | {"month_end": month_end}).select(
        candles.columns
    )
