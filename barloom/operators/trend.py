"""Least-squares linear trend of each series over calendar time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import date_ordinal, student_t_two_sided, varies
from barloom.functions.sql import assign, quoted
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec

# Fewer points leave no residual degrees of freedom to evaluate the fit.
MIN_POINTS = 3


def with_trend_line(
    df: DataFrame, column: str = "close", by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add each series' ``slope`` per calendar day, its ``intercept`` at day 0, and the fitted value as ``trend``."""
    value = quoted(column)
    slope = f"if(max({value}) {by.whole} > min({value}) {by.whole}, regr_slope({value}, _day) {by.whole}, 0D)"
    fit_exprs = {
        "slope": f"if(count({value}) {by.whole} >= {MIN_POINTS}, {slope}, NULL)",
        "_mean_day": f"avg(if({value} IS NOT NULL, _day, NULL)) {by.whole}",
        "_mean_value": f"avg({value}) {by.whole}",
    }
    trend_exprs = {
        "intercept": "_mean_value - slope * _mean_day",
        "trend": "_mean_value + slope * (_day - _mean_day)",
    }
    ordinal_df = df.withColumn("_day", date_ordinal(by.time))
    return assign(assign(ordinal_df, fit_exprs), trend_exprs).drop(
        "_day", "_mean_day", "_mean_value"
    )


def compute_trend_statistics(
    trend_df: DataFrame, column: str = "close", by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Summarize ``with_trend_line`` output per series: coefficients, correlation and significance of the slope.

    The standard error is computed directly from the residuals, which is numerically stable for near-perfect fits.
    """
    value = F.col(column)
    day = date_ordinal(by.time).cast("double")
    agg_df = trend_df.groupBy(*by.keys).agg(
        F.count(value).alias("n_obs"),
        F.max("slope").alias("slope"),
        F.max("intercept").alias("intercept"),
        F.regr_sxx(value, day).alias("sxx"),
        F.regr_syy(value, day).alias("syy"),
        F.sum((value - F.col("trend")) ** 2).alias("sse"),
        varies(value).alias("varies"),
    )
    slope = F.col("slope")
    dof = F.col("n_obs") - 2
    is_testable = F.isnotnull("slope") & F.col("varies")
    std_err = F.sqrt(F.try_divide("sse", dof * F.col("sxx")))
    correlation = slope * F.sqrt(F.try_divide("sxx", "syy"))
    stats_df = agg_df.withColumns(
        {
            "r": F.when(
                is_testable, F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
            ),
            "std_err": F.when(is_testable, std_err).when(slope.isNotNull(), 0.0),
            "t": F.when(is_testable, F.try_divide(slope, std_err)),
        }
    )
    p_value = F.when(
        is_testable, F.coalesce(student_t_two_sided(F.col("t"), dof), F.lit(0.0))
    )
    return stats_df.select(
        *by.keys,
        "n_obs",
        "slope",
        "intercept",
        "r",
        "std_err",
        p_value.alias("p_value"),
    )
