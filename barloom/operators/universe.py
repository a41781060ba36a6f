"""Symbol universe selection: index member lists, targets and screening.

The joins here deliberately omit broadcast hints. Symbol lists grow with the market, so Spark chooses
between a broadcast join and a shuffle join based on their measured size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import SchemaError
from barloom.names import BAR_KEY
from barloom.operators.columns import require_columns
from barloom.operators.ranking import with_global_row_number, get_top_n
from barloom.sources.scratch import materialize


def filter_symbols(df: DataFrame, symbols: DataFrame | Sequence[str]) -> DataFrame:
    """Keep only rows for the given symbols. A plain list becomes a predicate pushed down to the file scan."""
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol"), "symbol", "left_semi")
    return df.filter(F.col("symbol").isin(list(symbols)))


def exclude_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Drop rows for the given symbols."""
    return df.join(symbols.select("symbol"), "symbol", "left_anti")


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct symbols. Use this before joining on raw downloads, which may be heavily skewed by symbol."""
    return df.select("symbol").distinct()


def flag_symbols(df: DataFrame, symbols: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's symbol is in ``symbols``."""
    joined_df = df.join(
        distinct_symbols(symbols).withColumn(flag_col, F.lit(True)), "symbol", "left"
    )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def extract_member_symbols(members: DataFrame) -> DataFrame:
    """Extract trimmed, uppercase symbols from the symbol or ticker column of an index member list."""
    symbol_col = next(
        (name for name in members.columns if name.lower() in ("symbol", "ticker")), None
    )
    if symbol_col is None:
        raise SchemaError("a member list needs a symbol or a ticker column")
    return members.select(F.upper(F.trim(symbol_col)).alias("symbol")).filter(
        F.col("symbol") != ""
    )


def candidates(member_lists: Mapping[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Return the distinct member symbols, excluding targets, with an ``in_<list>`` flag per member list."""
    member_dfs = [
        extract_member_symbols(df).withColumn("list", F.lit(name))
        for name, df in member_lists.items()
    ]
    flag_exprs = [
        F.bool_or(F.col("list") == name).alias(f"in_{name}") for name in member_lists
    ]
    membership_df = (
        reduce(lambda left, right: left.unionByName(right), member_dfs)
        .groupBy("symbol")
        .agg(*flag_exprs)
    )
    return exclude_symbols(membership_df, targets)


def get_first_symbols_with_data(
    symbols: DataFrame, downloads: DataFrame, count: int
) -> DataFrame:
    """Return the first ``count`` symbols with bars in alphabetical order, with their rank (``place``) and ``n_bars``."""
    bar_counts_df = downloads.groupBy("symbol").agg(
        F.count_distinct("trade_date").alias("n_bars")
    )
    constant_score_df = filter_symbols(bar_counts_df, symbols).withColumn(
        "score", F.lit(0)
    )
    return get_top_n(constant_score_df, "score", "symbol", count, "place").select(
        "symbol", "place", "n_bars"
    )


def symbol_coverage(downloads: DataFrame) -> DataFrame:
    """Return each symbol's row count, trading day count and date range, numbered by first fetch time."""
    daily_df = downloads.groupBy(*BAR_KEY).agg(
        F.count("*").alias("n_rows"), F.min("fetched_at").alias("fetched_at")
    )
    coverage_df = daily_df.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return with_global_row_number(
        materialize(coverage_df, "coverage"),
        ["first_fetched_at", "symbol"],
        "seen_order",
    )


def score_symbols(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Average each scoring column per symbol and sum the means as ``score``, treating null means as 0."""
    require_columns(features, columns)
    means_df = features.groupBy("symbol").agg(
        F.count("*").alias("n_rows"), *(F.avg(name).alias(name) for name in columns)
    )
    return means_df.withColumn(
        "score", sum(F.coalesce(name, F.lit(0.0)) for name in columns)
    )


def rank_symbols(scores: DataFrame) -> DataFrame:
    """Add each symbol's ``score_rank``, where 1 is the highest score."""
    return with_global_row_number(
        materialize(scores, "scores"), [F.desc("score"), "symbol"], "score_rank"
    )


def get_top_symbols(scores: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` symbols with their ``score`` and ``score_rank``."""
    return get_top_n(
        scores.select("symbol", "score"), "score", "symbol", count, "score_rank"
    )
