"""Tests for resampling, distributions, correlations and rankings on small, hand-written datasets."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from barloom.operators import correlation, distributions, profiling, ranking, resampling
from barloom.sources.scratch import create_small_df
from tests.compare import column, collect_by_key
from tests.market import BAR_SCHEMA, bars


def test_fills_missing_months(spark):
    rows = [
        ("A", date(2023, 12, 31), 1.0, 1.0, 1.0, 1.0, 1),
        ("A", date(2024, 3, 1), None, 2.0, 2.0, 2.0, 2),
    ]
    monthly_df = resampling.fill_missing_months(
        resampling.resample_monthly(create_small_df(spark, rows, BAR_SCHEMA))
    )
    data = monthly_df.toArrow().sort_by("month_end").to_pydict()
    assert data["month_end"] == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert (data["volume"], data["close"], data["open"]) == (
        [1, 0, 0, 2],
        [1, None, None, 2],
        [1, None, None, None],
    )


def test_describe_interpolates_quartiles(spark):
    summary = collect_by_key(
        profiling.describe(bars(spark, A=[9, 1, None, 4, 2], B=[None]), ["close"]),
        "symbol",
    )
    assert summary["A"][2:] == pytest.approx(
        (4, 4, math.sqrt(38 / 3), 1, 1.75, 3, 5.25, 9)
    )
    assert summary["B"][2:] == (0, *[None] * 7)


def test_whiskers_exclude_outliers_and_clamp_to_quartiles(spark):
    bars_df = bars(spark, A=[-50, 1, 2, 3, 4, 5, 9], B=[0, 0, 0, 100])
    box_stats = collect_by_key(distributions.box_summary(bars_df, "close"), "symbol")
    assert [
        box_stats["A"][name]
        for name in ("whisker_low", "whisker_high", "n_below", "n_above")
    ] == [1, 9, 1, 0]
    assert (box_stats["B"].q3, box_stats["B"].whisker_high, box_stats["B"].n_above) == (
        25,
        25,
        1,
    )


def test_histogram_includes_max_in_last_bin_and_expands_zero_width_range(spark):
    histogram_df = distributions.histogram(
        bars(spark, A=[0, 1, 4, 4], B=[3, 3], C=[None]), "close", 4
    )
    data = (
        histogram_df.toArrow()
        .sort_by([("symbol", "ascending"), ("bin_no", "ascending")])
        .to_pydict()
    )
    assert data["n_values"] == [1, 1, 0, 2, 0, 0, 2, 0]
    assert data["bin_start"] == [0, 1, 2, 3, 2.5, 2.75, 3, 3.25]
    assert distributions.pooled_histogram(bars(spark, C=[None]), "close", 4).isEmpty()


def test_reports_list_every_column_for_empty_input(spark):
    assert profiling.profile_nulls(bars(spark), ["close"]).collect() == [
        ("close", 0, 0, 0, 0)
    ]
    assert profiling.approximate_quantiles(bars(spark), ["close"], [50]).collect() == [
        ("close", 50, 0, None)
    ]
    ranges = collect_by_key(
        profiling.build_range_report(bars(spark), ["close"], 1), "column_name"
    )
    assert ranges["all"] == ("all", 0, None, None, 0, 0)


def pooled_matrix(rows, columns):
    long_df = rows.withColumn("key", F.col("b")).unpivot(
        "key", columns, "name", "value"
    )
    return correlation.pooled_correlations(long_df, "key", "name", "value")


@pytest.mark.parametrize("matrix", [correlation.series_correlations, pooled_matrix])
def test_correlations_use_pairwise_complete_rows(spark, matrix):
    large_value = 1e12 + 0.1
    rows = [
        ("A", 1.0, 2.0, large_value),
        ("A", 2.0, 1.0, large_value),
        ("A", 4.0, 5.0, large_value),
        ("A", None, 3.0, 0.0),
    ]
    df = create_small_df(spark, rows, "symbol string, a double, b double, c double")
    pairs = collect_by_key(matrix(df, ["a", "b", "c"]), "column_a", "column_b")
    assert pairs["a", "b"][-2:] == pytest.approx(
        (3, np.corrcoef([1, 2, 4], [2, 1, 5])[0, 1])
    )
    assert pairs["a", "c"][-2:] == (3, None)
    assert pairs["b", "c"][-2:] == pytest.approx(
        (4, np.corrcoef([2, 1, 5, 3], [1, 1, 1, 0])[0, 1])
    )


def test_global_row_numbers_are_consecutive_across_partitions_with_skew(
    spark, sql_settings
):
    sql_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    scores_df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, 0, id * 37 % 101) AS score"
    )
    ranked_rows = ranking.with_global_row_number(
        scores_df, [F.desc("score"), "id"], "place"
    ).collect()
    assert [
        row.place for row in sorted(ranked_rows, key=lambda row: (-row.score, row.id))
    ] == list(range(1, 501))


def test_pooled_quantiles_are_exact_across_partitions_with_skew(spark, sql_settings):
    sql_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    values = [*np.random.default_rng(0).normal(size=200), *[0.5] * 100]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles = distributions.pooled_quantiles(
        bars(spark, A=[*values, None]), "close", probabilities
    )
    assert quantiles == pytest.approx(np.quantile(values, probabilities), abs=1e-14)
    assert distributions.pooled_box_summary(bars(spark, A=[None]), "close").isEmpty()
    assert distributions.pooled_density(bars(spark, A=[2, 2]), "close").isEmpty()


def test_top_n_breaks_ties_by_label(spark):
    scores_df = create_small_df(
        spark,
        [("b", 1.0), ("a", 1.0), ("Z", 1.0), ("c", 2.0)],
        "symbol string, score double",
    )
    assert column(
        ranking.get_top_n(scores_df, "score", "symbol", 3, "place"), "symbol", ["place"]
    ) == ["c", "Z", "a"]
