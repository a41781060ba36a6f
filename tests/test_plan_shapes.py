"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from barloom.names import BAR_KEY
from barloom.plans import JOBS
from barloom.sources.scratch import create_small_df
from barloom.sources.store import MergedTable
from tests.market import bars


@pytest.fixture
def plan_of(market, capsys):
    def explain(job: str) -> str:
        df = JOBS[job](market.spark, market.data_dir)
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_indicator_panel_uses_one_arrow_operator_and_at_most_four_windows(plan_of):
    operators = parse_plan_operators(plan_of("indicator_panel"))
    assert (operators.count("Exchange"), [op for op in operators if "Arrow" in op]) == (
        2,
        ["ArrowAggregatePython"],
    )
    assert operators.count("Window") <= 4


@pytest.mark.parametrize(
    "job", ["symbol_coverage", "cointegration_scan", "log_standard_scale"]
)
def test_plan_has_no_single_partition_cross_join_or_row_udf(plan_of, job):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan_of(job)
    )


def test_merge_on_read_lookup_pushes_filter_down_to_every_part(spark, tmp_path, capsys):
    table = MergedTable(spark, str(tmp_path), BAR_KEY)
    for _ in range(2):
        table.merge(bars(spark, A=[1], B=[2], C=[3]))
    table.versions_for(bars(spark, A=[1], B=[2])).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("PushedFilters: [In(symbol, [A,B])]") == 2 and "Exchange" not in plan
    )
