"""Predefined jobs that run on a directory of landing tables.

Every job is a function ``(spark, data_dir, settings=DEFAULT_SETTINGS) -> DataFrame``. Jobs that also save
tables and reports write them under ``settings.output_dir``. Each ``*_sql`` module holds reference queries
in DuckDB SQL for the corresponding job module, which the tests compare the job results against.
"""

from barloom.plans import (
    cleaning,
    cointegration,
    exploration,
    indicators,
    live,
    profiling,
)
from barloom.plans.registry import JOBS

__all__ = [
    "JOBS",
    "cleaning",
    "cointegration",
    "exploration",
    "indicators",
    "live",
    "profiling",
]
