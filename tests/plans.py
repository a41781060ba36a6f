"""Reading physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_plan_text(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def get_operator_columns(rows: DataFrame, operator: str = "Exchange") -> list[set[str]]:
    """The names of the columns in each shuffle, or in each operator of another kind."""
    inputs = re.findall(
        rf"^\(\d+\) {operator}\nInput \[\d+\]: (.*)", get_plan_text(rows), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]
