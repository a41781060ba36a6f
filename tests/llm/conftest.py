"""Edge-case and empty document fixtures shared by the corpus tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        materialize(documents(spark, make_edge_case_rows()), "odd")
    )


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
