import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table; every text in these tests is made up."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
