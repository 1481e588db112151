from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from innclime.session import tuned


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Make groups and long texts span multiple Arrow batches, as they do in large tables."""
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        yield
