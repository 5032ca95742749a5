import pytest


@pytest.fixture
def small_batches(set_conf):
    """Use small Arrow batches so that groups of rows span batch boundaries."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
