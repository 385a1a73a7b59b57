import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    small_session = spark.newSession()
    small_session.conf.set("spark.sql.shuffle.partitions", "2")
    return small_session


@pytest.fixture(scope="session")
def distributed(spark) -> SparkSession:
    """Return a session with small Arrow batches and with auto-broadcast and AQE partition coalescing disabled."""
    distributed_session = spark.newSession()
    distributed_session.conf.set("spark.sql.shuffle.partitions", "3")
    distributed_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    distributed_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    distributed_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return distributed_session
