import pytest


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to reproduce query plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
