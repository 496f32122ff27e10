"""Fixtures that exercise large-scale code paths with small inputs."""

import pytest

from holdfast.operators.joins import BROADCAST_CONFIG_KEY
from holdfast.session import default_settings


@pytest.fixture
def as_at_scale(spark, many_partitions):
    """Disable size-based broadcast joins and shrink Arrow batches so that groups span multiple batches."""
    with default_settings(
        spark,
        {
            BROADCAST_CONFIG_KEY: "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    ):
        yield
