"""Fixture that limits the Arrow batch size so that a small corpus spans many blocks."""

import pytest

from tillhouse.session import configured


@pytest.fixture
def small_blocks(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 4000}):
        yield
