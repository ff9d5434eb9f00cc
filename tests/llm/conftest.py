from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.helpers import CONFLICTING_COLUMNS


@pytest.fixture
def with_clashing_columns():
    return lambda df: df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
