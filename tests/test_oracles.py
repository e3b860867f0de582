"""Each job against DuckDB SQL of the same result, on the smallest data and on odd rows."""

from __future__ import annotations

import pytest

from cadence.plans import  pipeline, quality, warehouse
from tests.compare import assert_same_rows

# Jobs that must store the fact table, which fails when a matched play has
# no user -- as the odd rows contain.
FAILS_ON_NULL_USER = {"write_star_layout"}


def test_star_layout_counts(spark, sf001):
    assert_same_rows(pipeline.write_star_layout_job(spark, sf001), pipeline.WRITE_STAR_LAYOUT_SQL, sf001)


def test_join_safe_dimensions(spark, sf001):
    assert_same_rows(warehouse.join_safe_dimensions_job(spark, sf001), warehouse.JOIN_SAFE_DIMENSIONS_SQL, sf001)


def test_star_layout_fails_on_fact_without_user(spark, odd):
    with pytest.raises(Exception, match="must not be NULL"):
        pipeline.write_star_layout_job(spark, odd).collect()
