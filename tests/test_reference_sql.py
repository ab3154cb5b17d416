"""Each job against its reference SQL on DuckDB, over the real and the odd tables."""

import pytest

from strata.jobs import history as hist
from tests.conftest import assert_same


def test_incremental_jobs_equal_full_computation(spark, sf0001):
    assert_same(hist.upsert_silver(spark, sf0001), hist.UPSERT_LATEST_SQL, sf0001)
    assert_same(hist.incremental_gold(spark, sf0001), hist.CURRENT_GOLD_SQL, sf0001)
