"""Page classification, filtering, totals and landing on hand-built responses."""

import pytest
from pyspark.sql import functions as F
from strata.plans import layers as L
from strata.session import new_work_path

# Made-up API responses for the test: one run with every kind of page.
EDGE_PAGES = [
    (1, 1, 1, 1, 200, '[{"id":"a"},{"id":"b"}]'),
    (2, 1, 2, 1, 502, "<html>"),
    (3, 1, 3, 1, 200, '[{"id":"c"}]'),
    (4, 1, 4, 1, 429, '{"message":"slow down"}'),
    (5, 1, 5, 1, 200, "null"),
    (6, 1, 6, 1, 200, "[]"),
    (7, 1, 7, 1, 200, '[{"id":"d"}]'),
    # a retried page: the failed first attempt is replaced by the second
    (8, 2, 1, 1, None, None),
    (9, 2, 1, 2, 200, '[{"id":"x","longitude":-97.5,"extra":1}, null, "s", {"id":"y"}]'),
    (10, 2, 2, 1, 200, '[{"id":"z"'),
]
SCHEMA = "fetch_id long, run_id long, page int, attempt int, status int, body string"


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(EDGE_PAGES, SCHEMA)


def test_landing_refuses_run_with_only_failures(spark):
    bad = spark.createDataFrame([(1, 9, 1, 1, 500, "oops"), (2, 9, 2, 1, None, None)], SCHEMA)
    root = new_work_path(spark, "landing-test")
    with pytest.raises(L.EmptyExtraction):
        L.landing_job(spark, bad, root)


def test_landing_replaces_only_the_landed_run(spark, pages):
    root = new_work_path(spark, "landing-test")
    L.landing_job(spark, pages, root)
    first = L.read_landing(spark, root).count()
    L.landing_job(spark, pages.where(F.col("run_id") == 2), root)
    again = L.read_landing(spark, root)
    assert again.count() == first == 5
    assert sorted(r.id for r in again.collect()) == ["a", "b", "c", "x", "y"]
