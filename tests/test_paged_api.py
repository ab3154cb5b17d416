"""The paged API reader and wave crawler with a fake fetch function (no network)."""

import pytest

from strata.schema import PAGE_SCHEMA
from strata.session import new_work_path
from strata.sources import paged_api as A


def fake_api(end_page=None, absent_after=None, flaky=()):
    """Made-up API for the test: pages with one record each, an end page, absent pages,
    and pages that fail with 503 on their first request."""
    def fetch(page, timeout):
        import os
        import tempfile
        if page in flaky:
            marker = os.path.join(tempfile.gettempdir(), f"strata-flaky-{os.getppid()}-{page}")
            if not os.path.exists(marker):
                open(marker, "w").close()
                return 503, "<html>busy</html>", None
        if absent_after is not None and page > absent_after:
            return 404, None, None
        if end_page is not None and page >= end_page:
            return 200, "[]", None
        return 200, f'[{{"id":"p{page}"}}]', None
    return fetch


def test_reads_up_to_first_end_page(spark):
    got = A.read_pages(spark, fake_api(end_page=4), new_work_path(spark, "pages"), max_pages=10, parallelism=3)
    assert sorted(r.page for r in got.collect()) == [1, 2, 3, 4]


def test_cap_without_end_page_keeps_all_requested(spark):
    got = A.read_pages(spark, fake_api(), new_work_path(spark, "pages"), max_pages=6, parallelism=4)
    assert sorted((r.page, r.status) for r in got.collect()) == [(p, 200) for p in range(1, 7)]


def test_result_does_not_depend_on_parallelism(spark):
    a = A.read_pages(spark, fake_api(end_page=9), new_work_path(spark, "pages"), max_pages=20, parallelism=1)
    b = A.read_pages(spark, fake_api(end_page=9), new_work_path(spark, "pages"), max_pages=20, parallelism=8)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_retries_recover_transient_errors(spark):
    got = A.read_pages(spark, fake_api(end_page=5, flaky=(2, 3)), new_work_path(spark, "pages"), max_pages=10,
                       backoff=0.01)
    assert sorted((r.page, r.status) for r in got.collect()) == [(1, 200), (2, 200), (3, 200), (4, 200), (5, 200)]


def test_the_format_reads_pages_with_failures_and_retries(spark):
    # made-up API: page 2 is busy at first, page 3 always fails, page 4 answers late, page 6 does not exist
    flaky = fake_api(absent_after=5, flaky=(2,))

    def fetch(page, timeout):
        if page == 3:
            return 502, "<html>bad gateway</html>", None
        if page == 4:
            raise TimeoutError("no answer")
        return flaky(page, timeout)

    A.register_paged_json(spark, fetch)
    pages = spark.read.format("paged_json").options(max_pages=6, parallelism=4, backoff=0.01).load()
    assert pages.schema == PAGE_SCHEMA and pages.rdd.getNumPartitions() == 4
    assert [tuple(r) for r in pages.orderBy("page").collect()] == [
        (1, 200, '[{"id":"p1"}]', None), (2, 200, '[{"id":"p2"}]', None), (3, 502, "<html>bad gateway</html>", None),
        (4, None, None, "TimeoutError: no answer"), (5, 200, '[{"id":"p5"}]', None), (6, 404, None, None)]


def test_every_page_is_in_one_range():
    for first, last, tasks in ((1, 10, 8), (5, 5, 3), (1, 100, 7), (257, 512, 8)):
        ranges = A.PageReader({"url": "x", "first_page": first, "max_pages": last, "parallelism": tasks}, None).partitions()
        assert [p for r in ranges for p in range(r.first, r.last + 1)] == list(range(first, last + 1)) and len(ranges) <= tasks
    with pytest.raises(ValueError, match="url"):
        A.PageReader({}, None)


def test_crawl_in_waves(spark):
    pages, waves = A.crawl(spark, fake_api(end_page=40), new_work_path(spark, "crawl"), wave_size=16)
    assert waves == 3 and sorted(r.page for r in pages.collect()) == list(range(1, 41))
    pages, waves = A.crawl(spark, fake_api(absent_after=20), new_work_path(spark, "crawl"), wave_size=16)
    assert waves == 3 and sorted(r.page for r in pages.collect()) == list(range(1, 21))


def test_fetched_pages_feed_the_refresh(spark):
    from strata.plans.layers import full_refresh

    fetched = A.read_pages(spark, fake_api(end_page=4), new_work_path(spark, "pages"), max_pages=10)
    gold = full_refresh(spark, A.as_requests(fetched, run_id=42), new_work_path(spark, "lake"), 42)
    # Each fake page holds one record without a type or state: one group counting 0.
    assert [tuple(r) for r in gold.collect()] == [(None, None, 0)]
