"""Reading a paged JSON API on the executors, as the data source `paged_json`.

    register_paged_json(spark)
    spark.read.format("paged_json").option("url", "https://…/breweries").option("max_pages", 50).load()

A read is cut into ranges of pages, one per task, so their number bounds how many
requests are in flight. The fetch function can be replaced when the source is
registered: `fetch(page, timeout) -> (status, body, error)`; it is shipped to the
executors, which lets tests serve pages without a network. A read asks the API again
each time it runs; `read_pages` and `crawl` therefore store the responses once.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from strata.functions.json import is_ok_status, elements
from strata.schema import PAGE_SCHEMA
from strata.sources.files import read_parquet

log = logging.getLogger(__name__)

Fetch = Callable[[int, float], tuple]
RETRY_STATUSES = {429, 500, 502, 503, 504}


def http_fetch(url: str, page_param: str = "page", extra: dict | None = None) -> Fetch:
    """A fetch function for `GET <url>?page=N` using only the standard library."""
    def fetch(page: int, timeout: float):
        import urllib.error
        import urllib.parse
        import urllib.request
        query = urllib.parse.urlencode({**(extra or {}), page_param: page})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
    return fetch


@dataclass
class PageRange(InputPartition):
    """Pages that one task requests, one after another."""

    first: int
    last: int


class PageReader(DataSourceReader):
    """Requests each page until it has an answer that is no passing failure, or the retries are used up."""

    def __init__(self, options: Mapping[str, str], fetch: Fetch | None):
        if fetch is None and "url" not in options:
            raise ValueError("paged_json needs the option url")
        self.fetch = fetch or http_fetch(options["url"], options.get("page_param", "page"))
        self.first, self.last = int(options.get("first_page", 1)), int(options.get("max_pages", 10))
        self.parallelism = int(options.get("parallelism", 8))
        self.timeout, self.retries, self.backoff = float(options.get("timeout", 30)), int(options.get("retries", 2)), float(options.get("backoff", 0.5))

    def partitions(self) -> list[PageRange]:
        n = self.last - self.first + 1
        tasks = max(1, min(self.parallelism, n))
        starts = [self.first + n * k // tasks for k in range(tasks + 1)]
        return [PageRange(a, b - 1) for a, b in zip(starts[:-1], starts[1:], strict=True)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            yield (page, *self._ask(page))

    def _ask(self, page: int) -> tuple:
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.backoff * 2 ** (attempt - 1))
            try:
                status, body, error = self.fetch(page, self.timeout)
            except Exception as e:
                status, body, error = None, None, f"{type(e).__name__}: {e}"
            if status is not None and int(status) not in RETRY_STATUSES:
                break
        return None if status is None else int(status), body, error


def register_paged_json(spark: SparkSession, fetch: Fetch | None = None) -> None:
    """Make the format `paged_json` known to the session, with its own fetch function if one is given.

    Options: `url`, `page_param` (page), `first_page` (1), `max_pages` (the last page, 10),
    `parallelism` (8 requests at once), `timeout` (30 seconds), `retries` (2) and `backoff`
    (0.5 seconds before the first retry, doubled each time). One row per page: `page,
    status, body, error`; a page that failed or does not exist is a row like any other.
    """
    class PagedJson(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_json"

        def schema(self) -> StructType:
            return PAGE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return PageReader(self.options, fetch)

    spark.dataSource.register(PagedJson)


def fetch_page_range(spark: SparkSession, fetch: Fetch, first: int, last: int, **options) -> DataFrame:
    """Responses for pages first..last, requested in parallel on the executors (lazy)."""
    register_paged_json(spark, fetch)
    return spark.read.format("paged_json").options(first_page=first, max_pages=last, **options).load()


def is_end(status, body):
    """An end page: a 2xx answer whose body is an empty JSON array."""
    return is_ok_status(status) & (F.size(elements(body)) == 0)


def read_pages(spark: SparkSession, fetch: Fetch, store: str, max_pages: int = 10, **kw) -> DataFrame:
    """Request pages 1..max_pages, store the responses, and keep them up to the first end page.

    Failed and absent pages are rows like any other. Warns when no end page was
    seen, since the listing may continue past the cap.
    """
    fetch_page_range(spark, fetch, 1, max_pages, **kw).write.mode("overwrite").parquet(store)
    stored = read_parquet(spark, store, PAGE_SCHEMA)
    end = stored.where(is_end(F.col("status"), F.col("body"))).agg(F.min("page").alias("e")).first().e
    if end is None:
        log.warning("no end page within %d pages; the listing may continue", max_pages)
        return stored
    return stored.where(F.col("page") <= end)


def crawl(spark: SparkSession, fetch: Fetch, store: str, wave_size: int = 256, parallelism: int = 8,
          **kw) -> tuple[DataFrame, int]:
    """Crawl with no page cap, in waves of `wave_size` parallel requests.

    Wave k requests pages (k-1)*W+1 .. k*W and is stored as its own partition.
    Crawling stops after the first wave holding an end page or holding only 404
    answers. Returns the pages up to the first end page (or, with none, up to the
    last page that was not 404) and the number of waves.
    """
    k = 0
    while True:
        k += 1
        first, last = (k - 1) * wave_size + 1, k * wave_size
        wave = fetch_page_range(spark, fetch, first, last, parallelism=parallelism, **kw)
        wave.write.mode("overwrite").parquet(f"{store}/wave={k}")
        got = read_parquet(spark, f"{store}/wave={k}", PAGE_SCHEMA)
        s = got.agg(F.count_if(is_end(F.col("status"), F.col("body"))).alias("ends"),
                    F.count_if(~F.coalesce(F.col("status") == 404, F.lit(False))).alias("live")).first()
        if s.ends > 0 or s.live == 0:
            break
    pages = read_parquet(spark, store, PAGE_SCHEMA)
    end = pages.where(is_end(F.col("status"), F.col("body"))).agg(F.min("page").alias("e")).first().e
    if end is None:
        end = pages.where(~F.coalesce(F.col("status") == 404, F.lit(False))).agg(F.max("page").alias("e")).first().e
    return (pages.where(F.col("page") <= end) if end is not None else pages.limit(0)), k


def as_requests(pages: DataFrame, run_id: int) -> DataFrame:
    """Fetched pages as the request rows of one run, ready for the landing job.

    Each page is one request (retries happened inside the fetch); request ids are
    made unique across runs from the run id and page number.
    """
    run = F.lit(int(run_id)).cast("long")
    return pages.select((run * F.lit(1_000_000_000) + F.col("page")).alias("fetch_id"),
                        run.alias("run_id"), "page", F.lit(1).alias("attempt"), "status", "body", "error")
