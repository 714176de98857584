"""A Spark data source that reads a paginated JSON API in parallel.

``spark.read.format("paged_json").option("url", ...).load()`` plans
``ceil(max_records / page_size)`` pages and splits them into contiguous page
ranges, one per task, so pages are fetched on executors and no record passes
through the driver. Every planned page is fetched, whatever the pages before it
held, so the records don't depend on how pages are dealt to tasks; a page past
the end costs a request. Each request has a timeout and is retried with exponential backoff on timeouts,
connection errors, 429 and 5xx answers, and on bodies that are not a JSON
array; after the last retry the read fails.

Options: ``url`` (with ``{page}`` and ``{per_page}`` placeholders, or a base URL
that gets ``page`` and ``per_page`` query parameters), ``page_size`` (200),
``max_records`` (1000, counted from page 1), ``first_page`` (1), ``parallelism`` (4), ``timeout`` seconds (30),
``retries`` (3), ``backoff`` seconds (1.0).
"""

from __future__ import annotations

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from layerkit.functions.pages import ARRAY, _decode_one
from layerkit.schemas import SOURCE_FIELDS

RETRYABLE_STATUS = frozenset({429, 500, 502, 503, 504})
SCHEMA = "page int, position int, " + ", ".join(f"{f} string" for f in SOURCE_FIELDS)


class PageFetchError(RuntimeError):
    """A page could not be fetched within the retry budget."""


class _Retryable(Exception):
    pass


def page_url(url: str, page: int, page_size: int) -> str:
    if "{page}" in url:
        return url.format(page=page, per_page=page_size)
    sep = "&" if "?" in url else "?"
    return f"{url}{sep}page={page}&per_page={page_size}"


def fetch_page(
    url: str,
    timeout: float = 30.0,
    retries: int = 3,
    backoff: float = 1.0,
    opener: Callable = urllib.request.urlopen,
    sleep: Callable[[float], None] = time.sleep,
) -> list[dict]:
    """The conformed records of one page, retrying transient failures.

    Each record is a dict of the 16 source fields as text (numbers keep their
    literal text). Raises :class:`PageFetchError` after ``retries`` retries or
    on a non-retryable HTTP status.
    """
    last: Exception | None = None
    for attempt in range(retries + 1):
        try:
            with opener(url, timeout=timeout) as resp:
                # Non-HTTP schemes such as file: carry no status.
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8")
            if status != 200:
                if status in RETRYABLE_STATUS:
                    raise _Retryable(f"HTTP {status}")
                raise PageFetchError(f"{url}: HTTP {status}")
            kind, _, elements = _decode_one(body)
            if kind != ARRAY:
                raise _Retryable(f"body is {kind}")
            return [dict(zip(SOURCE_FIELDS, values)) for _, *values in elements]
        except urllib.error.HTTPError as e:
            if e.code not in RETRYABLE_STATUS:
                raise PageFetchError(f"{url}: HTTP {e.code}") from e
            last = e
        except (_Retryable, urllib.error.URLError, TimeoutError, ConnectionError) as e:
            last = e
        if attempt < retries:
            sleep(backoff * (2**attempt))
    raise PageFetchError(f"{url}: gave up after {retries + 1} attempts: {last}")


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


def plan_ranges(max_records: int, page_size: int, parallelism: int, first_page: int = 1) -> list[tuple[int, int]]:
    """Contiguous page ranges covering the pages from ``first_page`` on that ``max_records`` can need."""
    last = math.ceil(max_records / page_size) if max_records > 0 else 0
    pages = last - first_page + 1
    if pages <= 0:
        return []
    size = math.ceil(pages / max(1, min(parallelism, pages)))
    return [(first, min(first + size - 1, last)) for first in range(first_page, last + 1, size)]


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 200))
        self.max_records = int(options.get("max_records", 1000))
        self.first_page = int(options.get("first_page", 1))
        self.parallelism = int(options.get("parallelism", 4))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 1.0))

    def partitions(self):
        ranges = plan_ranges(self.max_records, self.page_size, self.parallelism, self.first_page)
        return [PageRange(a, b) for a, b in ranges] or [PageRange(1, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            records = fetch_page(
                page_url(self.url, page, self.page_size), self.timeout, self.retries, self.backoff
            )
            left = self.max_records - (page - 1) * self.page_size
            for position, rec in enumerate(records[:left]):
                yield (page, position, *[rec[f] for f in SOURCE_FIELDS])


class PagedJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def read_pages(spark: SparkSession, url: str, **options) -> DataFrame:
    """Records of a paged API as a DataFrame (``page``, ``position``, 16 fields)."""
    spark.dataSource.register(PagedJsonSource)
    reader = spark.read.format("paged_json").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
