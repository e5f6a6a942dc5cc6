"""A paged REST API as a Spark data source: executors follow the pages of each endpoint one by one.

Each response names the next page in its Link header. A page that fails ends its own endpoint only and stays visible as a
row. How a page is fetched is up to the caller: over HTTP, or from responses recorded in files.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shopsieve.sources.files import open_store

PAGE_SCHEMA = "endpoint string, page_number int, url string, status int, body string, error string"
_NEXT = re.compile(r"<([^>]*)>")


@dataclass(frozen=True)
class Page:
    """A response: its status, its Link header and its body."""

    status: int
    link: str | None
    body: str


# Fetches a page of an endpoint, by the endpoint's name and the page's address. Raises OSError if there is no response.
Fetch = Callable[[str, str], Page]


@dataclass(frozen=True)
class HttpFetch:
    """Fetches pages over HTTP. Busy or failing servers are asked again after a pause that doubles each time."""

    headers: dict[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 60
    attempts: int = 5
    pause: float = 1

    def __call__(self, endpoint: str, url: str) -> Page:
        for attempt in range(1, self.attempts + 1):
            try:
                with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=self.timeout) as found:
                    return Page(found.status, found.headers.get("Link"), found.read().decode("utf-8", "replace"))
            except urllib.error.HTTPError as refused:
                if attempt == self.attempts or refused.code != 429 and refused.code < 500:
                    return Page(refused.code, None, refused.read().decode("utf-8", "replace"))
            except OSError:
                if attempt == self.attempts:
                    raise
            time.sleep(self.pause * 2 ** (attempt - 1))
        raise ValueError("attempts must be at least 1")


def recorded_name(endpoint: str, url: str) -> str:
    """Name of the file that holds the recorded response of an endpoint's page."""
    return hashlib.sha256(f"{endpoint}\n{url}".encode()).hexdigest() + ".json"


@dataclass(frozen=True)
class RecordedFetch:
    """Takes pages from files of `folder`: JSON objects with status, link and body, named by `recorded_name`."""

    folder: str

    def __call__(self, endpoint: str, url: str) -> Page:
        store, base = open_store(self.folder)
        with store.open_input_stream(f"{base}/{recorded_name(endpoint, url)}") as page:
            found = json.loads(page.read())
        return Page(found["status"], found.get("link"), found.get("body") or "")


def next_address(link: str | None) -> str | None:
    """Address of the first comma-separated part of a Link header that has rel="next"."""
    part = next((p for p in (link or "").split(",") if 'rel="next"' in p), "")
    found = _NEXT.search(part)
    return found[1] or None if found else None


def follow_pages(endpoint: str, start: str, fetch: Fetch) -> Iterator[tuple]:
    """Rows of `PAGE_SCHEMA` from an endpoint's first page on. A page that was seen before is not fetched again."""
    url: str | None = start
    seen: set[str] = set()
    while url and url not in seen:
        seen.add(url)
        try:
            page = fetch(endpoint, url)
        except OSError as error:
            yield endpoint, len(seen), url, None, None, f"{type(error).__name__}: {error}"
            return
        yield endpoint, len(seen), url, page.status, page.body, None
        url = next_address(page.link) if page.status == 200 else None


@dataclass
class Endpoints(InputPartition):
    """Endpoints that one task follows in turn: the name and the address of the first page of each."""

    starts: list[tuple[str, str]]


# Partitions for each core. Endpoints differ in length, so a core that is done early takes another partition.
SHARES = 4


def read_pages(spark: SparkSession, endpoints: dict[str, str], fetch: Fetch) -> DataFrame:
    """All pages of the given endpoints (name to first address). The endpoints are dealt to a few partitions for each core.

    Columns: endpoint, page_number (from 1), url, status, body, and error where no response came.
    """
    count, starts = SHARES * spark.sparkContext.defaultParallelism, sorted(endpoints.items())
    partitions = [Endpoints(starts[k::count]) for k in range(min(count, len(starts)))]

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return partitions

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            for name, start in partition.starts:
                yield from follow_pages(name, start, fetch)

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema: object) -> DataSourceReader:
            return Reader()

    if not partitions:
        return spark.createDataFrame([], PAGE_SCHEMA)
    spark.dataSource.register(PagedApi)
    return spark.read.format("paged_api").load()
