"""A Spark data source that fetches API pages in parallel on the executors.

The pages are dealt over up to ``MAX_PARTITIONS`` input partitions, so a fetch of
many pages spreads across the cluster and no page passes through the driver.  The pages are fetched by
a function the caller names as ``module:function``; it is imported on the
executor and called as ``fetch(page_no, **params) -> str`` (the raw body).
Pages are numbered from 1.  Their number is ``pages`` or, without it, worked
out from the first page; for a cursor-only API, land the pages as files first
and parse them with ``landfall.functions.json_pages``.

    from landfall.sources.paged_api import read_pages
    pages = read_pages(spark, "mypkg.api:fetch_contacts",
                       params={"query": "SELECT Id, Name FROM Contact"})
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import tempfile
import zipfile
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page_no BIGINT, fetched_at TIMESTAMP, body STRING"
SOURCE_NAME = "landfall_paged_api"
#: A partition fetches its pages one after another, so that a task is worth its start.
MAX_PARTITIONS = 256


def _load(fetcher: str) -> Callable[..., str]:
    module_name, _, function_name = fetcher.partition(":")
    return getattr(importlib.import_module(module_name), function_name)


class PagePartition(InputPartition):
    def __init__(self, pages: range):
        super().__init__(pages)
        self.pages = pages


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.fetcher = options["fetcher"]
        self.pages = int(options["pages"])
        self.params = json.loads(options.get("params", "{}"))

    def partitions(self):
        step = min(self.pages, MAX_PARTITIONS)
        return [PagePartition(range(first, self.pages + 1, step)) for first in range(1, step + 1)]

    def read(self, partition):
        fetch = _load(self.fetcher)
        for page_no in partition.pages:
            body = fetch(page_no, **self.params)
            yield (page_no, dt.datetime.now(dt.timezone.utc), body)


class PagedApiSource(DataSource):
    """``spark.read.format("landfall_paged_api")``; options fetcher, pages, params."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options, schema)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executors (once per SparkContext)."""
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="landfall-pkg-"), "landfall.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def count_pages(fetcher: str, params: dict | None = None) -> int:
    """How many pages a query has, by its first page's ``totalSize`` and records.

    All pages but the last must be of one size.  An empty result is one page.
    """
    first = json.loads(_load(fetcher)(1, **(params or {})))
    total, size = int(first["totalSize"]), len(first["records"])
    if total and not size:
        raise ValueError(f"the first page has none of the {total} records")
    return max(1, -(-total // max(size, 1)))


def read_pages(spark: SparkSession, fetcher: str, pages: int | None = None,
               params: dict | None = None) -> DataFrame:
    """Fetch all pages in parallel; one row per page.

    Without ``pages`` the first page is fetched once beforehand to count them.
    """
    if pages is None:
        pages = count_pages(fetcher, params)
    ship_package(spark)
    spark.dataSource.register(PagedApiSource)
    return (spark.read.format(SOURCE_NAME)
            .option("fetcher", fetcher)
            .option("pages", str(pages))
            .option("params", json.dumps(params or {}))
            .load())


def fetch_page_file(page_no: int, folder: str) -> str:
    """A fetcher for pages served as files ``<folder>/<page_no>.json``.

    ``folder`` is an absolute path or a URI, such as ``file:///pages``.
    """
    store, root = FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{page_no}.json", compression=None) as handle:
        return handle.read().decode("utf-8")
