"""Store feeds as a Spark data source: ``spark.read.format("store_feed")`` crawls them.

Every store is one partition, since its pages must be read one after another.
Rows are page attempts with the columns of the landed feed pages.

    spark.dataSource.register(StoreFeed)
    pages = spark.read.format("store_feed").options(**feed_options(stores, run_at)).load()
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from ..tables import FEED_PAGES_SCHEMA
from .landing import Fetch, crawl_store, http_fetch


def feed_options(stores: DataFrame, run_at: dt.datetime) -> dict[str, str]:
    """Options of the source: the stores to crawl (a row each) and the time that the run goes by."""
    rows = [r.asDict() for r in stores.select("source", "base_url", "collection").toLocalIterator()]
    return {"stores": json.dumps(rows), "runAt": run_at.isoformat()}


@dataclass
class Store(InputPartition):
    source: str
    base_url: str
    collection: str


class StoreFeed(DataSource):
    """Options: ``stores`` (JSON list of source, base_url and collection), ``runAt`` (ISO time, UTC if it names no
    zone), ``retries`` (default 2) and ``pause`` in seconds between pages (default 0.5).

    A subclass may fetch pages in another way.
    """

    @classmethod
    def name(cls) -> str:
        return "store_feed"

    def schema(self) -> StructType:
        return FEED_PAGES_SCHEMA

    def fetcher(self) -> Fetch:
        return http_fetch()

    def reader(self, schema: StructType) -> DataSourceReader:
        return StoreFeedReader(self.options, self.fetcher())


class StoreFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], fetch: Fetch) -> None:
        self.stores = [Store(**row) for row in json.loads(options["stores"])]
        run_at = dt.datetime.fromisoformat(options["runAt"])
        self.run_at = run_at if run_at.tzinfo else run_at.replace(tzinfo=dt.timezone.utc)
        self.retries, self.pause, self.fetch = int(options.get("retries", 2)), float(options.get("pause", 0.5)), fetch

    def partitions(self) -> list[Store]:
        return self.stores

    def read(self, store: Store) -> Iterator[tuple]:
        for source, run_at, page, status, fetched_at, body in crawl_store(
                store.source, store.base_url, store.collection, self.run_at, self.fetch, self.retries, self.pause, self.pause):
            yield source, run_at, page, status, fetched_at.replace(tzinfo=dt.timezone.utc), body
