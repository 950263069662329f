"""Landing jobs: crawl store feeds and download images, one row per attempt.

Both run on executors through ``mapInPandas``: stores (or image URLs) are
spread over tasks, and every HTTP attempt becomes a landed row, so the rest
of the engine works from the landed copy and a rerun task only re-lands its
own rows. A store's feed is paginated and must be read page after page, so
one store is one sequential unit of work; many stores run in parallel.
The number of tasks caps the load placed on any host.

``fetch(url) -> (status, bytes | None, error | None)`` is injectable; the
default uses the standard library with a timeout. Status 0 means no
response.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.reports import url_host
from ..tables import FEED_PAGES_SCHEMA, IMAGES_SCHEMA
from .feed import PAGE_SIZE
from .images import JPEG_MAGIC_HEX, PNG_MAGIC_HEX

Fetch = Callable[[str], tuple]


def http_fetch(timeout: float = 30.0) -> Fetch:
    def fetch(url: str):
        request = urllib.request.Request(url, headers={"User-Agent": "catalogflow/1"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as r:
                return r.status, r.read(), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code}: {e.reason}"
        except Exception as e:
            return 0, None, f"{type(e).__name__}: {e}"
    return fetch


def feed_url(base_url: str, collection: str, page: int, page_size: int = PAGE_SIZE) -> str:
    return (f"{base_url.rstrip('/')}/collections/{collection}/products.json"
            f"?limit={page_size}&page={page}")


def _usable(status, body):
    if status != 200 or body is None:
        return False, None
    try:
        d = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(d, dict) or not isinstance(d.get("products"), list):
        return False, None
    return True, len(d["products"])


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Downloads are handed to Spark once they hold so many bytes.
PORTION_BYTES = 16 << 20


def _portions(rows, schema) -> Iterator[pd.DataFrame]:
    held, size, names = [], 0, [f.name for f in schema.fields]
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if size >= PORTION_BYTES:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def crawl_store(source, base_url, collection, run_at, fetch: Fetch, retries: int = 2,
                pause: float = 0.5, backoff: float = 1.0):
    """Every attempt of one store's crawl, from page 1 until the feed ends."""
    page = 1
    while True:
        ok, n = False, None
        for attempt in range(retries + 1):
            status, data, _ = fetch(feed_url(base_url, collection, page))
            body = data.decode("utf-8", errors="replace") if data is not None else None
            yield source, run_at, page, int(status), _now(), body
            ok, n = _usable(status, body)
            if ok:
                break
            if attempt < retries and backoff:
                time.sleep(backoff)
        if not ok or n == 0 or n < PAGE_SIZE:
            break
        page += 1
        if pause:
            time.sleep(pause)


def land_feeds(stores: DataFrame, run_at: dt.datetime, fetch: Fetch | None = None,
               retries: int = 2, pause: float = 0.5, backoff: float = 1.0,
               parallelism: int | None = None) -> DataFrame:
    """Crawl every store's feed; one row per page attempt (the feed_pages schema)."""
    fetch = fetch or http_fetch()
    run_at = run_at.astimezone(dt.timezone.utc).replace(tzinfo=None) if run_at.tzinfo else run_at
    n = parallelism or max(1, stores.sparkSession.sparkContext.defaultParallelism)
    spread = stores.select("source", "base_url", "collection").repartition(n, "source")

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            attempts = (row for s in batch.itertuples(index=False)
                        for row in crawl_store(s.source, s.base_url, s.collection, run_at, fetch,
                                               retries, pause, backoff))
            yield from _portions(attempts, FEED_PAGES_SCHEMA)

    return spread.mapInPandas(crawl, FEED_PAGES_SCHEMA)


def _is_image(data) -> bool:
    head = (data or b"")[:8].hex().upper()
    return head.startswith(JPEG_MAGIC_HEX) or head.startswith(PNG_MAGIC_HEX)


def download_images(urls: Iterable[str], fetch: Fetch, attempts: int = 3, backoff: float = 1.0) -> Iterator[tuple]:
    """Up to ``attempts`` downloads of each image, one at a time; stops at an image's first success.

    An image is tried again ``backoff`` seconds after it failed. The others go on
    in the meantime, so only the last ones are waited for.
    """
    failed: deque[tuple[float, str, int]] = deque()

    def attempt(url: str, number: int) -> tuple:
        status, data, error = fetch(url)
        ok = status == 200
        if not (ok and _is_image(data)) and number < attempts:
            failed.append((time.monotonic() + backoff, url, number + 1))
        return (url, number, _now(), int(status), data if ok else None, None if ok else (error or f"HTTP {status}"))

    for url in urls:
        yield attempt(url, 1)
        while failed and failed[0][0] <= time.monotonic():
            yield attempt(*failed.popleft()[1:])
    while failed:
        due, url, number = failed.popleft()
        time.sleep(max(0.0, due - time.monotonic()))
        yield attempt(url, number)


def land_images(urls: DataFrame, fetch: Fetch | None = None, attempts: int = 3,
                backoff: float = 1.0, parallelism: int | None = None, per_host: int = 8) -> DataFrame:
    """Download each distinct URL of the ``url`` column; one row per attempt.

    There are as many tasks as the cluster has cores, but no more than ``per_host``
    for each host, and a host's images are dealt to so many tasks at most.
    """
    fetch = fetch or http_fetch(20.0)
    host = F.coalesce(url_host(F.col("url")), F.lit(""))
    wanted = urls.select("url").where(F.col("url") != "").distinct().withColumn("host", host)
    if parallelism is None:
        hosts = wanted.agg(F.approx_count_distinct("host")).first()[0]
        parallelism = max(1, min(urls.sparkSession.sparkContext.defaultParallelism, hosts * per_host))
    # A numbered spread: AQE never merges it, so downloads stay parallel.
    spread = wanted.repartition(parallelism, "host", F.pmod(F.xxhash64("url"), F.lit(per_host))).select("url")

    def download(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        urls = (url for batch in batches for url in batch["url"])
        yield from _portions(download_images(urls, fetch, attempts, backoff), IMAGES_SCHEMA)

    return spread.mapInPandas(download, IMAGES_SCHEMA)
