"""Landing jobs with a fake fetcher (no network): paging, retries, attempts."""

import datetime as dt
import json
import re
import time

from pyspark.sql import functions as F

from catalogflow.operators.embed import StandInEncoder, embed_images
from catalogflow.sources import feed
from catalogflow.sources.feed_source import StoreFeed, feed_options
from catalogflow.sources.landing import land_feeds, land_images

RUN = dt.datetime(2026, 3, 2)
JPEG = bytes.fromhex("FFD8FFE0") + b"made-up image bytes for the test"


def page(n, start=0):
    # made-up products for the test
    return json.dumps({"products": [{"id": start + i, "title": f"p{start + i}"} for i in range(n)]}).encode()


def scripted(responses):
    calls = {}

    def fetch(url):
        i = calls.get(url, 0)
        calls[url] = i + 1
        seq = responses.get(url, [(404, None, "HTTP 404")])
        return seq[min(i, len(seq) - 1)]
    return fetch


def url(base, p):
    return f"{base}/collections/all/products.json?limit=250&page={p}"


def stores(spark, *names):
    return spark.createDataFrame([(n, f"https://{n}.example/", "all") for n in names],
                                 "source string, base_url string, collection string")


def test_feed_paging_and_retries(spark):
    a, b, c = "https://a.example", "https://b.example", "https://c.example"
    fetch = scripted({
        url(a, 1): [(200, page(250), None)], url(a, 2): [(200, page(250, 250), None)],
        url(a, 3): [(200, page(10, 500), None)],
        url(b, 1): [(503, b"<html>busy</html>", "HTTP 503"), (200, page(250), None)],
        url(b, 2): [(200, page(0), None)],
        url(c, 1): [(200, page(250), None)],
        url(c, 2): [(0, None, "timeout")],
    })
    landed = land_feeds(stores(spark, "a", "b", "c"), RUN, fetch=fetch, pause=0, backoff=0)
    pages = feed.dedupe_pages(landed)
    comp = {r.source: r for r in feed.snapshot_completeness(pages).collect()}
    assert (comp["a"].products, comp["a"].complete, comp["a"].stop_reason) == (510, True, "short")
    assert (comp["b"].products, comp["b"].complete, comp["b"].stop_reason) == (250, True, "empty")
    assert (comp["c"].products, comp["c"].complete, comp["c"].stop_reason) == (250, False, "failed")
    rows = landed.collect()
    assert sum(1 for r in rows if r.source == "b" and r.page == 1) == 2
    assert sum(1 for r in rows if r.source == "c" and r.page == 2) == 3


def test_failed_images_are_waited_for_together(spark):
    """40 images that never come: two waits of half a second for each, but not one after another."""
    urls = spark.createDataFrame([(f"u{k}",) for k in range(40)], "url string")
    begun = time.monotonic()
    rows = land_images(urls, fetch=scripted({}), backoff=0.5, parallelism=1).collect()
    assert time.monotonic() - begun < 20
    tried = {(r.url, r.attempt): r.fetched_at for r in rows}
    assert len(rows) == len(tried) == 120
    for k in range(40):
        first, second, third = (tried[f"u{k}", attempt] for attempt in (1, 2, 3))
        assert (second - first).total_seconds() > 0.45 and (third - second).total_seconds() > 0.45


def test_feeds_as_a_data_source(spark):
    a, b = "https://a.example", "https://b.example"
    responses = {url(a, 1): [(200, page(250), None)], url(a, 2): [(200, page(3), None)], url(b, 1): [(503, b"busy", None), (200, page(1), None)]}

    class ScriptedFeed(StoreFeed):
        def fetcher(self):
            return scripted(responses)

    spark.dataSource.register(ScriptedFeed)
    options = feed_options(stores(spark, "a", "b", "c"), RUN)
    pages = spark.read.format("store_feed").options(**options, pause=0).load()
    assert pages.rdd.getNumPartitions() == 3
    found = sorted((r.source, r.page, r.status, r.run_at) for r in pages.collect())
    assert found == [("a", 1, 200, RUN), ("a", 2, 200, RUN), ("b", 1, 200, RUN), ("b", 1, 503, RUN)] + [("c", 1, 404, RUN)] * 3


def test_downloads_follow_the_hosts(spark):
    urls = spark.createDataFrame([(f"https://{host}.example/{k}.jpg",) for host in "ab" for k in range(50)], "url string")
    landed = land_images(urls, fetch=scripted({}), attempts=1, per_host=1)
    assert landed.rdd.getNumPartitions() == min(2, spark.sparkContext.defaultParallelism)
    found = landed.select(F.substring("url", 9, 1), F.spark_partition_id()).collect()
    assert len(found) == 100 and len({tuple(r) for r in found}) == 2


def test_pictures_are_encoded_where_they_are_read(spark, tmp_path):
    rows = [(f"u{k}", attempt, RUN, 200, JPEG + bytes([k, attempt]) if attempt > k % 3 else b"<html>", None) for k in range(60) for attempt in (1, 2, 3, 3)]
    spark.createDataFrame(rows, "url string, attempt int, fetched_at timestamp, status int, content binary, error string").write.parquet(f"{tmp_path}/images")
    eligible = spark.createDataFrame([(str(k), f"u{k // 2}") for k in range(40)] + [("x", "never landed")], "id string, image_url string")
    encoder = StandInEncoder(16)
    vectors = embed_images(eligible, spark.read.parquet(f"{tmp_path}/images"), encoder)
    found = {r["id"]: r["image_embedding"] for r in vectors.collect()}
    chosen = [(str(k), JPEG + bytes([k // 2, k // 2 % 3 + 1])) for k in range(40)]
    wanted = encoder.encode(spark.createDataFrame(chosen, "id string, content binary"), "content", "v")
    assert found == {r["id"]: r["v"] for r in wanted.collect()} | {"x": None}
    plan = vectors._jdf.queryExecution().explainString(vectors._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any("content" in columns for columns in shuffled)
