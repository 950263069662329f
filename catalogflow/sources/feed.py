"""Landed feed pages: validation, one page per attempt group, snapshot scan, flattening.

A *snapshot* is one crawl of one store: the (source, run_at) pages of
``feed_pages``. Pages are read from page 1 upward, as the crawler would:
the scan stops at the first page that is missing or failed (the snapshot is
then incomplete), at an ok page with an empty product list (complete, not
included) or at a short page of fewer than 250 products (complete,
included).

Scale notes: landing attempts are grouped per page with an aggregate (a
map-side combine collapses repeated identical landings before the shuffle);
the scan works on page metadata only, finding gaps with an anti join on the
fine-grained page key instead of a per-snapshot window, so a store holding a
large share of all pages never lands in one task. Bodies are parsed in the
JVM; each page's product list is parsed once for texts and once for types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonvalue as jv

PAGE_SIZE = 250
SNAPSHOT_KEY = ["source", "run_at"]
PAGE_KEY = ["source", "run_at", "page"]
# The folder column of a landing table.
RUN_DAY = "run_day"


def _products_texts(body: Column) -> Column:
    return F.from_json(body, "products array<string>").getField("products")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_one_value(body: Column) -> Column:
    """Whether the whole body is one JSON value: as a list's only element, with nothing before or after it."""
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def classify_attempts(feed_pages: DataFrame) -> DataFrame:
    """Adds ``reason`` and ``n_products`` to every landed attempt.

    reason: "http_error" (status not 200), "no_body", "not_json" (not JSON or
    not an object), "no_products" (no "products" key or not an array), "ok".
    n_products is the array length when ok.
    """
    body = F.col("body")
    keys = F.json_object_keys(body)
    texts = _products_texts(body)
    has_products = F.coalesce(F.array_contains(keys, "products"), F.lit(False))
    reason = (F.when(F.col("status") != 200, "http_error")
              .when(body.isNull(), "no_body")
              .when(keys.isNull() | ~_is_one_value(body), "not_json")
              .when(~has_products | texts.isNull(), "no_products")
              .otherwise("ok"))
    return (feed_pages
            .withColumn("reason", reason)
            .withColumn("n_products", F.when(F.col("reason") == "ok", F.size(texts)).cast("int")))


def validate_feed_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per distinct landed attempt with its usability reason.

    Identical landings are collapsed on (key columns, body digest) so the
    shuffle carries 32-byte digests instead of page bodies.
    """
    classified = classify_attempts(feed_pages).withColumn(
        "_digest", F.when(F.col("body").isNotNull(), F.sha2(F.col("body"), 256)))
    cols = ["source", "run_at", "page", "status", "fetched_at", "reason", "n_products"]
    return (classified.select(*cols, "_digest")
            .dropDuplicates(["source", "run_at", "page", "status", "fetched_at", "_digest"])
            .select(*cols))


def dedupe_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per (source, run_at, page): the chosen landing attempt.

    ok is true when some attempt is usable; then status, fetched_at and body
    come from the usable attempt with the latest fetched_at (ties: greatest
    body). Otherwise body is null and status/fetched_at come from the latest
    attempt (ties: greatest status). Also returns ``n_products``.
    """
    # The page shuffle is also the fan-out of all product-level work (JSON,
    # HTML and price rules run per page downstream). A numbered repartition
    # on the page key serves the aggregate (no second exchange) and keeps
    # spark.sql.shuffle.partitions tasks even when the landed bytes are few
    # but the per-product work is heavy.
    n = int(feed_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c = classify_attempts(feed_pages.repartition(n, *PAGE_KEY))
    usable = F.col("reason") == "ok"
    best = F.max(F.struct(
        usable.alias("ok"),
        F.col("fetched_at").alias("fetched_at"),
        F.when(usable, F.col("body")).alias("body"),
        F.col("status").alias("status"),
        F.col("n_products").alias("n_products"),
    )).alias("best")
    return (c.groupBy(*PAGE_KEY).agg(best)
            .select(*PAGE_KEY, "best.ok", "best.status", "best.fetched_at", "best.body",
                    "best.n_products"))


def snapshot_completeness(pages: DataFrame) -> DataFrame:
    """Scan result per snapshot from deduplicated pages (see module doc).

    Columns: source, run_at, pages_read, products, stop_page, stop_reason, complete.
    """
    meta = pages.select(*PAGE_KEY, "ok", "n_products").where(F.col("page") >= 1)
    snapshots = pages.select(*SNAPSHOT_KEY).distinct()
    stops = meta.where(~F.col("ok") | (F.col("n_products") < PAGE_SIZE)).select(
        *SNAPSHOT_KEY, "page",
        F.when(~F.col("ok"), "failed").when(F.col("n_products") == 0, "empty")
        .otherwise("short").alias("reason"))
    candidates = (meta.select(*SNAPSHOT_KEY, (F.col("page") + 1).alias("page"))
                  .unionByName(snapshots.select(*SNAPSHOT_KEY, F.lit(1).alias("page"))))
    missing = (candidates.join(meta.select(*PAGE_KEY), PAGE_KEY, "left_anti")
               .select(*SNAPSHOT_KEY, "page", F.lit("missing").alias("reason")))
    stop = (stops.unionByName(missing)
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.min(F.struct("page", "reason")).alias("s"))
            .select(*SNAPSHOT_KEY, F.col("s.page").alias("stop_page"),
                    F.col("s.reason").alias("stop_reason")))
    included = _included(meta, stop)
    counts = included.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("pages_read"),
        F.sum("n_products").cast("long").alias("products"))
    return (stop.join(counts, SNAPSHOT_KEY, "left")
            .select(*SNAPSHOT_KEY,
                    F.coalesce("pages_read", F.lit(0)).alias("pages_read"),
                    F.coalesce("products", F.lit(0).cast("long")).alias("products"),
                    "stop_page", "stop_reason",
                    F.col("stop_reason").isin("empty", "short").alias("complete")))


def _included(pages: DataFrame, stop: DataFrame) -> DataFrame:
    joined = pages.join(stop, SNAPSHOT_KEY)
    keep = (F.col("page") >= 1) & ((F.col("page") < F.col("stop_page")) |
                                   ((F.col("page") == F.col("stop_page")) &
                                    (F.col("stop_reason") == "short")))
    return joined.where(keep).drop("stop_page", "stop_reason")


def included_pages(pages: DataFrame, completeness: DataFrame) -> DataFrame:
    """The deduplicated pages that form each snapshot's feed.

    Which pages these are is decided without their bodies. The pages are then
    picked by the page key, so a store with many pages is no hot key.
    """
    stop = completeness.select(*SNAPSHOT_KEY, "stop_page", "stop_reason")
    return pages.join(_included(pages.select(*PAGE_KEY), stop), PAGE_KEY, "left_semi")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's "products" array, in feed order.

    ``product`` is the element's JSON text (key order kept); ``pv`` is the
    element parsed as a VARIANT for field access downstream.
    """
    jv.keep_last_key(pages)
    texts = _products_texts(F.col("body"))
    values = F.from_json(F.col("body"), "products array<variant>").getField("products")
    zipped = F.arrays_zip(texts.alias("t"), values.alias("v"))
    exploded = pages.select(*PAGE_KEY, F.posexplode(zipped).alias("pos", "e"))
    v = F.col("e.v")
    product = (F.when(v.isNull() | jv.is_json_null(v), F.lit("null"))
               .when(jv.is_string(v), F.to_json(v))
               .otherwise(F.col("e.t")))
    return exploded.select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"),
                           product.alias("product"), v.alias("pv"))


def latest_runs(feed_pages: DataFrame, stores: DataFrame) -> DataFrame:
    """(source, run_at) of every stores source's most recent snapshot."""
    latest = feed_pages.groupBy("source").agg(F.max("run_at").alias("run_at"))
    return latest.join(stores.select("source"), "source", "left_semi")


def _any_of(conditions: list[Column]) -> Column:
    """The conditions joined by "or", halved again and again so that thousands of them make no deep tree."""
    if len(conditions) == 1:
        return conditions[0]
    half = len(conditions) // 2
    return _any_of(conditions[:half]) | _any_of(conditions[half:])


def select_snapshots(feed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed pages of the given (source, run_at) snapshots only.

    A filter for each day on which a wanted snapshot ran reaches the scan, with
    the first and last run time and store of that day. So a store that stopped
    landing long ago makes Spark read its own last pages, and not what others landed
    since. A landing table (see :func:`land_pages`) isn't even opened at other days.
    """
    day = F.to_date("run_at")
    # One row for each day on which some store ran last.
    days = runs.groupBy(day.alias("day")).agg(*[
        f(c).alias(f"{f.__name__}_{c}") for c in SNAPSHOT_KEY for f in (F.min, F.max)]).orderBy("day").collect()
    if not days:
        return feed_pages.limit(0)
    wanted = _any_of([F.col("run_at").between(F.lit(d["min_run_at"]), F.lit(d["max_run_at"]))
                      & F.col("source").between(d["min_source"], d["max_source"]) for d in days])
    if RUN_DAY in feed_pages.columns:
        wanted = F.col(RUN_DAY).isin([d["day"] for d in days]) & wanted
    return feed_pages.where(wanted).join(runs.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")


def land_pages(pages: DataFrame, path: str, mode: str = "append") -> None:
    """Add fetched pages to a landing table: one folder for each run day, stores in order within its files.

    Later reads open only the days they need, and skip the parts of a file that hold other stores.
    """
    (pages.withColumn(RUN_DAY, F.to_date("run_at")).hint("rebalance", RUN_DAY)
     .sortWithinPartitions(RUN_DAY, *PAGE_KEY).write.mode(mode).partitionBy(RUN_DAY).parquet(path))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the session's shared checkpoint folder so the
    branches that read it (the page scan and the flattening) parse every page
    body once, and a lost executor never re-reads the landing table."""
    from ..session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def feed_flatten(feed_pages: DataFrame, with_variant: bool = False) -> DataFrame:
    """Flattened products of the included pages of every snapshot."""
    pages = materialize(dedupe_pages(feed_pages))
    completeness = snapshot_completeness(pages)
    flat = flatten_pages(included_pages(pages, completeness))
    return flat if with_variant else flat.drop("pv")
