"""Jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` — a folder holding ``stores``,
``feed_pages``, ``images``, ``products``, ``rates`` and ``taxonomy`` as
``{name}.parquet`` — and returns a DataFrame. Jobs that change the catalog
work on a copy of ``products`` written under the session's shared work
folder (``spark.checkpoint.dir``) and return that table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import batch as B
from ..operators import embed as E
from ..operators import history as H
from ..operators import products as P
from ..operators import reports as R
from ..operators import sync as S
from ..operators import towers as M
from ..sinks import catalog as C
from ..session import new_work_dir
from ..sources import feed
from ..sources.images import image_fetch as resolve_images
from ..tables import CATALOG_NAMES, FEED_PAGES_SCHEMA, read_table, table_path
from . import sync as Y
from . import upkeep

DEFAULT_LIMIT = 5


def inputs(spark: SparkSession, d: str, with_images: bool = True) -> Y.SyncInputs:
    return Y.SyncInputs(
        feed_pages=read_table(spark, d, "feed_pages"),
        stores=read_table(spark, d, "stores"),
        rates=read_table(spark, d, "rates"),
        taxonomy=read_table(spark, d, "taxonomy"),
        images=read_table(spark, d, "images") if with_images else None)


def products(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "products").select(*CATALOG_NAMES)


# ------------------------------------------------------------------ feed pages

def feed_dedupe_pages(spark: SparkSession, d: str) -> DataFrame:
    return feed.dedupe_pages(read_table(spark, d, "feed_pages")).drop("n_products")


def validate_feed_pages(spark: SparkSession, d: str) -> DataFrame:
    return feed.validate_feed_pages(read_table(spark, d, "feed_pages"))


def snapshot_completeness(spark: SparkSession, d: str) -> DataFrame:
    # The scan reads the chosen pages several times, but never their bodies.
    pages = feed.dedupe_pages(read_table(spark, d, "feed_pages")).drop("body")
    return feed.snapshot_completeness(feed.materialize(pages))


def _flat_all(spark: SparkSession, d: str) -> DataFrame:
    return feed.feed_flatten(read_table(spark, d, "feed_pages"), with_variant=True)


def feed_flatten(spark: SparkSession, d: str) -> DataFrame:
    return _flat_all(spark, d).drop("pv")


def feed_field_profile(spark: SparkSession, d: str) -> DataFrame:
    return R.feed_field_profile(_flat_all(spark, d))


def limit_products(spark: SparkSession, d: str, n: int = DEFAULT_LIMIT) -> DataFrame:
    return B.limit_products(_flat_all(spark, d), n).drop("pv")


def quarantine_bad_rows(spark: SparkSession, d: str) -> DataFrame:
    """Writes the rejects table to a fresh work folder and returns it."""
    path = f"{new_work_dir(spark, 'rejects')}/rejects"
    C.write_table(P.quarantine_bad_rows(_flat_all(spark, d)), path)
    return spark.read.parquet(path)


def _raw_all(spark: SparkSession, d: str) -> DataFrame:
    return P.parse_raw_products(_flat_all(spark, d))


def parse_raw_products(spark: SparkSession, d: str) -> DataFrame:
    return P.public_raw_products(_raw_all(spark, d))


def variant_rows(spark: SparkSession, d: str) -> DataFrame:
    return P.variant_rows(_raw_all(spark, d))


# ------------------------------------------------------------------ product columns

def _per_row(spark, d, name, column) -> DataFrame:
    return _raw_all(spark, d).select(*P.ROW_KEY, column.alias(name))


def html_to_text(spark: SparkSession, d: str) -> DataFrame:
    from ..functions.html import html_to_text as h
    return _per_row(spark, d, "description", h(F.col("body_html")))


def tag_categories(spark: SparkSession, d: str) -> DataFrame:
    from ..operators.dimensions import taxonomy_map
    tax = taxonomy_map(read_table(spark, d, "taxonomy"))
    return _per_row(spark, d, "categories", P.tag_categories(F.col("tags"), tax))


def categorize(spark: SparkSession, d: str) -> DataFrame:
    from ..operators.dimensions import taxonomy_map
    tax = taxonomy_map(read_table(spark, d, "taxonomy"))
    return _per_row(spark, d, "category", P.categorize(F.col("product_type"), F.col("tags"), tax))


def min_variant_price(spark: SparkSession, d: str) -> DataFrame:
    return _per_row(spark, d, "min_price", P.min_variant_price(F.col("variants")))


def multi_currency_price(spark: SparkSession, d: str) -> DataFrame:
    from ..operators.dimensions import rate_list
    rates = rate_list(read_table(spark, d, "rates"))
    return _per_row(spark, d, "price", P.multi_currency_price(F.col("variants"), rates))


def sale_detection(spark: SparkSession, d: str) -> DataFrame:
    return _per_row(spark, d, "sale", P.sale(F.col("variants")))


def variant_sizes(spark: SparkSession, d: str) -> DataFrame:
    return _per_row(spark, d, "size", P.variant_sizes(F.col("variants")))


def split_images(spark: SparkSession, d: str) -> DataFrame:
    return _raw_all(spark, d).select(*P.ROW_KEY, P.image_url(F.col("images")).alias("image_url"),
                                     P.additional_images(F.col("images")).alias("additional_images"))


def pack_metadata(spark: SparkSession, d: str) -> DataFrame:
    return _per_row(spark, d, "metadata", P.pack_metadata())


def product_keys(spark: SparkSession, d: str) -> DataFrame:
    return P.product_keys(_raw_all(spark, d), read_table(spark, d, "stores"))


def _normalized_all(spark: SparkSession, d: str) -> DataFrame:
    i = inputs(spark, d, with_images=False)
    return P.normalize_products(_raw_all(spark, d), i.stores, i.rates, i.taxonomy)


def normalize_products(spark: SparkSession, d: str) -> DataFrame:
    return _normalized_all(spark, d)


def info_text(spark: SparkSession, d: str) -> DataFrame:
    n = _normalized_all(spark, d)
    return n.select(*P.ROW_KEY, P.info_text_of(n).alias("info_text"))


# ------------------------------------------------------------------ today's batch

def _batch(spark: SparkSession, d: str, limit: int = 0) -> Y.Batch:
    return Y.build_batch(inputs(spark, d, with_images=False), None, limit)


def _changes(spark: SparkSession, d: str) -> tuple[Y.Batch, Y.Plan]:
    b = _batch(spark, d)
    return b, Y.plan_changes(b, products(spark, d), limited=False)


def _plan(spark: SparkSession, d: str) -> tuple[Y.Batch, Y.Plan]:
    """As ``_changes``, for jobs that read the new products more than once."""
    b, plan = _changes(spark, d)
    plan.new = Y.checkpointed("new", plan.new)
    return b, plan


DEDUPE_COLUMNS = ["source", "run_at", "page", "pos", "id", "product_url", "image_url", "title",
                  "price", "sale", "size", "category"]
NEW_COLUMNS = ["id", "source", "product_url", "image_url", "title", "price", "sale", "category",
               "size", "description", "metadata"]


def dedupe_first_wins(spark: SparkSession, d: str) -> DataFrame:
    return _batch(spark, d).batch.select(*DEDUPE_COLUMNS)


def target_id_scan(spark: SparkSession, d: str, sources: list[str] | None = None) -> DataFrame:
    catalog = products(spark, d)
    if sources is not None:
        return S.target_id_scan(catalog, sources)
    return S.target_id_scan(catalog, read_table(spark, d, "stores"))


def stale_products(spark: SparkSession, d: str) -> DataFrame:
    return _changes(spark, d)[1].stale


def empty_snapshot_guard(spark: SparkSession, d: str) -> DataFrame:
    _, plan = _changes(spark, d)
    return S.empty_snapshot_guard(products(spark, d), plan.keep, read_table(spark, d, "stores"))


def new_products(spark: SparkSession, d: str) -> DataFrame:
    return _changes(spark, d)[1].new.select(*NEW_COLUMNS)


def relisted_products(spark: SparkSession, d: str) -> DataFrame:
    b, plan = _changes(spark, d)
    return S.relisted_products(b.batch, products(spark, d), plan.stale)


def url_collisions(spark: SparkSession, d: str) -> DataFrame:
    return S.url_collisions(products(spark, d))


def _latest_read(spark: SparkSession, d: str) -> DataFrame:
    """Products read from each store's latest snapshot, with reject reasons."""
    return Y.read_snapshots(inputs(spark, d, with_images=False))[2]


def reject_reasons_report(spark: SparkSession, d: str) -> DataFrame:
    read = _latest_read(spark, d).where(F.col("reason").isNotNull())
    return R.reject_reasons_report(read.select("source", "reason", F.col("raw_id").alias("id")))


def sync_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Writes what today's sync sets aside to a fresh work folder and returns it."""
    b, plan = _plan(spark, d)
    path = f"{new_work_dir(spark, 'rejects')}/rejects"
    C.write_table(Y.sync_rejects(b, plan.surviving, plan.new).drop("raw"), path)
    return spark.read.parquet(path)


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    b, plan = _plan(spark, d)
    return Y.run_summary(b, plan, products(spark, d), read_table(spark, d, "stores"))


def distinct_products_approx(spark: SparkSession, d: str) -> DataFrame:
    read = _latest_read(spark, d).where(F.col("reason").isNull())
    return R.distinct_products_approx(read)


# ------------------------------------------------------------------ embedding

def _eligible(spark: SparkSession, d: str, embeddings_on: bool = True) -> DataFrame:
    return E.embedding_gate(_plan(spark, d)[1].new, embeddings_on)


def embedding_gate(spark: SparkSession, d: str, embeddings_on: bool = True) -> DataFrame:
    return _eligible(spark, d, embeddings_on).select("id", "eligible")


def image_host_load(spark: SparkSession, d: str) -> DataFrame:
    return R.image_host_load(_eligible(spark, d).where("eligible"))


def image_fetch(spark: SparkSession, d: str) -> DataFrame:
    return resolve_images(read_table(spark, d, "images"))


def embed_images(spark: SparkSession, d: str, dim: int = 768) -> DataFrame:
    eligible = _eligible(spark, d).where("eligible")
    return E.embed_images(eligible, read_table(spark, d, "images"), E.StandInEncoder(dim))


def embed_texts(spark: SparkSession, d: str, dim: int = 768) -> DataFrame:
    eligible = _eligible(spark, d).where("eligible")
    eligible = eligible.withColumn("info_text", P.info_text_of(eligible))
    return E.embed_texts(eligible, E.StandInEncoder(dim))


def finalize_records(spark: SparkSession, d: str, dim: int = 768,
                     run_ts=Y.DEFAULT_RUN_TS) -> DataFrame:
    new = _plan(spark, d)[1].new
    opts = Y.SyncOptions(run_ts=run_ts, dim=dim)
    return Y.new_records(new, read_table(spark, d, "images"), opts).select(
        "id", "created_at", "image_embedding", "info_embedding")


def embed_model_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Vectors of today's eligible new products from the image-text model in ``encoder``."""
    image_encoder, text_encoder = M.read_towers(read_table(spark, d, "encoder"))
    eligible = _eligible(spark, d).where("eligible")
    texts = E.embed_texts(eligible.withColumn("info_text", P.info_text_of(eligible)), text_encoder)
    urls = eligible.select(F.col("image_url").alias("url")).distinct()
    pictures = read_table(spark, d, "pictures").join(urls, "url", "left_semi")
    vectors = image_encoder.encode(pictures, "content", "image_embedding").select("url", "image_embedding")
    return (eligible.select("id", F.col("image_url").alias("url")).join(vectors, "url", "left")
            .join(texts, "id").select("id", "image_embedding", "info_embedding"))


def suggest_categories(spark: SparkSession, d: str) -> DataFrame:
    _, text_encoder = M.read_towers(read_table(spark, d, "encoder"))
    return M.suggest_categories(products(spark, d), read_table(spark, d, "taxonomy"), text_encoder)


def search_products(spark: SparkSession, d: str, searches: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The stored products whose pictures match each search text best (default: the tags of the taxonomy)."""
    if searches is None:
        searches = read_table(spark, d, "taxonomy").select(F.col("tag").alias("search"))
    _, text_encoder = M.read_towers(read_table(spark, d, "encoder"))
    return M.search_products(products(spark, d), searches, text_encoder, k)


# ------------------------------------------------------------------ catalog reports

def store_catalog_stats(spark: SparkSession, d: str) -> DataFrame:
    return R.store_catalog_stats(products(spark, d))


def category_counts(spark: SparkSession, d: str) -> DataFrame:
    return R.category_counts(products(spark, d))


def price_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    return R.price_quantiles_approx(products(spark, d))


def embedding_health(spark: SparkSession, d: str, dim: int = 768) -> DataFrame:
    return R.embedding_health(products(spark, d), dim)


# ------------------------------------------------------------------ two latest snapshots

def _two_latest(spark: SparkSession, d: str):
    fp = read_table(spark, d, "feed_pages")
    snaps = (fp.select("source", "run_at").distinct()
             .join(read_table(spark, d, "stores").select("source"), "source", "left_semi"))
    # One row per snapshot: a few rows per store, ranked per store.
    w = Window.partitionBy("source").orderBy(F.col("run_at").desc())
    ranked = snaps.withColumn("rank", F.row_number().over(w)).where("rank <= 2")
    both = ranked.join(ranked.where("rank = 2").select("source"), "source", "left_semi")
    _, completeness, read = Y.read_snapshots(inputs(spark, d, with_images=False),
                                             both.select("source", "run_at"))
    return both, completeness, read


def feed_product_churn(spark: SparkSession, d: str) -> DataFrame:
    both, completeness, read = _two_latest(spark, d)
    raw = read.where(F.col("reason").isNull()).select("source", "run_at", "id")
    tagged = raw.join(both, ["source", "run_at"]).select(
        "source", "id", (F.col("rank") == 2).alias("in_prev"), (F.col("rank") == 1).alias("in_last"))
    per_id = tagged.groupBy("source", "id").agg(F.max("in_prev").alias("p"), F.max("in_last").alias("l"))
    counts = per_id.groupBy("source").agg(
        F.count(F.when(F.col("l") & ~F.col("p"), 1)).alias("added"),
        F.count(F.when(F.col("p") & ~F.col("l"), 1)).alias("removed"),
        F.count(F.when(F.col("p") & F.col("l"), 1)).alias("kept"))
    comp = completeness.join(both, ["source", "run_at"])
    runs = comp.groupBy("source").agg(
        F.max(F.when(F.col("rank") == 2, F.col("run_at"))).alias("prev_run"),
        F.max(F.when(F.col("rank") == 1, F.col("run_at"))).alias("last_run"),
        F.max(F.when(F.col("rank") == 2, F.col("complete"))).alias("complete_prev"),
        F.max(F.when(F.col("rank") == 1, F.col("complete"))).alias("complete_last"))
    return (runs.join(counts, "source", "left")
            .select("source", "prev_run", "last_run",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ["added", "removed", "kept"]],
                    "complete_prev", "complete_last"))


def price_changes(spark: SparkSession, d: str) -> DataFrame:
    both, _, read = _two_latest(spark, d)
    raw = read.where(F.col("reason").isNull())
    priced = raw.select("source", "run_at", "id", "page", "pos",
                        P.min_variant_price(F.col("variants")).alias("min_price"))
    first = (priced.groupBy("source", "run_at", "id")
             .agg(F.min_by(F.col("min_price"), B.feed_order()).alias("min_price"),
                  F.min(B.feed_order()).alias("_o")))
    tagged = first.join(both, ["source", "run_at"])
    old = tagged.where("rank = 2").select("source", "id", F.col("min_price").alias("old_price"))
    new = tagged.where("rank = 1").select("source", "id", F.col("min_price").alias("new_price"))
    return (old.join(new, ["source", "id"])
            .where(~F.col("old_price").eqNullSafe(F.col("new_price"))))


def price_history(spark: SparkSession, d: str) -> DataFrame:
    """Every change of a product's lowest price between consecutive snapshots of its store.

    Each snapshot's price of an id is that of its first row in feed order (as
    in ``price_changes``); a row per (source, id, run_at) where the id was
    also in the store's previous snapshot and its lowest price differs from
    there, a null counting as a value. The window is per product id, so a
    group holds one row per run whatever the store's size.
    """
    fp = read_table(spark, d, "feed_pages")
    snaps = (fp.select("source", "run_at").distinct()
             .join(read_table(spark, d, "stores").select("source"), "source", "left_semi"))
    _, _, read = Y.read_snapshots(inputs(spark, d, with_images=False), snaps)
    priced = read.where(F.col("reason").isNull()).select(
        "source", "run_at", "id", "page", "pos",
        P.min_variant_price(F.col("variants")).alias("min_price"))
    first = (priced.groupBy("source", "run_at", "id")
             .agg(F.min_by(F.col("min_price"), B.feed_order()).alias("min_price")))
    # Rank the store's runs once (one row per snapshot) so "previous" means
    # the store's previous snapshot, not the product's previous appearance.
    order = Window.partitionBy("source").orderBy("run_at")
    ranked = snaps.withColumn("run_no", F.row_number().over(order))
    per_id = Window.partitionBy("source", "id").orderBy("run_no")
    with_prev = (first.join(ranked, ["source", "run_at"])
                 .withColumn("prev_no", F.lag("run_no").over(per_id))
                 .withColumn("old_price", F.lag("min_price").over(per_id)))
    return (with_prev.where((F.col("prev_no") == F.col("run_no") - 1) &
                            ~F.col("old_price").eqNullSafe(F.col("min_price")))
            .select("source", "id", "run_at", "old_price", F.col("min_price").alias("new_price")))


def product_versions(spark: SparkSession, d: str) -> DataFrame:
    i = inputs(spark, d, with_images=False)
    landed = (i.feed_pages.select("source", "run_at").distinct()
              .join(i.stores.select("source"), "source", "left_semi"))
    _, completeness, read = Y.read_snapshots(i, landed)
    good = read.where(F.col("reason").isNull()).drop("product", "reason", "raw_id")
    rejects = read.where(F.col("reason").isNotNull()).select("source", "run_at", F.col("raw_id").alias("id"))
    return H.product_versions(P.normalize_products(good, i.stores, i.rates, i.taxonomy), rejects, completeness)


def price_index(spark: SparkSession, d: str) -> DataFrame:
    """How prices move per category item and day, each product compared with itself only."""
    from ..operators.dimensions import taxonomy_map
    pages = read_table(spark, d, "feed_pages")
    pages = pages.join(H.last_runs_of_days(pages), feed.SNAPSHOT_KEY, "left_semi")
    raw = P.parse_raw_products(feed.feed_flatten(pages, with_variant=True))
    return H.price_index(raw, taxonomy_map(read_table(spark, d, "taxonomy")))


def product_identities(spark: SparkSession, d: str) -> DataFrame:
    """One lasting identity per product, also when its store relists it under new ids or URLs."""
    listed = product_keys(spark, d).select("source", "id", "product_url", F.col("run_at").alias("seen_at"))
    stored = products(spark, d).select("source", "id", "product_url", F.col("created_at").alias("seen_at"))
    return H.product_identities(Y.checkpointed("records", listed.unionByName(stored)))


def stock_changes(spark: SparkSession, d: str) -> DataFrame:
    """Each size of a product that sold out or came back, from the landed pages read as a stream."""
    from ..streaming.stock import watch_stock
    # A file stream takes a table that is a single file only by a pattern; this one matches just its name.
    return watch_stock(spark, table_path(d, "feed_page[s]"), new_work_dir(spark, "stock"))


# ------------------------------------------------------------------ catalog-changing jobs

def work_catalog(spark: SparkSession, d: str) -> str:
    """A fresh writable copy of the landed ``products`` table."""
    path = new_work_dir(spark, "catalog")
    C.create_catalog(products(spark, d), path)
    return path


def _sync_table(spark: SparkSession, d: str, **opts) -> DataFrame:
    path = work_catalog(spark, d)
    with_images = opts.get("embeddings_on", True)
    Y.catalog_sync(spark, inputs(spark, d, with_images), path, Y.SyncOptions(**opts))
    return C.read_catalog(spark, path)


def catalog_sync(spark: SparkSession, d: str) -> DataFrame:
    return _sync_table(spark, d)


def catalog_sync_no_embeddings(spark: SparkSession, d: str) -> DataFrame:
    return _sync_table(spark, d, embeddings_on=False)


def catalog_sync_limited(spark: SparkSession, d: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    return _sync_table(spark, d, limit=limit)


def catalog_sync_dry_run(spark: SparkSession, d: str) -> DataFrame:
    return Y.dry_run(inputs(spark, d, with_images=False), products(spark, d))


def catalog_sync_restart(spark: SparkSession, d: str) -> DataFrame:
    """A sync stopped after staging, then started again with the same run folder."""
    path = work_catalog(spark, d)
    run_dir = new_work_dir(spark, "sync")
    i = inputs(spark, d)
    Y.catalog_sync(spark, i, path, run_dir=run_dir, phase="stage")
    Y.catalog_sync(spark, i, path, run_dir=run_dir)
    return C.read_catalog(spark, path)


def snapshot_replay(spark: SparkSession, d: str) -> DataFrame:
    path = work_catalog(spark, d)
    Y.snapshot_replay(spark, inputs(spark, d), path)
    return C.read_catalog(spark, path)


def insert_new_only(spark: SparkSession, d: str) -> DataFrame:
    path = work_catalog(spark, d)
    new = _plan(spark, d)[1].new
    records = Y.new_records(new, read_table(spark, d, "images"), Y.SyncOptions())
    Y.insert_new_only(spark, path, records)
    return C.read_catalog(spark, path)


def delete_stale(spark: SparkSession, d: str) -> DataFrame:
    path = work_catalog(spark, d)
    Y.delete_stale(spark, path, _changes(spark, d)[1].stale)
    return C.read_catalog(spark, path)


def backfill_embeddings(spark: SparkSession, d: str) -> DataFrame:
    path = work_catalog(spark, d)
    upkeep.backfill_embeddings(spark, path, read_table(spark, d, "pictures"),
                               *M.read_towers(read_table(spark, d, "encoder")))
    return C.read_catalog(spark, path)


def refresh_stored_products(spark: SparkSession, d: str) -> DataFrame:
    path = work_catalog(spark, d)
    upkeep.refresh_stored_products(spark, path, _batch(spark, d).batch, read_table(spark, d, "images"),
                                   E.StandInEncoder())
    return C.read_catalog(spark, path)


def rederive_stored_products(spark: SparkSession, d: str) -> DataFrame:
    """The catalog after changed store settings, rates and taxonomy were applied to all of it."""
    path = work_catalog(spark, d)
    upkeep.rederive_stored_products(spark, path, *[read_table(spark, d, name) for name in ("stores", "rates", "taxonomy")],
                                    E.StandInEncoder())
    return C.read_catalog(spark, path)


# ------------------------------------------------------------------ vector similarity

def _vector_candidates(spark: SparkSession, d: str, column: str, dim: int) -> DataFrame:
    from ..operators import similarity as V
    return Y.checkpointed("candidates", V.candidates(products(spark, d), column, dim))


def similar_products_exact(spark: SparkSession, d: str, k: int = 10, dim: int = 768) -> DataFrame:
    from ..operators import similarity as V
    return V.similar_exact(_vector_candidates(spark, d, "info_embedding", dim), k)


def similar_products_approx(spark: SparkSession, d: str, k: int = 10, dim: int = 768) -> DataFrame:
    from ..operators import similarity as V
    return V.similar_approx(_vector_candidates(spark, d, "info_embedding", dim), k)


def near_duplicate_products(spark: SparkSession, d: str, threshold: float = 0.99,
                            dim: int = 768) -> DataFrame:
    from ..operators import similarity as V
    return V.near_duplicates(_vector_candidates(spark, d, "image_embedding", dim), threshold)


# ------------------------------------------------------------------ landing

def feed_landing(spark: SparkSession, d: str, run_at=Y.DEFAULT_RUN_TS) -> DataFrame:
    """Crawl every store of ``stores`` over HTTP and land every attempt."""
    from ..sources.landing import land_feeds
    out = new_work_dir(spark, "feed-landing")
    feed.land_pages(land_feeds(read_table(spark, d, "stores"), run_at, pause=0.5), out)
    return spark.read.schema(FEED_PAGES_SCHEMA).parquet(out).drop(feed.RUN_DAY)


def image_landing(spark: SparkSession, d: str) -> DataFrame:
    """Download the primary images of today's eligible new products."""
    from ..sources.landing import land_images
    eligible = _eligible(spark, d).where("eligible").select(F.col("image_url").alias("url"))
    out = new_work_dir(spark, "image-landing")
    C.write_table(land_images(eligible), out)
    return spark.read.parquet(out)


def align_schemas(spark: SparkSession, d: str) -> DataFrame:
    from ..operators.align import align_schemas as align
    return align(_flat_all(spark, d))
