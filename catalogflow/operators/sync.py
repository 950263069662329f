"""Set logic of a catalog sync: what to keep, delete and insert.

All joins are on fine-grained keys (``id`` or ``(source, product_url)``) or
on ``source`` against a per-source table of at most one row per store, which
AQE broadcasts once its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def namespaced(source_col="source", id_col="id"):
    return F.concat(F.col(source_col), F.lit("_"), F.col(id_col))


def keep_set(batch: DataFrame, rejects: DataFrame) -> DataFrame:
    """(source, id) that the latest snapshots still list: batch ids plus the
    ids of rejected products that have a readable id (namespaced like
    catalog ids), so a product that fails to transform is never deleted."""
    from_batch = batch.select("source", "id")
    from_rejects = (rejects.where(F.col("id").isNotNull())
                    .select("source", namespaced().alias("id")))
    return from_batch.unionByName(from_rejects).distinct()


def delete_permits(runs: DataFrame, completeness: DataFrame, keep: DataFrame,
                   rejects: DataFrame, limited: bool) -> DataFrame:
    """One row per synced source with ``may_delete``.

    A source may delete when its snapshot is complete, the run has no limit,
    its keep set is not empty and no reject of the snapshot lacks an id.
    """
    keep_sources = keep.groupBy("source").agg(F.count(F.lit(1)).alias("n_keep"))
    null_ids = (rejects.where(F.col("id").isNull()).groupBy("source")
                .agg(F.count(F.lit(1)).alias("n_null_id")))
    j = (runs.join(completeness.select("source", "run_at", "complete"), ["source", "run_at"], "left")
         .join(keep_sources, "source", "left")
         .join(null_ids, "source", "left"))
    may = (F.coalesce(F.col("complete"), F.lit(False)) & F.lit(not limited)
           & (F.coalesce(F.col("n_keep"), F.lit(0)) > 0)
           & (F.coalesce(F.col("n_null_id"), F.lit(0)) == 0))
    return j.select("source", "run_at", F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
                    F.coalesce(F.col("n_keep"), F.lit(0)).alias("n_keep"),
                    F.coalesce(F.col("n_null_id"), F.lit(0)).alias("n_null_id"),
                    may.alias("may_delete"))


def empty_snapshot_guard(catalog: DataFrame, keep: DataFrame, stores: DataFrame) -> DataFrame:
    """Stored rows of sources in ``stores`` whose keep set is not empty."""
    sources = (keep.select("source").distinct()
               .join(stores.select("source"), "source", "left_semi"))
    return catalog.join(sources, "source", "left_semi").select("source", "id")


def stale_products(catalog: DataFrame, keep: DataFrame, permits: DataFrame) -> DataFrame:
    """Stored rows of sources that may delete whose id is not in the keep set."""
    deleting = permits.where("may_delete").select("source")
    scoped = catalog.select("source", "id").join(deleting, "source", "left_semi")
    return scoped.join(keep, ["source", "id"], "left_anti")


def survivors(catalog: DataFrame, stale: DataFrame) -> DataFrame:
    return catalog.join(stale.select("id"), "id", "left_anti")


def new_products(batch: DataFrame, surviving: DataFrame) -> DataFrame:
    """Batch rows whose id is not stored, and whose non-empty URL is not the
    URL of a stored row of the same source (both against the survivors)."""
    by_id = batch.join(surviving.select("id"), "id", "left_anti")
    urls = (surviving.where(F.col("product_url") != "")
            .select("source", "product_url").distinct())
    with_url = by_id.where(F.col("product_url") != "").join(urls, ["source", "product_url"],
                                                            "left_anti")
    return with_url.unionByName(by_id.where(F.col("product_url") == ""))


def first_source_per_id(new: DataFrame) -> DataFrame:
    """New rows with ids that are unique across sources: of rows sharing an id, that of the first source.

    Source "a" with product "b_1" and source "a_b" with product "1" both give "a_b_1".
    """
    first = new.groupBy("id").agg(F.min("source").alias("source"))
    return new.join(first, ["id", "source"], "left_semi")


def taken_ids(batch: DataFrame, surviving: DataFrame, new: DataFrame) -> DataFrame:
    """Batch rows that can't enter because another source's product holds their id.

    The holder is a stored row that survives, or a new row of an earlier
    source. ``id`` is the product's own id, without the source.
    """
    columns = ["source", "run_at", "page", "pos", F.expr("substring(id, length(source) + 2)").alias("id"),
               F.lit("id_taken").alias("reason")]
    stored = surviving.select(F.col("id").alias("held_id"), F.col("source").alias("holder"))
    by_stored = batch.join(stored, (F.col("id") == F.col("held_id")) & (F.col("source") != F.col("holder")), "left_semi")
    first = new.groupBy("id").agg(F.min("source").alias("holder"))
    by_new = new.join(first, "id").where(F.col("source") > F.col("holder"))
    return by_stored.select(*columns).unionByName(by_new.select(*columns))


def relisted_products(batch: DataFrame, catalog: DataFrame, stale: DataFrame) -> DataFrame:
    """Batch rows whose URL is held by a stored row of the same source with another id."""
    b = (batch.where(F.col("product_url") != "")
         .select("source", "product_url", F.col("id").alias("new_id")))
    c = catalog.where(F.col("product_url") != "").select(
        "source", "product_url", F.col("id").alias("old_id"))
    pairs = b.join(c, ["source", "product_url"]).where(F.col("new_id") != F.col("old_id"))
    flagged = stale.select(F.col("id").alias("old_id"), F.lit(True).alias("old_stale"))
    return (pairs.join(flagged, "old_id", "left")
            .select("source", "product_url", "new_id", "old_id",
                    F.coalesce("old_stale", F.lit(False)).alias("old_stale")))


def target_id_scan(catalog: DataFrame, sources: DataFrame | list[str]) -> DataFrame:
    """(source, id) of stored rows of the given sources (exact match).

    With a partitioned catalog a list of names becomes a partition filter.
    """
    if isinstance(sources, list):
        return catalog.where(F.col("source").isin(sources)).select("source", "id")
    return catalog.join(sources.select("source").distinct(), "source", "left_semi").select(
        "source", "id")


def url_collisions(catalog: DataFrame) -> DataFrame:
    """(source, product_url) groups held by two or more stored rows.

    Groups are counted first, so ids are gathered only for URLs that are shared.
    """
    shared = (catalog.groupBy(F.col("source").alias("_source"), F.col("product_url").alias("_url"))
              .count().where("count >= 2"))
    rows = catalog.join(shared, F.col("source").eqNullSafe(F.col("_source"))
                        & F.col("product_url").eqNullSafe(F.col("_url")), "left_semi")
    return (rows.groupBy("source", "product_url")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids")))


# Reference SQL (DuckDB dialect, tables as views under their names).

URL_COLLISIONS_SQL = """
SELECT source, product_url, count(*) AS n_ids, list_sort(list(id)) AS ids
FROM products GROUP BY source, product_url HAVING count(*) >= 2
"""

TARGET_ID_SCAN_SQL = """
SELECT source, id FROM products WHERE source IN (SELECT source FROM stores)
"""
