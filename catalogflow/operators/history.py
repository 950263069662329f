"""What all landed snapshots tell over time: each product's values and identity, and how prices move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batch import feed_order
from .components import connected_components
from .products import categorize, min_variant_price
from .sync import namespaced

VERSION_VALUES = ["title", "description", "category", "size", "price", "sale", "product_url", "image_url"]


def closing_snapshots(completeness: DataFrame, rejects: DataFrame) -> DataFrame:
    """(source, run_at, next_close): when a product seen in the snapshot, but in none after it, counts as gone.

    Only a complete snapshot that has products, and no reject without an id,
    shows that a product is gone. One row per snapshot.
    """
    unnamed = rejects.where(F.col("id").isNull()).select("source", "run_at").distinct().withColumn("unnamed", F.lit(True))
    telling = F.col("complete") & (F.col("products") > 0) & F.col("unnamed").isNull()
    later = Window.partitionBy("source").orderBy("run_at").rowsBetween(1, Window.unboundedFollowing)
    return (completeness.join(unnamed, ["source", "run_at"], "left")
            .select("source", "run_at", F.min(F.when(telling, F.col("run_at"))).over(later).alias("next_close")))


def product_versions(normalized: DataFrame, rejects: DataFrame, completeness: DataFrame) -> DataFrame:
    """One row per product and period in which its catalog values stayed the same.

    ``valid_to`` is null while the version is open. A snapshot that rejects a
    product neither changes nor closes its version. Windows are per product,
    so they hold one row per snapshot however large a store is.
    """
    listed = (normalized.groupBy("source", "id", "run_at")
              .agg(F.min_by(F.struct(*VERSION_VALUES), feed_order()).alias("listed")))
    rejected = (rejects.where(F.col("id").isNotNull())
                .select("source", namespaced().alias("id"), "run_at").distinct()
                .join(listed, ["source", "id", "run_at"], "left_anti"))
    seen = (listed.unionByName(rejected, allowMissingColumns=True)
            .join(closing_snapshots(completeness, rejects), ["source", "run_at"]))

    product = Window.partitionBy("source", "id").orderBy("run_at")
    next_seen = F.lead("run_at").over(product)
    gone = F.when(next_seen.isNull() | (F.col("next_close") < next_seen), F.col("next_close"))
    seen = seen.withColumn("gone_at", gone)
    seen = seen.withColumn("gone_before", F.lag("gone_at").over(product))
    # A stay lasts until the product is gone; a product that comes back begins another.
    seen = seen.withColumn("stay", F.count("gone_before").over(product))
    stay = Window.partitionBy("source", "id", "stay")
    seen = seen.withColumn("stay_end", F.max("gone_at").over(stay)).where(F.col("listed").isNotNull())
    in_stay = stay.orderBy("run_at")
    opened = seen.withColumn("before", F.lag("listed").over(in_stay)).where(~F.col("listed").eqNullSafe(F.col("before")))
    return opened.select(
        "source", "id", F.col("run_at").alias("valid_from"),
        F.coalesce(F.lead("run_at").over(in_stay), F.col("stay_end")).alias("valid_to"), "listed.*")


def utc_day(time: Column) -> Column:
    """The UTC date of a time, whatever the session's time zone is."""
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def last_runs_of_days(feed_pages: DataFrame) -> DataFrame:
    """(source, run_at) of every store's latest snapshot of each UTC day."""
    return (feed_pages.groupBy("source", utc_day(F.col("run_at")).alias("day")).agg(F.max("run_at").alias("run_at"))
            .select("source", "run_at"))


def price_index(raw: DataFrame, taxonomy: Column) -> DataFrame:
    """(day, item, products, change, level): how prices move in each category item, over all stores.

    ``raw`` holds the products of one snapshot for each store and day. A price
    is compared with the latest earlier one of the same product only, so stores
    and products that come and go don't move the index. ``change`` is the
    geometric mean of these ratios and ``level`` their running product, from
    100. Windows hold one row for each day, of one product or one item.
    """
    listed = F.struct(min_variant_price(F.col("variants")).alias("price"),
                      categorize(F.col("product_type"), F.col("tags"), taxonomy).alias("category"))
    first = (raw.select("source", "id", utc_day(F.col("run_at")).alias("day"), feed_order().alias("place"), listed.alias("listed"))
             .groupBy("source", "id", "day").agg(F.min_by("listed", "place").alias("listed"))
             .select("source", "id", "day", "listed.*").where(F.col("price").isNotNull()))
    product = Window.partitionBy("source", "id").orderBy("day")
    moved = first.withColumn("moved", F.log("price") - F.log(F.lag("price").over(product))).where(F.col("moved").isNotNull())
    daily = (moved.select("day", "moved", F.explode(F.array_distinct(F.split("category", ", "))).alias("item"))
             .groupBy("day", "item").agg(F.count("*").alias("products"), F.avg("moved").alias("moved")))
    so_far = F.sum("moved").over(Window.partitionBy("item").orderBy("day"))
    return daily.select("day", "item", "products", F.exp("moved").alias("change"), (100 * F.exp(so_far)).alias("level"))


def product_identities(records: DataFrame) -> DataFrame:
    """(source, id, first_seen, identity): one lasting identity for a product that its store lists under several ids.

    ``records`` has source, id, product_url and seen_at. Records of a source
    that share an id or a URL are one product, also through other records. Its
    identity is the id seen first; an id without any time comes last. Only ids
    that share a URL with another take part in the search for chains.
    """
    seen = records.groupBy("source", "id").agg(F.min("seen_at").alias("first_seen"))
    pages = records.where(F.col("product_url") != "").select("source", "product_url", "id").distinct()
    shared = (pages.groupBy("source", "product_url").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low <> high").drop("high"))
    links = pages.join(shared, ["source", "product_url"]).select(
        F.struct("source", "id").alias("a"), F.struct("source", F.col("low").alias("id")).alias("b"))
    linked = connected_components(links).select("node.*", "root")
    earliest = F.struct(F.col("first_seen").isNull(), "first_seen", "id")
    named = seen.join(linked, ["source", "id"]).groupBy("root").agg(F.min_by("id", earliest).alias("identity"))
    return (seen.join(linked.join(named, "root").drop("root"), ["source", "id"], "left")
            .select("source", "id", "first_seen", F.coalesce("identity", "id").alias("identity")))
