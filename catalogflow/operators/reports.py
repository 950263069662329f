"""Reports over the catalog and the feed.

Every report is an aggregation with map-side partial aggregation (counts,
sums, min/max, sketches), so a store holding a large share of the rows adds
rows to scan but never one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonvalue as jv
from ..functions.text import WS


def store_catalog_stats(catalog: DataFrame) -> DataFrame:
    """Per-source profile of the stored catalog."""
    return catalog.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("image_url") != "", 1)).alias("with_image"),
        F.count("price").alias("with_price"),
        F.count("sale").alias("on_sale"),
        F.count("image_embedding").alias("with_image_vector"),
        F.count("info_embedding").alias("with_text_vector"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"))


def category_counts(catalog: DataFrame) -> DataFrame:
    """Products and sale share per (source, category item); a row counts once per item."""
    items = catalog.select(
        "source", F.explode(F.array_distinct(F.split(F.col("category"), ", "))).alias("item"),
        F.col("sale").isNotNull().alias("on_sale"))
    return (items.groupBy("source", "item")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count(F.when(F.col("on_sale"), 1)).alias("on_sale"))
            .withColumn("sale_share", F.col("on_sale") / F.col("products")))


BASE_PRICE_PATTERN = rf"(?U)^{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*CAD"


def base_price(price):
    first = F.split(price, ",").getItem(0)
    number = F.regexp_extract(first, BASE_PRICE_PATTERN, 1)
    return F.when(first.rlike(BASE_PRICE_PATTERN), number.try_cast("double"))


def price_quantiles_approx(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the CAD price per source.

    A Greenwald-Khanna sketch per source (rank error at most n/accuracy),
    merged across partitions; returned values are observed prices.
    """
    prices = catalog.select("source", base_price(F.col("price")).alias("p")).where(
        F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.5, 0.9], accuracy)
    return (prices.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


EXACT_BELOW = 1_000


def distinct_products_approx(raw: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Estimated distinct ids per source (HyperLogLog++, 0.8% standard error,
    so about 99% of sources land within 2% of the exact count).

    The sketch is 2^15 registers per source and partition; a tighter error
    doubles that buffer (and the partial-aggregate shuffle) per halving.

    Sources whose estimate is small are recounted exactly, so counts below
    1,000 are exact; only those sources' ids take part in the exact pass.
    """
    est = raw.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                    F.approx_count_distinct("id", rsd).alias("hll"))
    small = est.where(F.col("hll") < 2 * EXACT_BELOW).select("source")
    exact = (raw.join(small, "source", "left_semi").select("source", "id").distinct()
             .groupBy("source").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "source", "left")
            .select("source", "rows", F.coalesce(F.col("exact"), F.col("hll")).cast("double")
                    .alias("estimate")))


def embedding_health(catalog: DataFrame, dim: int = 768) -> DataFrame:
    """Per source: null vectors, vectors of the wrong length, non-finite vectors."""
    def parts(c: str, suffix: str):
        v = F.col(c)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) &
                          (F.abs(x) != F.lit(float("inf"))))
        return [F.count(F.when(v.isNull(), 1)).alias(f"null_{suffix}"),
                F.count(F.when(v.isNotNull() & (F.size(v) != dim), 1)).alias(f"bad_len_{suffix}"),
                F.count(F.when((F.size(v) == dim) & ~finite, 1)).alias(f"non_finite_{suffix}")]
    return catalog.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), *parts("image_embedding", "image"),
        *parts("info_embedding", "text"))


def reject_reasons_report(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count("id").alias("with_id"))


# Authority of a URL (scheme optional, as in "//cdn.example/a.jpg"): user
# info is skipped; group 1 is a bracketed IPv6 host, group 2 any other host.
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^@/?#]*@)?(?:\[([^\]]*)\]|([^:/?#]*))"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without port or user info; NULL when it has none."""
    ipv6 = F.regexp_extract(url, AUTHORITY_PATTERN, 1)
    name = F.regexp_extract(url, AUTHORITY_PATTERN, 2)
    host = F.when(ipv6 != "", ipv6).otherwise(name)
    return F.lower(F.when(host != "", host))


def image_host_load(eligible: DataFrame) -> DataFrame:
    """Distinct image URLs and products per lower-case host."""
    host = url_host(F.col("image_url"))
    return (eligible.select(host.alias("host"), "image_url")
            .groupBy("host").agg(F.count_distinct("image_url").alias("urls"),
                                 F.count(F.lit(1)).alias("products")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each catalog report returns; tests compare the Spark reports with it.

STORE_CATALOG_STATS_SQL = """
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE image_url <> '') AS with_image,
       count(price) AS with_price, count(sale) AS on_sale,
       count(image_embedding) AS with_image_vector, count(info_embedding) AS with_text_vector,
       min(created_at) AS oldest, max(created_at) AS newest
FROM products GROUP BY source
"""

CATEGORY_COUNTS_SQL = """
WITH items AS (
  SELECT DISTINCT id, source, unnest(string_split(category, ', ')) AS item,
         sale IS NOT NULL AS on_sale
  FROM products WHERE category IS NOT NULL)
SELECT source, item, count(*) AS products, count(*) FILTER (WHERE on_sale) AS on_sale,
       (count(*) FILTER (WHERE on_sale))::DOUBLE / count(*) AS sale_share
FROM items GROUP BY source, item
"""

EMBEDDING_HEALTH_SQL = """
SELECT source, count(*) AS rows,
  count(*) FILTER (WHERE image_embedding IS NULL) AS null_image,
  count(*) FILTER (WHERE image_embedding IS NOT NULL AND len(image_embedding) <> 768) AS bad_len_image,
  count(*) FILTER (WHERE len(image_embedding) = 768 AND NOT list_bool_and(
      list_transform(image_embedding, lambda x: x IS NOT NULL AND isfinite(x)))) AS non_finite_image,
  count(*) FILTER (WHERE info_embedding IS NULL) AS null_text,
  count(*) FILTER (WHERE info_embedding IS NOT NULL AND len(info_embedding) <> 768) AS bad_len_text,
  count(*) FILTER (WHERE len(info_embedding) = 768 AND NOT list_bool_and(
      list_transform(info_embedding, lambda x: x IS NOT NULL AND isfinite(x)))) AS non_finite_text
FROM products GROUP BY source
"""


def feed_field_profile(flat: DataFrame) -> DataFrame:
    """How often each top-level field of feed products has which JSON type, per run.

    Takes flattened products with their variant ``pv``; those that are no
    objects don't count. A product without a field that others of its run have
    counts as "missing" there, so the counts of a field add up to all products.
    """
    objects = flat.where(jv.is_object(F.col("pv"))).select("run_at", "source", jv.as_object(F.col("pv")).alias("fields"))
    total = objects.groupBy("run_at", "source").agg(F.count("*").alias("total"))
    kind = F.schema_of_variant("value")
    json_type = (F.when(F.col("value").isNull() | (kind == "VOID"), "null").when(kind == "BOOLEAN", "boolean")
                 .when(kind == "STRING", "string").when(kind.startswith("ARRAY"), "array")
                 .when(kind.startswith("OBJECT"), "object").otherwise("number"))
    seen = (objects.select("run_at", "source", F.explode("fields").alias("field", "value"))
            .groupBy("run_at", "source", "field", json_type.alias("json_type")).agg(F.count("*").alias("products")))
    having = seen.groupBy("run_at", "source", "field").agg(F.sum("products").alias("having"))
    # A row for each store and field of a run: as many as stores, times a few dozen.
    missing = (total.join(seen.select("run_at", "field").distinct(), "run_at").join(having, ["run_at", "source", "field"], "left")
               .select("run_at", "source", "field", F.lit("missing").alias("json_type"),
                       (F.col("total") - F.coalesce("having", F.lit(0))).alias("products")).where("products > 0"))
    return seen.unionByName(missing).groupBy("run_at", "field", "json_type").agg(
        F.sum("products").alias("products"), F.count("*").alias("sources"))
