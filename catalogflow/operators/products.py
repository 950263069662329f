"""Raw feed products: parsing, quarantine and the flat catalog columns.

Input rows are flattened feed elements (``source, run_at, page, pos,
product`` plus the parsed VARIANT ``pv`` when available). All rules are
narrow column expressions: no shuffle, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonvalue as jv
from ..functions.html import html_to_text
from ..functions.money import currency_label, parse_price, sale_label
from ..functions.text import nullif_empty, type_words
from .dimensions import rate_list, taxonomy_map

ROW_KEY = ["source", "run_at", "page", "pos"]


def empty_strings() -> Column:
    return F.array().cast("array<string>")


VARIANT_STRUCT = "array<struct<price:string,compare_at_price:string,option1:string,title:string>>"


def _with_variant(flat: DataFrame) -> DataFrame:
    if "pv" in flat.columns:
        return flat
    jv.keep_last_key(flat)
    return flat.withColumn("pv", F.try_parse_json("product"))


def _reject_reason(pv: Column) -> Column:
    def bad_list(key: str, element_ok) -> Column:
        f = jv.field(pv, key)
        arr = jv.as_array(f)
        wrong = arr.isNull() | F.exists(arr, lambda e: ~element_ok(e))
        return jv.present_not_null(pv, key) & F.coalesce(wrong, F.lit(True))

    id_text = jv.text_field(pv, "id")
    return (F.when(~jv.is_object(pv), "not_object")
            .when(id_text.isNull() | (id_text == ""), "no_id")
            .when(bad_list("tags", jv.is_string), "bad_tags")
            .when(jv.is_truthy_non_string(jv.field(pv, "product_type")), "bad_type")
            .when(bad_list("images", jv.is_object), "bad_images")
            .when(bad_list("variants", jv.is_object), "bad_variants"))


def classify_products(flat: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for a good product) and the readable ``raw_id``."""
    df = _with_variant(flat)
    pv = F.col("pv")
    return (df.withColumn("reason", _reject_reason(pv))
              .withColumn("raw_id", F.when(jv.is_object(pv),
                                           F.from_json("product", "id string")["id"])))


def quarantine_bad_rows(flat: DataFrame) -> DataFrame:
    """Products that cannot be transformed, with the first failing check.

    Columns: source, run_at, page, pos, id (readable id text or NULL), reason,
    raw (the element's JSON text).
    """
    c = classify_products(flat)
    return c.where(F.col("reason").isNotNull()).select(
        *ROW_KEY, F.col("raw_id").alias("id"), "reason", F.col("product").alias("raw"))


PRODUCT_TEXT_SCHEMA = (
    "id string, handle string, title string, body_html string, vendor string, "
    "product_type string, tags array<string>, published_at string, created_at string, "
    "updated_at string, images array<map<string,string>>, variants array<map<string,string>>")


def parsed_columns(product: Column) -> list[Column]:
    """Product fields from the element's JSON text.

    Strings are read as is and other scalars as their JSON text (so a price
    written 45.0 reads "45.0"); key presence comes from the object's keys,
    which tells a missing key from a JSON null.
    """
    p = F.from_json(product, PRODUCT_TEXT_SCHEMA)
    keys = F.coalesce(F.json_object_keys(product), empty_strings())

    def keep_empty(key):
        # a missing key gives "", a JSON null gives NULL
        return F.when(~F.array_contains(keys, key), F.lit("")).otherwise(p[key]).alias(key)

    def variant(m):
        return F.struct(
            F.try_element_at(m, F.lit("price")).alias("price"),
            F.try_element_at(m, F.lit("compare_at_price")).alias("compare_at_price"),
            F.try_element_at(m, F.lit("option1")).alias("option1"),
            F.try_element_at(m, F.lit("title")).alias("title"),
            F.map_contains_key(m, F.lit("price")).alias("has_price"))

    no_variants = F.array().cast(
        "array<struct<price:string,compare_at_price:string,option1:string,title:string,"
        "has_price:boolean>>")
    return [
        p["id"].alias("id"),
        keep_empty("handle"),
        keep_empty("title"),
        p["body_html"].alias("body_html"),
        p["vendor"].alias("vendor"),
        keep_empty("product_type"),
        F.coalesce(p["tags"], empty_strings()).alias("tags"),
        p["published_at"].alias("published_at"),
        p["created_at"].alias("created_at"),
        p["updated_at"].alias("updated_at"),
        F.coalesce(F.transform(p["images"], lambda m: F.try_element_at(m, F.lit("src"))),
                   empty_strings()).alias("images"),
        F.coalesce(F.transform(p["variants"], variant), no_variants).alias("variants"),
    ]


def parse_raw_products(flat: DataFrame) -> DataFrame:
    """Accepted products read with the feed's product schema.

    The internal ``variants`` elements carry ``has_price`` (the key was
    present), which the sale rule needs; :func:`public_raw_products` drops it.
    """
    c = classify_products(flat)
    return c.where(F.col("reason").isNull()).select(*ROW_KEY, *parsed_columns(F.col("product")))


def public_raw_products(raw: DataFrame) -> DataFrame:
    variants = F.transform("variants", lambda v: F.struct(
        v["price"].alias("price"), v["compare_at_price"].alias("compare_at_price"),
        v["option1"].alias("option1"), v["title"].alias("title")))
    return raw.withColumn("variants", variants)


# ---------------------------------------------------------------- variants

def size_label(v: Column) -> Column:
    return F.coalesce(nullif_empty(v["option1"]), nullif_empty(v["title"]))


def variant_rows(raw: DataFrame) -> DataFrame:
    """One row per variant: texts as read, parsed prices and the size label."""
    exploded = raw.select(*ROW_KEY, F.posexplode("variants").alias("vpos", "v"))
    v = F.col("v")
    return exploded.select(
        *ROW_KEY, F.col("vpos").cast("int").alias("vpos"),
        v["price"].alias("price_text"), v["compare_at_price"].alias("compare_text"),
        parse_price(v["price"]).alias("price"), parse_price(v["compare_at_price"]).alias("compare_at"),
        size_label(v).alias("size"))


def min_variant_price(variants: Column) -> Column:
    prices = F.transform(variants, lambda v: parse_price(v["price"]))
    return F.array_min(F.filter(prices, lambda p: p > 0))


def multi_currency_price(variants: Column, rates: list[tuple[str, float]]) -> Column:
    """Price label from the variants (for a column already holding the lowest
    price, use :func:`currency_label` on it directly)."""
    return currency_label(min_variant_price(variants), rates)


def sale(variants: Column) -> Column:
    """Label of the first variant whose compare-at price exceeds its price.

    A missing price counts as 0; a null or non-price price, or a missing,
    null or non-price compare-at price, skips the variant.
    """
    pairs = F.transform(variants, lambda v: F.struct(
        F.when(v["has_price"], parse_price(v["price"])).otherwise(F.lit(0.0)).alias("p"),
        parse_price(v["compare_at_price"]).alias("c")))
    hits = F.filter(pairs, lambda x: x["p"].isNotNull() & x["c"].isNotNull() & (x["c"] > x["p"]))
    first = F.get(hits, 0)
    return F.when(first.isNotNull(), sale_label(first["p"], first["c"]))


def variant_sizes(variants: Column) -> Column:
    labels = F.array_distinct(F.filter(F.transform(variants, size_label), lambda s: s.isNotNull()))
    return F.when(F.size(labels) > 0, F.array_join(labels, ", "))


# ---------------------------------------------------------------- images, tags, type

def image_url(images: Column) -> Column:
    srcs = F.filter(images, lambda s: s.isNotNull() & (s != ""))
    return F.coalesce(F.get(srcs, 0), F.lit(""))


def additional_images(images: Column) -> Column:
    srcs = F.filter(images, lambda s: s.isNotNull() & (s != ""))
    n = F.size(srcs)
    return F.when(n >= 2, F.array_join(F.slice(srcs, F.lit(2), n - 1), " , "))


def tag_categories(tags: Column, taxonomy: Column) -> Column:
    looked_up = F.transform(tags, lambda t: F.try_element_at(taxonomy, F.lower(t)))
    return F.array_sort(F.array_distinct(F.filter(looked_up, lambda c: c.isNotNull())))


def categorize(product_type: Column, tags: Column, taxonomy: Column) -> Column:
    words = F.coalesce(type_words(product_type), empty_strings())
    merged = F.array_sort(F.array_distinct(F.concat(words, tag_categories(tags, taxonomy))))
    fallback = F.when(product_type.isNotNull() & (product_type != ""), product_type)
    return F.when(F.size(merged) > 0, F.array_join(merged, ", ")).otherwise(fallback)


def pack_metadata(raw_cols: dict[str, Column] | None = None) -> Column:
    c = raw_cols or {}

    def get(k):
        return c.get(k, F.col(k))

    meta = F.struct(
        get("id").alias("product_id"), get("handle").alias("handle"),
        get("vendor").alias("vendor"), get("product_type").alias("product_type"),
        get("tags").alias("tags"), get("published_at").alias("published_at"),
        get("created_at").alias("created_at"), get("updated_at").alias("updated_at"),
        F.size(get("variants")).alias("variants_count"))
    return F.to_json(meta, {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- keys

def product_keys(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Namespaced id and product page URL; products of unknown sources drop out."""
    s = (stores.select("source", "base_url", "collection"))
    j = raw.join(s, "source")
    return j.select(*ROW_KEY, *_key_columns())


def _key_columns() -> list[Column]:
    handle = F.col("handle")
    base = F.regexp_replace("base_url", "/+$", "")
    url = F.when(handle.isNotNull() & (handle != ""),
                 F.concat(base, F.lit("/collections/"), F.col("collection"),
                          F.lit("/products/"), handle))
    return [F.concat(F.col("source"), F.lit("_"), F.col("id")).alias("id"),
            F.coalesce(url, F.lit("")).alias("product_url")]


# ---------------------------------------------------------------- normalisation

NORMALIZED_COLUMNS = ["source", "run_at", "page", "pos", "id", "product_url", "affiliate_url",
                      "image_url", "brand", "title", "description", "category", "gender",
                      "metadata", "size", "second_hand", "country", "tags", "price", "sale",
                      "additional_images", "other"]


def normalize_products(raw: DataFrame, stores: DataFrame, rates: DataFrame,
                       taxonomy: DataFrame) -> DataFrame:
    """The 19 catalog columns of every accepted product (plus its feed position).

    Store constants come from a join on ``source`` (broadcast within a row
    cap); products of sources absent from ``stores`` give no rows. Values
    used by several columns (lowest price, usable image sources, first sale
    hit) are computed once per row in a first projection.
    """
    rate_pairs = rate_list(rates)
    tax = taxonomy_map(taxonomy)
    s = (stores.select("source", "brand", "base_url", "collection", "gender",
                                  "country", "second_hand"))
    j = raw.join(s, "source")
    key_id, key_url = _key_columns()
    srcs = F.filter(F.col("images"), lambda x: x.isNotNull() & (x != ""))
    first = j.select(
        *ROW_KEY, key_id, key_url, "brand", "title", "gender", "second_hand", "country", "tags",
        html_to_text(F.col("body_html")).alias("description"),
        categorize(F.col("product_type"), F.col("tags"), tax).alias("category"),
        pack_metadata().alias("metadata"),
        variant_sizes(F.col("variants")).alias("size"),
        min_variant_price(F.col("variants")).alias("_min_price"),
        sale(F.col("variants")).alias("sale"),
        srcs.alias("_srcs"))
    n = F.size("_srcs")
    return first.select(
        *ROW_KEY, "id", "product_url",
        F.lit(None).cast("string").alias("affiliate_url"),
        F.coalesce(F.get(F.col("_srcs"), 0), F.lit("")).alias("image_url"),
        "brand", "title", "description", "category", "gender", "metadata", "size",
        "second_hand", "country",
        F.when(F.size("tags") > 0, F.col("tags")).alias("tags"),
        currency_label(F.col("_min_price"), rate_pairs).alias("price"),
        "sale",
        F.when(n >= 2, F.array_join(F.slice(F.col("_srcs"), F.lit(2), n - 1), " , "))
        .alias("additional_images"),
        F.lit(None).cast("string").alias("other"),
    )


def info_text(metadata: Column, parts: list[Column]) -> Column:
    """Text embedded for a product: the given parts, then the metadata
    product type (JSON null written "None") and its tags joined by one space.
    NULL and "" parts are dropped; the rest are joined by one space."""
    keys = F.json_object_keys(metadata)
    meta = F.from_json(metadata, "product_type string, tags array<string>")
    has_type = F.coalesce(F.array_contains(keys, "product_type"), F.lit(False))
    type_part = F.when(keys.isNotNull() & has_type, F.coalesce(meta["product_type"], F.lit("None")))
    tags_part = F.when(keys.isNotNull(), F.array_join(meta["tags"], " "))
    all_parts = [nullif_empty(p) for p in parts + [type_part, tags_part]]
    return F.concat_ws(" ", *all_parts)


def info_text_of(df: DataFrame) -> Column:
    return info_text(F.col("metadata"), [F.col(c) for c in
                                         ["title", "brand", "description", "category", "gender",
                                          "price", "size"]])
