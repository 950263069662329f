"""Jobs that change stored catalog rows, which the daily sync never does.

They stage the rows they touch under a run folder, and then rewrite only the
parts of the catalog in which a row differs. A second run finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonvalue as jv
from ..functions.money import currency_label, parse_price
from ..operators import embed as E
from ..operators import products as P
from ..operators.dimensions import rate_list, taxonomy_map
from ..session import new_work_dir
from ..sinks import catalog as C
from ..tables import CATALOG_NAMES, PRODUCT_NAMES


def _staged(df: DataFrame, path: str) -> DataFrame:
    C.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _with_image_vectors(rows: DataFrame, contents: DataFrame, encoder) -> DataFrame:
    """Image vectors for the rows with ``wants_image``; each URL in ``contents(url, content)`` is encoded once."""
    wanting = rows.where("wants_image").drop("image_embedding")
    urls = wanting.select(F.col("image_url").alias("url")).distinct()
    vectors = encoder.encode(contents.join(urls, "url", "left_semi"), "content", "image_embedding").select(
        F.col("url").alias("image_url"), "image_embedding")
    return rows.where("not wants_image").unionByName(wanting.join(vectors, "image_url", "left"))


def _write_back(spark: SparkSession, catalog_path: str, run_dir: str, touched: DataFrame, rest: DataFrame) -> None:
    """Rewrite the parts of the catalog with a touched row that ``differs``: their touched rows and the rest."""
    touched = _staged(C.placed(touched, catalog_path), f"{run_dir}/touched")
    parts = touched.where("differs").select(*C.PART_KEY).distinct()
    rows = (touched.select(*CATALOG_NAMES, "part").unionByName(C.placed(rest.select(*CATALOG_NAMES), catalog_path))
            .join(parts, C.PART_KEY, "left_semi").select(*CATALOG_NAMES))
    C.replace_parts(_staged(rows, f"{run_dir}/rewrite"), parts, catalog_path)


def _usable(vector: str, dim: int) -> Column:
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(v) == dim) & ~odd, F.lit(False))


def backfill_embeddings(spark: SparkSession, catalog_path: str, pictures: DataFrame, image_encoder, text_encoder,
                        dim: int = 768, run_dir: str | None = None) -> None:
    """Compute the vectors that stored products lack.

    A vector is missing when it is null, has the wrong length or holds a value
    that isn't finite. It ends null if it can't be computed, or if the product
    has no image URL. Other vectors stay, and only missing ones reach a model.
    """
    run_dir = run_dir or new_work_dir(spark, "backfill")
    catalog = C.read_catalog(spark, catalog_path)
    has_image, has_text = _usable("image_embedding", dim), _usable("info_embedding", dim)
    lacking = catalog.where(~has_image | ~has_text)
    pictured = F.coalesce(F.col("image_url") != "", F.lit(False))
    rows = lacking.select(
        "*", F.struct("image_embedding", "info_embedding").alias("old"), (pictured & ~has_image).alias("wants_image"),
        F.when(pictured & ~has_text, E.text_input(P.info_text_of(lacking))).alias("text"))
    rows = (text_encoder.encode(rows, "text", "new_text_vector")
            .withColumn("info_embedding", F.when(has_text, F.col("info_embedding")).otherwise(F.col("new_text_vector")))
            .withColumn("image_embedding", F.when(has_image, F.col("image_embedding"))).drop("text", "new_text_vector"))
    rows = _with_image_vectors(_staged(rows, f"{run_dir}/texts"), pictures, image_encoder)
    differs = ~F.struct("image_embedding", "info_embedding").eqNullSafe(F.col("old"))
    _write_back(spark, catalog_path, run_dir, rows.withColumn("differs", differs), catalog.where(has_image & has_text))


def refresh_stored_products(spark: SparkSession, catalog_path: str, batch: DataFrame, images: DataFrame, encoder,
                            dim: int = 768, run_dir: str | None = None) -> None:
    """Give stored products that today's ``batch`` lists their values of today.

    A vector is computed again only if it is null or its input has changed;
    both are null for a product that has no image URL any more. Products that
    aren't listed today keep all their values, and none is added or removed.
    """
    run_dir = run_dir or new_work_dir(spark, "refresh")
    catalog = C.read_catalog(spark, catalog_path)
    old = catalog.select("source", "id", F.struct(*CATALOG_NAMES).alias("old"), P.info_text_of(catalog).alias("old_text"))
    rows = batch.select(*PRODUCT_NAMES, P.info_text_of(batch).alias("new_text")).join(old, ["source", "id"])
    pictured = F.coalesce(F.col("image_url") != "", F.lit(False))
    same_image = F.col("image_url").eqNullSafe(F.col("old.image_url"))
    same_text = F.col("new_text").eqNullSafe(F.col("old_text"))
    rows = (rows.withColumn("created_at", F.col("old.created_at"))
            .withColumn("image_embedding", F.when(pictured & same_image, F.col("old.image_embedding")))
            .withColumn("info_embedding", F.when(pictured & same_text, F.col("old.info_embedding")))
            .withColumn("wants_image", pictured & F.col("image_embedding").isNull())
            .withColumn("text", F.when(pictured & F.col("info_embedding").isNull(), E.text_input(F.col("new_text")))))
    rows = (encoder.encode(rows, "text", "new_text_vector")
            .withColumn("info_embedding", F.coalesce("info_embedding", E.finalize_vector(F.col("new_text_vector"), dim)))
            .drop("text", "new_text_vector", "new_text", "old_text"))
    rows = _with_image_vectors(_staged(rows, f"{run_dir}/texts"), E.image_fetch(images), encoder)
    differs = ~F.struct(*CATALOG_NAMES).eqNullSafe(F.col("old"))
    rest = catalog.join(batch.select("source", "id"), ["source", "id"], "left_anti")
    _write_back(spark, catalog_path, run_dir, rows.withColumn("differs", differs), rest)


STORE_VALUES = ["brand", "gender", "country", "second_hand"]


def _category_from_metadata(taxonomy: Column) -> Column:
    """The category by today's taxonomy; the stored one where the metadata lacks a readable type and tags."""
    meta = F.try_parse_json("metadata")
    kind, tags = jv.field(meta, "product_type"), jv.as_array(jv.field(meta, "tags"))
    readable = (jv.is_string(kind) | jv.is_json_null(kind)) & F.forall(tags, jv.is_string)
    read = F.from_json("metadata", "product_type string, tags array<string>")
    return F.when(readable, P.categorize(read["product_type"], read["tags"], taxonomy)).otherwise(F.col("category"))


def _price_from_base(rates: list[tuple[str, float]]) -> Column:
    """The price label by today's rates, from the amount in the base currency that the stored label starts with."""
    base = parse_price(F.regexp_extract(F.substring_index("price", ",", 1), r"(?s)^(.*)CAD$", 1))
    return F.when(base.isNotNull(), currency_label(base, rates)).otherwise(F.col("price"))


def rederive_stored_products(spark: SparkSession, catalog_path: str, stores: DataFrame, rates: DataFrame, taxonomy: DataFrame,
                             encoder, dim: int = 768, run_dir: str | None = None) -> None:
    """Apply changed store settings, currency rates and taxonomy to all stored products, listed today or not.

    A text vector is computed again only where these change the product's info
    text; it is null for a product without an image URL. All else stays.
    """
    run_dir = run_dir or new_work_dir(spark, "rederive")
    catalog = C.read_catalog(spark, catalog_path, with_part=True)
    jv.keep_last_key(catalog)
    settings = stores.select("source", F.struct(*STORE_VALUES).alias("store"))
    derived = [*STORE_VALUES, "category", "price"]
    rows = (catalog.withColumns({"old": F.struct(*derived), "old_text": P.info_text_of(catalog)}).join(settings, "source", "left")
            .withColumns({c: F.when(F.col("store").isNotNull(), F.col("store")[c]).otherwise(F.col(c)) for c in STORE_VALUES})
            .withColumns({"category": _category_from_metadata(taxonomy_map(taxonomy)), "price": _price_from_base(rate_list(rates))}))
    parts = _staged(rows.where(~F.struct(*derived).eqNullSafe(F.col("old"))).select(*C.PART_KEY).distinct(), f"{run_dir}/parts")
    rows = rows.join(parts, C.PART_KEY, "left_semi").withColumn("new_text", P.info_text_of(rows))
    same_text = F.col("new_text").eqNullSafe(F.col("old_text"))
    pictured = F.coalesce(F.col("image_url") != "", F.lit(False))
    rows = encoder.encode(rows.withColumn("text", F.when(~same_text & pictured, E.text_input(F.col("new_text")))), "text", "new_vector")
    rows = rows.withColumn("info_embedding", F.when(same_text, F.col("info_embedding"))
                           .otherwise(E.finalize_vector(F.col("new_vector"), dim)))
    C.replace_parts(_staged(rows.select(*CATALOG_NAMES), f"{run_dir}/rewrite"), parts, catalog_path)
