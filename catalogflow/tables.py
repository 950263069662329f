"""Reading the landed tables of a run.

A *tables folder* holds one Parquet dataset per table, named
``{folder}/{table}.parquet``: ``stores``, ``feed_pages``, ``images``,
``products``, ``rates`` and ``taxonomy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_COLUMNS = [
    ("id", T.StringType()),
    ("source", T.StringType()),
    ("product_url", T.StringType()),
    ("affiliate_url", T.StringType()),
    ("image_url", T.StringType()),
    ("brand", T.StringType()),
    ("title", T.StringType()),
    ("description", T.StringType()),
    ("category", T.StringType()),
    ("gender", T.StringType()),
    ("metadata", T.StringType()),
    ("size", T.StringType()),
    ("second_hand", T.BooleanType()),
    ("country", T.StringType()),
    ("tags", T.ArrayType(T.StringType())),
    ("price", T.StringType()),
    ("sale", T.StringType()),
    ("additional_images", T.StringType()),
    ("other", T.StringType()),
    ("created_at", T.TimestampType()),
    ("image_embedding", T.ArrayType(T.FloatType())),
    ("info_embedding", T.ArrayType(T.FloatType())),
]
CATALOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CATALOG_COLUMNS])
CATALOG_NAMES = [n for n, _ in CATALOG_COLUMNS]

# The 19 columns a feed product is normalised to (the catalog minus the run
# stamp and the two vectors).
PRODUCT_NAMES = CATALOG_NAMES[:19]

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

IMAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("second_hand", T.BooleanType()),
])

RATES_SCHEMA = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

TAXONOMY_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("category", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, names: list[str]) -> DataFrame:
    """Select ``names`` in order (a cheap projection, no data movement)."""
    return df.select(*names)
