"""Aligning the records of a batch to one set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feed import SNAPSHOT_KEY


def align_schemas(flat: DataFrame) -> DataFrame:
    """Every product object of a snapshot carries the union of the keys seen in
    that snapshot (sorted), with JSON null where a product lacks a key.

    The key union is aggregated per snapshot (distinct keys, map-side
    combined), so it is small however many products a snapshot has; values
    keep their JSON types. Non-object elements are not records and are left out.
    """
    objects = flat.select(*SNAPSHOT_KEY, "page", "pos", "product",
                          F.json_object_keys("product").alias("keys")).where(
        F.col("keys").isNotNull())
    union = (objects.select(*SNAPSHOT_KEY, F.explode("keys").alias("key")).distinct()
             .groupBy(*SNAPSHOT_KEY).agg(F.array_sort(F.collect_list("key")).alias("all_keys")))
    values = F.from_json("product", "map<string,variant>")
    j = objects.join(union, SNAPSHOT_KEY)
    filled = F.transform("all_keys", lambda k: F.coalesce(
        F.try_element_at(values, k), F.parse_json(F.lit("null"))))
    record = F.to_json(F.map_from_arrays(F.col("all_keys"), filled))
    return j.select(*SNAPSHOT_KEY, "page", "pos", F.size("all_keys").alias("n_keys"),
                    record.alias("record"))
