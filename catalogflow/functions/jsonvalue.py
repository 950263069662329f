"""Reading fields of a parsed JSON product (a VARIANT column).

A VARIANT keeps the distinction the feed rules need: a missing key reads as
SQL NULL, while a JSON ``null`` reads as a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last_key(df: DataFrame) -> None:
    """Let objects that repeat a key be parsed, with its last value, instead of refused."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def path(key: str) -> str:
    escaped = key.replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT; SQL NULL when the key is missing."""
    return F.try_variant_get(v, path(key), "variant")


def present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def present_not_null(v: Column, key: str) -> Column:
    f = field(v, key)
    return f.isNotNull() & ~is_json_null(f)


def as_text(value: Column) -> Column:
    """A string as is, any other scalar (or container) as its JSON text; null stays null."""
    return F.try_variant_get(value, "$", "string")


def text_field(v: Column, key: str) -> Column:
    return as_text(field(v, key))


def as_array(value: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """``map<string,variant>`` when the value is a JSON object, else NULL."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    return as_object(value).isNotNull()


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def is_truthy_non_string(value: Column) -> Column:
    """True for a number other than 0, ``true``, or a non-empty array or object.

    Strings, JSON null and the falsy values 0, false, [] and {} give False.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | is_json_null(value), F.lit(False))
            .when(kind == "STRING", F.lit(False))
            .when(kind.startswith("ARRAY"), F.size(as_array(value)) > 0)
            .when(kind.startswith("OBJECT"), F.size(F.map_keys(as_object(value))) > 0)
            .otherwise(F.coalesce(F.try_variant_get(value, "$", "double") != 0, F.lit(True))))
