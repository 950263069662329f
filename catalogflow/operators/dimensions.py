"""Small dimension tables (rates, taxonomy, stores).

Rates and the tag taxonomy are kept by hand and don't grow with the catalog.
They are turned into literal expressions so product rules stay narrow (no join,
no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate_list(rates: DataFrame) -> list[tuple[str, float]]:
    """(code, rate) pairs in ``ord`` order."""
    rows = rates.select("ord", "code", "rate").orderBy("ord").collect()
    return [(r["code"], float(r["rate"])) for r in rows]


def taxonomy_map(taxonomy: DataFrame) -> Column:
    """A literal map from lower-case tag to category."""
    rows = taxonomy.select("tag", "category").collect()
    if not rows:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(r["tag"]) for r in rows])
    values = F.array(*[F.lit(r["category"]) for r in rows])
    return F.map_from_arrays(keys, values)

