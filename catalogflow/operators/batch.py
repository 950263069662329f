"""Forming today's batch: trial limits and first-wins deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feed import PAGE_SIZE, SNAPSHOT_KEY


def feed_order(page="page", pos="pos"):
    """(page, pos) packed into one sortable long, so ordering aggregates stay
    fixed-width and hash-aggregatable."""
    return F.shiftleft(F.col(page).cast("long"), 32) + F.col(pos).cast("long")


def limit_products(flat: DataFrame, n: int) -> DataFrame:
    """First ``n`` products of each snapshot in feed order; 0 means no limit.

    Every page before a snapshot's last included page is full, so an element's
    feed index is at least ``(page - 1) * 250 + pos``. Rows past that bound
    are dropped before ranking, which keeps every ranking group no larger than
    a few times ``n`` however large a snapshot is.
    """
    if n is None or n == 0:
        return flat
    if n < 0:
        raise ValueError(f"limit must be 0 (no limit) or positive, got {n}")
    bound = (F.col("page") - 1).cast("long") * PAGE_SIZE + F.col("pos")
    candidates = flat.where(bound < F.lit(n))
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy("page", "pos")
    return (candidates.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).drop("_rank"))


def _first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = df.columns
    best = F.min_by(F.struct(*cols), feed_order()).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best.*")


def dedupe_first_wins(normalized: DataFrame) -> DataFrame:
    """One row per id, then per non-empty product URL, within each snapshot;
    the row first in feed order wins.

    Both steps are aggregations (``min_by`` on the packed feed order), so
    repeated copies of a hot key are collapsed map-side before the shuffle.
    Rows with an empty URL are not grouped by URL.
    """
    by_id = _first_per_key(normalized, [*SNAPSHOT_KEY, "id"])
    with_url = by_id.where(F.col("product_url") != "")
    no_url = by_id.where(F.col("product_url") == "")
    by_url = _first_per_key(with_url, [*SNAPSHOT_KEY, "product_url"])
    return by_url.unionByName(no_url)
