"""Which sizes of a product sell out or come back, watched over a stream of landed feed pages.

Each micro-batch reads only the snapshots that it brought pages for, and writes
the stock of their products to the state folder. A snapshot that gets late pages
is written again, and its latest version counts. So the changes never depend on the
order in which pages arrive, and a restart repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalue as jv
from ..operators import products as P
from ..operators.batch import feed_order
from ..sinks import catalog as C
from ..sources import feed
from .landed import LandedStream

STOCK_SCHEMA = "source string, run_at timestamp, id string, size string, in_stock boolean, batch int"


def stock_by_size(flat: DataFrame) -> DataFrame:
    """(source, run_at, id, size, in_stock) of each snapshot's products, where the feed tells.

    A size is in stock if any of its variants is available. Only the first
    listing of an id counts, and variants without a size share the size "".
    """
    good = P.classify_products(flat).where(F.col("reason").isNull())
    # Only true and false tell something; a text such as "true" doesn't.
    flag = F.transform(jv.as_array(jv.field(F.col("pv"), "variants")), lambda v: F.when(
        F.schema_of_variant(jv.field(v, "available")) == "BOOLEAN", F.try_variant_get(v, jv.path("available"), "boolean")))
    raw = good.select(*P.ROW_KEY, *P.parsed_columns(F.col("product")), flag.alias("available"))
    sizes = F.zip_with("variants", "available", lambda v, available: F.struct(
        F.coalesce(P.size_label(v), F.lit("")).alias("size"), available.alias("available")))
    first = (raw.select(*feed.SNAPSHOT_KEY, "id", feed_order().alias("place"), sizes.alias("sizes"))
             .groupBy(*feed.SNAPSHOT_KEY, "id").agg(F.min_by("sizes", "place").alias("sizes")))
    return (first.select(*feed.SNAPSHOT_KEY, "id", F.inline("sizes"))
            .groupBy(*feed.SNAPSHOT_KEY, "id", "size").agg(F.max("available").alias("in_stock"))
            .where(F.col("in_stock").isNotNull()))


def stock_changes(stock: DataFrame) -> DataFrame:
    """The snapshots in which a size's stock differs from the one before that tells; windows are per size of a product."""
    size = Window.partitionBy("source", "id", "size").orderBy("run_at")
    return (stock.withColumn("before", F.lag("in_stock").over(size)).where("before <> in_stock")
            .select("source", "id", "size", "run_at", "in_stock"))


class StockStream(LandedStream):
    """The stock that a stream of feed pages has shown so far."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.stock = f"{self.state_dir}/stock"

    def note(self, batch_id: int) -> None:
        """Write the stock of all snapshots that micro-batch ``batch_id`` brought pages for."""
        pages = feed.select_snapshots(self.landed_pages(), self.batch_snapshots(batch_id))
        C.write_table(stock_by_size(feed.feed_flatten(pages, with_variant=True)), f"{self.stock}/batch={batch_id}")

    def changes(self) -> DataFrame:
        if not C.path_exists(self.spark, self.stock):
            return stock_changes(self.spark.createDataFrame([], STOCK_SCHEMA))
        latest = self.landed_pages().groupBy(*feed.SNAPSHOT_KEY).agg(F.max("batch").alias("batch"))
        stock = self.spark.read.schema(STOCK_SCHEMA).parquet(self.stock)
        return stock_changes(stock.join(latest, [*feed.SNAPSHOT_KEY, "batch"], "left_semi"))


def watch_stock(spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read the feed-page files of ``landing`` that are new since the last call; return all stock changes so far."""
    state = StockStream(spark, state_dir)
    state.read(landing, state.note, max_files_per_trigger)
    return state.changes()
