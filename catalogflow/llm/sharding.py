"""Sharding: cut a corpus so that every shard has the mixture of the whole.

Rows are shuffled within their source by a seeded hash and spread evenly over
0 to 1 by rank; sorting all rows by that fraction interleaves the sources in
proportion, and equal cuts of the sorted rows give the shards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.llm.staging import settled

# Ranks are counted in so many slices of a group's value range, so that no task
# has to sort a whole source.
SLICES = 4_096


def ranked(rows: DataFrame, group: list[str], slice_of: str, order: list[str], rank: str, size: str) -> DataFrame:
    """Add each row's rank from 0 and the row count of its group.

    ``slice_of`` names a column from 0 to ``SLICES - 1`` that grows with the order.
    """
    slices = rows.groupBy(*group, slice_of).agg(F.count("*").alias("_in_slice"))
    before = Window.partitionBy(*group).orderBy(slice_of).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *(F.col(c).alias(f"_{c}") for c in [*group, slice_of]),
        F.coalesce(F.sum("_in_slice").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_slice").over(Window.partitionBy(*group)).alias(size))
    same = F.lit(True)
    for column in [*group, slice_of]:
        same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
    within = Window.partitionBy(*group, slice_of).orderBy(*order)
    return (rows.withColumn("_within", F.row_number().over(within)).join(slices, same)
            .withColumn(rank, F.col("_before") + F.col("_within") - 1)
            .drop("_before", "_within", *(f"_{c}" for c in [*group, slice_of])))


def interleaved_shards(docs: DataFrame, shards: int = 40, seed: int = 7, doc_id: str = "doc_id",
                       text: str = "text", source: str = "source") -> DataFrame:
    """Give every document a shard and a slot in it; row counts differ by one at most.

    Rows without a source form a source of their own, null texts count as
    empty, and repeated rows are placed one by one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        (F.octet_length(whole) + F.lit(16)).cast("long").alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    rows = rows.withColumn("draw_slice", F.shiftrightunsigned("draw", 52).cast("int"))
    by_draw = ["draw", "doc_id", "text_crc32", "size"]
    # Flipping the sign bit sorts the hashes as their leading bits do. The few columns are
    # written once, so that counting and ranking don't read the texts again.
    rows = settled(rows.withColumn("draw", F.col("draw").bitwiseXOR(F.lit(-2**63))))
    rows = ranked(rows, ["source"], "draw_slice", by_draw, "source_rank", "source_rows")
    # Sources start at different points of their first step, or those of equal size would move in time.
    start = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000)) + 0.5) / 1_000
    rows = rows.withColumn("fraction", (F.col("source_rank") + start) / F.col("source_rows"))
    rows = rows.withColumn("fraction_slice", F.floor(F.col("fraction") * SLICES).cast("int")).withColumn("corpus", F.lit(0))
    rows = ranked(rows, ["corpus"], "fraction_slice", ["fraction", "source", *by_draw], "place", "n_rows")
    rows = rows.withColumn("shard", F.expr(f"cast(((place + 1) * {shards} - 1) div n_rows as int)"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.expr(f"place - (shard * n_rows) div {shards}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "source", "fraction")
