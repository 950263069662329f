"""Labelled texts for models: all of them, or for a fit on Spark's driver a bounded sample, the same on every run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# So many characters are fitted on, unless a caller says otherwise.
MOST_CHARACTERS = 20_000_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from 0, by the CRC-32 of its id as text; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_rows(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows_in_part: int) -> DataFrame:
    """The columns of ``rows`` beside ``doc_id``, and ``label``, for every row with a label 0 or 1 outside the held-out fold.

    The result has a partition for about every ``rows_in_part`` rows. Rows are shuffled once, by ``doc_id``,
    so copies of a text are spread like other texts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out) & F.col(label).isin(0, 1))
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    rows = rows.where(fold("doc_id", folds) != held_out)
    parts = max(1, -(-rows.select("doc_id").join(known, "doc_id").count() // rows_in_part))
    # Spark may join in more partitions than asked for.
    return rows.repartition(parts, "doc_id").join(known.repartition(parts, "doc_id"), "doc_id").drop("doc_id").coalesce(parts)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    per_class: int, most_characters: int = MOST_CHARACTERS) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` texts for each of the labels 0 and 1, without any of the held-out fold.

    Only rows with a label, an id and a text count. Texts are whole. They are taken
    in random order until they have ``most_characters`` together, so long and short ones
    are left out alike.
    """
    known = labels.where(F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
    draw = F.xxhash64("doc_id", F.lit(label))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col(label) == value).select("doc_id", F.lit(value).alias("_label")).orderBy(draw, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most two ids for each of per_class rows: small enough to send everywhere.
    drawn = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    order = [F.xxhash64("doc_id"), "doc_id", "text", "_label"]
    drawn = drawn.orderBy(*order).limit(2 * per_class)
    before = F.sum(F.length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    rows = drawn.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < most_characters).orderBy(*order).collect()
    return [row["text"] for row in rows], [row["_label"] for row in rows]
