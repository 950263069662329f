"""Embedding new products: gating, encoders, finalisation.

An *encoder* turns a column of bytes (image content, or the UTF-8 text of a
product) into a vector column. :class:`StandInEncoder` is a deterministic
JVM-side stand-in for tests and dry pipelines; :class:`BatchEncoder` runs a
user-supplied model on executors in Arrow batches, loading it once per
Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank
from ..sources.images import good_attempt, image_fetch

__all__ = ["StandInEncoder", "BatchEncoder", "embedding_gate", "embed_images", "embed_texts", "image_vectors",
           "finalize_records", "finalize_vector", "text_input", "image_fetch", "VECTOR"]

TEXT_CHARS = 500
VECTOR = T.ArrayType(T.FloatType())


class StandInEncoder:
    """Value i is byte (i mod 16) of the MD5 digest of the input, divided by 256.

    Exact in float32 and reproducible in any engine; it carries no meaning.
    """

    def __init__(self, dim: int = 768):
        self.dim = dim

    def vector(self, data: Column) -> Column:
        """The vector of a binary column, as one expression with no costly
        sub-expression inside a lambda (the digest is computed once per row)."""
        pairs = F.slice(F.split(F.regexp_replace(F.md5(data), "(..)", "$1,"), ","), 1, 16)
        values = F.transform(pairs, lambda h: (F.conv(h, 16, 10).cast("int") / 256.0).cast("float"))
        repeats = (self.dim + 15) // 16
        vec = F.slice(F.flatten(F.array_repeat(values, repeats)), 1, self.dim)
        return F.when(data.isNotNull(), vec).cast(VECTOR)

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.vector(F.col(input_col)))


def _vectors(model: Callable[[list], list], inputs: list) -> list:
    """The model's vectors; inputs it can't handle get None instead of failing the rest."""
    if not inputs:
        return []
    try:
        return model(inputs)
    except Exception:
        if len(inputs) == 1:
            return [None]
        half = len(inputs) // 2
        return _vectors(model, inputs[:half]) + _vectors(model, inputs[half:])


# Inputs that a model gets at once, and whose vectors are held in a Python worker.
AT_ONCE = 256


class BatchEncoder:
    """Runs a model on executors through an iterator pandas UDF.

    ``load_model`` is called once per Python worker and returns a function
    from a list of inputs (bytes) to a list of vectors (or None per failed
    input). Only the rows handed to :meth:`encode` reach the model.
    """

    def __init__(self, load_model: Callable[[], Callable[[list], list]], dim: int = 768):
        self.load_model = load_model
        self.dim = dim

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        load = self.load_model

        @F.pandas_udf(VECTOR)
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load()
            for batch in batches:
                for start in range(0, max(len(batch), 1), AT_ONCE):
                    inputs = [None if x is None else bytes(x) for x in batch.iloc[start:start + AT_ONCE]]
                    present = [x for x in inputs if x is not None]
                    vectors = iter(_vectors(model, present))
                    out = [None if x is None else next(vectors) for x in inputs]
                    yield pd.Series(out, dtype=object)

        return df.withColumn(output_col, run(F.col(input_col)))


def embedding_gate(new_rows: DataFrame, embeddings_on: bool = True) -> DataFrame:
    """Adds ``eligible``: embeddings are on and the row has an image URL."""
    return new_rows.withColumn(
        "eligible", F.lit(bool(embeddings_on)) & (F.col("image_url") != ""))


# URLs are looked up by a hash of so many values: one bit each, 16 MB in all.
URL_BITS = 1 << 27


def _of_urls(attempts: DataFrame, urls: DataFrame) -> DataFrame:
    """The attempts for the given ``urls``, and by chance a few others, found without a shuffle.

    A bit for the hash of each URL goes to every task. However many URLs there are, the bits take 16 MB at most.
    """
    number = F.pmod(F.xxhash64("url"), F.lit(URL_BITS)) + 1
    bits = (urls.select(F.bitmap_bucket_number(number).alias("_bucket"), F.bitmap_bit_position(number).alias("_bit"))
            .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    place = F.bitmap_bit_position(number).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, place % 8) == 1
    return (attempts.withColumn("_bucket", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "_bucket")
            .where(is_set).drop("_bucket", "_bits"))


def image_vectors(urls: DataFrame, images: DataFrame, encoder) -> DataFrame:
    """(url, image_embedding) for the distinct ``url`` values that have a good download in ``images``.

    Pictures are encoded where they are read: only their vectors are shuffled, to keep that of the first good attempt.
    """
    attempts = _of_urls(images.where(good_attempt()).select("url", "attempt", "fetched_at", "content"), urls)
    vectors = encoder.encode(attempts, "content", "image_embedding").drop("content")
    first = vectors.groupBy("url").agg(F.min_by("image_embedding", F.struct("attempt", "fetched_at")).alias("image_embedding"))
    return first.join(urls, "url", "left_semi")


def embed_images(eligible: DataFrame, images: DataFrame, encoder) -> DataFrame:
    """(id, image_embedding) for eligible rows; vectors are computed once per landed picture and joined by URL."""
    rows = eligible.select("id", F.col("image_url").alias("url"))
    return rows.join(image_vectors(rows.select("url").distinct(), images, encoder), "url", "left").select("id", "image_embedding")


def text_input(info: Column) -> Column:
    """UTF-8 bytes of the first 500 characters; NULL for blank text."""
    head = F.substring(info, 1, TEXT_CHARS)
    return F.when(info.isNotNull() & ~is_blank(info), F.encode(head, "UTF-8"))


def embed_texts(eligible: DataFrame, encoder) -> DataFrame:
    """(id, info_embedding) for eligible rows; expects an ``info_text`` column."""
    inputs = eligible.select("id", text_input(F.col("info_text")).alias("_text"))
    return encoder.encode(inputs, "_text", "info_embedding").select("id", "info_embedding")


def finalize_vector(v: Column, dim: int) -> Column:
    return F.when(F.size(v) == dim, v)


def finalize_records(rows: DataFrame, image_vectors: DataFrame, text_vectors: DataFrame,
                     dim: int, run_ts) -> DataFrame:
    """Attach vectors (NULL when missing or of the wrong length) and the run time."""
    j = (rows.join(image_vectors, "id", "left").join(text_vectors, "id", "left"))
    return (j.withColumn("image_embedding", finalize_vector(F.col("image_embedding"), dim))
             .withColumn("info_embedding", finalize_vector(F.col("info_embedding"), dim))
             .withColumn("created_at", F.lit(run_ts).cast("timestamp")))
