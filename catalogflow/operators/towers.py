"""Vectors from an image-text model: two ONNX networks, one for pictures and one for texts.

Both give vectors in the same space, so a picture can be compared with a text.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from .embed import BatchEncoder
from .similarity import candidates, nearest_to

TEXT_BYTES = 64


def png_pixels(data: bytes) -> np.ndarray:
    """Pixels (row, column, colour) of an 8-bit RGB PNG file without interlacing, with row filters 0 to 2."""
    if data[:8] != b"\x89PNG\r\n\x1a\n":
        raise ValueError("not a PNG file")
    at, kind, packed = 8, b"", b""
    while kind != b"IEND":
        size, kind = struct.unpack_from(">I4s", data, at)
        part = data[at + 8:at + 8 + size]
        if kind == b"IHDR":
            width, height, *form = struct.unpack(">IIBBBBB", part)
            if form != [8, 2, 0, 0, 0]:
                raise ValueError("not an 8-bit RGB picture")
        elif kind == b"IDAT":
            packed += part
        at += size + 12
    rows = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(height, 1 + 3 * width)
    pixels = rows[:, 1:].reshape(height, width, 3).copy()
    for y, row_filter in enumerate(rows[:, 0]):
        if row_filter == 1:
            pixels[y] = np.cumsum(pixels[y], axis=0, dtype=np.uint8)
        elif row_filter == 2 and y:
            pixels[y] += pixels[y - 1]
        elif row_filter > 2:
            raise ValueError(f"row filter {row_filter} isn't supported")
    return pixels


def text_tokens(text: bytes) -> np.ndarray:
    """The first bytes of a text, each plus one; zeros fill the rest."""
    tokens = np.zeros(TEXT_BYTES, np.int64)
    head = np.frombuffer(text[:TEXT_BYTES], np.uint8)
    tokens[:len(head)] = head.astype(np.int64) + 1
    return tokens


def _prepared(prepare: Callable[[bytes], np.ndarray], data: bytes) -> np.ndarray | None:
    try:
        return prepare(data)
    except (ValueError, struct.error, zlib.error):
        return None


def tower_encoder(model: bytes, prepare: Callable[[bytes], np.ndarray], dim: int = 768) -> BatchEncoder:
    """An encoder that runs an ONNX network with one input; unreadable inputs get no vector."""
    def load():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        network = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        name = network.get_inputs()[0].name

        def vectors(inputs: list[bytes]) -> list:
            out: list = [None] * len(inputs)
            ready = {at: x for at, x in enumerate(_prepared(prepare, x) for x in inputs) if x is not None}
            if ready:
                for at, vector in zip(ready, network.run(None, {name: np.stack(list(ready.values()))})[0]):
                    out[at] = vector
            return out

        return vectors

    return BatchEncoder(load, dim)


def read_towers(encoder: DataFrame, dim: int = 768) -> tuple[BatchEncoder, BatchEncoder]:
    """(image encoder, text encoder) from a table with one ONNX file for each tower."""
    models = {r["tower"]: bytes(r["model"]) for r in encoder.where(F.col("tower").isin("image", "text")).collect()}
    return tower_encoder(models["image"], png_pixels, dim), tower_encoder(models["text"], text_tokens, dim)


def suggest_categories(catalog: DataFrame, taxonomy: DataFrame, texts: BatchEncoder, dim: int = 768) -> DataFrame:
    """(id, category, similarity): the taxonomy category whose name is closest to a product's picture.

    Products without a usable image vector give no row. Equal similarities go
    to the first category in code point order. The categories of the taxonomy,
    a short list kept by hand, go to every task.
    """
    named = texts.encode(taxonomy.select("category").distinct().withColumn("_text", F.encode("category", "UTF-8")),
                         "_text", "vector").where(F.col("vector").isNotNull()).collect()
    named = [r for r in sorted(named, key=lambda r: r["category"]) if any(r["vector"])]
    products = candidates(catalog, "image_embedding", dim)
    if not named:
        return products.select("id", F.lit(None).cast("string").alias("category"),
                               F.lit(None).cast("double").alias("similarity"))
    names = np.array([r["category"] for r in named], object)
    # Categories with the same vector are compared once, under the first name.
    matrix, first = np.unique(np.array([r["vector"] for r in named], np.float64), axis=0, return_index=True)
    order = np.argsort(first)
    matrix, names = matrix[order], names[first[order]]
    lengths = np.linalg.norm(matrix, axis=1)

    @F.pandas_udf("category string, similarity double")
    def closest(vectors: pd.Series) -> pd.DataFrame:
        pictures = np.stack(vectors.to_list()).astype(np.float64)
        cosines = pictures @ matrix.T / (np.linalg.norm(pictures, axis=1)[:, None] * lengths)
        best = cosines.argmax(axis=1)
        return pd.DataFrame({"category": names[best], "similarity": cosines[np.arange(len(best)), best]})

    return products.select("id", closest("vec").alias("s")).select("id", "s.*")


def search_products(catalog: DataFrame, searches: DataFrame, texts: BatchEncoder, k: int = 10, dim: int = 768) -> DataFrame:
    """(search, rank, id, similarity): the products whose pictures match each distinct ``search`` text best.

    Texts count as they are, with case and white space; null and blank ones give
    no rows. Equal similarities go to the first id in code point order. Texts and
    products are compared in blocks, so both may be many.
    """
    asked = searches.where(~is_blank(F.col("search"))).select("search").distinct()
    vectors = texts.encode(asked.withColumn("_text", F.encode("search", "UTF-8")), "_text", "vec")
    found = nearest_to(vectors.where(F.exists("vec", lambda x: x != 0)).select(F.col("search").alias("id"), "vec"),
                       candidates(catalog, "image_embedding", dim), k)
    return found.select(F.col("id").alias("search"), "rank", F.col("other_id").alias("id"), "similarity")
