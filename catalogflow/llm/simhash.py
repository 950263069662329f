"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Fingerprints that differ in at most ``radius`` bits agree in some bands of bits
wholly, so only fingerprints that share those bands are compared. A block of
them is stored as bit planes: one word of a plane holds the same bit of 64
fingerprints, and carry-save counters update 64 distances at a time.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalogflow.llm.staging import settled
from catalogflow.llm.texts import per_text
from catalogflow.operators.components import connected_components

BITS, SEED = 64, 42
# Larger buckets are compared piece by piece, each pair of pieces in a task of its own.
PIECE = 8_192
# Buckets are gathered into blocks of at least so many fingerprints.
BLOCK = 1_024


def fingerprint_of(text: str, shingle_words: int = 3) -> int:
    """The majority of each bit over the hashes of all shingles; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[at:] for at in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def close_rows(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint a row of packed bits that mark all fingerprints within the radius."""
    n = len(prints)
    planes = np.packbits(np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little"),
                         axis=0, bitorder="little")
    planes = np.pad(planes, ((0, -planes.shape[0] % 8), (0, 0))).T.copy().view("<u8")
    tail = np.zeros(planes.shape[1] * BITS, np.uint8)
    tail[n:] = 1
    tail = np.packbits(tail, bitorder="little").view("<u8")
    digits = (radius + 1).bit_length()
    out = []
    for at in range(0, n, BLOCK):
        asked = prints[at:at + BLOCK].astype("<u8")
        over = np.repeat(tail[None], len(asked), axis=0)
        # Counters start so that they overflow as soon as a distance exceeds the radius.
        start = (1 << digits) - 1 - radius
        count = [np.full(over.shape, -(start >> k & 1) & 0xFFFFFFFFFFFFFFFF, "<u8") for k in range(digits)]
        for bit in range(BITS):
            carry = planes[bit] ^ (np.uint64(0) - (asked >> np.uint64(bit) & np.uint64(1)))[:, None]
            for k in range(digits):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry
            if bit % 8 == 7 and (over == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
                break
        out.append(~over)
    return np.concatenate(out)


def local_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of reachable fingerprints in a block: one for each member but the first."""
    near = close_rows(prints, radius)
    root = np.arange(len(prints))
    open_ = np.bitwise_count(near).sum(axis=1) > 1
    for first in np.flatnonzero(open_):
        if not open_[first]:
            continue
        front = np.array([first])
        while len(front):
            open_[front], root[front] = False, first
            reach = np.bitwise_or.reduce(near[front], axis=0)
            front = np.flatnonzero(np.unpackbits(reach.view(np.uint8), count=len(prints), bitorder="little") & open_)
    member = root != np.arange(len(prints))
    return prints[member], prints[root[member]]


def link_buckets(radius: int):
    """Reads rows sorted by bucket and gives links; whole buckets are gathered into blocks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        buckets, prints = np.empty((0, 4), np.int64), np.empty(0, np.int64)

        def flush() -> Iterator[pa.RecordBatch]:
            if kept:
                a, b = local_links(np.unique(np.concatenate(kept)), radius)
                kept.clear()
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        def take(buckets: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.r_[True, (buckets[1:] != buckets[:-1]).any(axis=1), True])
            size = 0
            for at, end in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
                kept.append(prints[at:end])
                size += end - at
                if size >= BLOCK:
                    yield from flush()
                    size = 0
            yield from flush()

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            if not len(columns[0]):
                continue
            buckets = np.concatenate([buckets, np.stack(columns[:4], axis=1)])
            prints = np.concatenate([prints, columns[4]])
            last = np.flatnonzero((buckets != buckets[-1]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            yield from take(buckets[:cut], prints[:cut])
            buckets, prints = buckets[cut:], prints[cut:]
        yield from take(buckets, prints)

    return read


def near_links(prints: DataFrame, radius: int = 3, bands: int = 5) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints in ``fp`` within the radius."""
    edges = [round(BITS * k / bands) for k in range(bands + 1)]
    masks = []
    for chosen in combinations(range(bands), bands - radius):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    bucketed = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("band", "bits"))
    large = (bucketed.groupBy("band", "bits").count().where(F.col("count") > PIECE)
             .select("band", "bits", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")))
    dealt = bucketed.join(large, ["band", "bits"], "left").withColumn("own", F.expr("pmod(xxhash64(fp), coalesce(pieces, 1))"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, coalesce(pieces, 1) - 1)")))
    dealt = dealt.select("band", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    bucket = ["band", "bits", "low", "high"]
    return (dealt.repartition(*bucket).sortWithinPartitions(*bucket)
            .mapInArrow(link_buckets(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its fingerprint and its group, named for the smallest id in it.

    Texts without words share the fingerprint 0 and are linked like any other.
    Rows without an id belong to groups but never name one; repeated rows are
    returned as often as they came. ``group_print`` tells groups apart even
    where no row has an id.
    """
    def start():
        def one(text: str):
            value = fingerprint_of(text, shingle_words)
            return (value - (1 << BITS) if value >> (BITS - 1) else value,)

        return one

    rows = settled(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                               per_text("fp long", start)(docs[text])["fp"].alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = settled(connected_components(near_links(prints, radius)))
    prints = prints.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("group_print"))
    names = prints.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    groups = prints.select("fp", "group_print").join(names, "group_print")
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group_print", "text_hash")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays, as it was."""
    groups = near_duplicate_groups(docs, shingle_words, radius, doc_id, text)
    stay = groups.groupBy("group_print").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("stay"))
    # Rows and those that stay share plain keys, so texts are shuffled once for both the join and the repeated rows.
    key = ["unnamed", "id", "text_hash"]
    stay = stay.select("stay.unnamed", F.coalesce(F.col("stay.doc_id").cast("string"), F.lit("")).alias("id"), "stay.text_hash")
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).isNull().alias("unnamed"),
                        F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.xxhash64(text).alias("text_hash"))
    return keyed.join(stay, key, "left_semi").dropDuplicates(key).select("row.*")
