"""Hard negatives for training embeddings: rows of another label that score almost as high as a right partner.

Each vector is turned several ways and keeps one bit for each coordinate, whether it
is positive. With the stored alignment of vector and code, bit counts estimate an inner
product. What the code leaves out of the vector stands at a right angle to it, so by
the Cauchy-Schwarz inequality the true product lies in a known interval around the
estimate. Only pairs whose interval reaches the wanted scores are scored exactly, in
integers, so nothing is lost.

The rows are dealt into parts and the anchors into blocks of bounded size. Each task
reads one block, then streams one part past it and keeps the few best partners.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from catalogflow.llm.staging import settled

# Components count in steps of 1/256; larger ones than the limit could overflow a score.
STEPS = 256
LIMIT = 1 << 20

# More turns make the intervals narrower and the codes longer.
TURNS = 8
SEED = 5
# Bits to which a turned anchor is rounded before bits are counted.
PLANES = 6

# Anchors that one task holds, rows of a part, and rows that are compared at a time.
BLOCK = 4_096
PART = 1 << 20
TILE = 512

CODED = "whole array<int>, code array<long>, scale double, length double, rest double"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def turns(dims: int) -> np.ndarray:
    """Rows of several rotations, stacked so that the product with a vector keeps its length: Hadamard matrices with random signs."""
    size = 1 << (dims - 1).bit_length()
    square = np.ones((1, 1))
    while len(square) < size:
        square = np.block([[square, square], [square, -square]])
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (TURNS, size))
    return np.concatenate([square * row for row in signs])[:, :dims] / np.sqrt(TURNS * size)


def packed(bits: np.ndarray) -> np.ndarray:
    """The last axis as 64-bit words."""
    spare = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)]), axis=-1).view(np.uint64)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """List values as rows of numbers; shorter lists are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), column.type.value_type.to_pandas_dtype())
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def coded(dims: int):
    """A column function from vectors to their integer components, code and alignment.

    ``scale`` times the code's own direction is the part of the vector that the code
    tells, ``length`` the length of that direction, and ``rest`` the length of what is left.
    """
    kind = to_arrow_type(StructType.fromDDL(CODED))

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turn = turns(dims)
        for batch in batches:
            whole = np.floor(STEPS * matrix(batch, dims).astype(np.float64))
            turned = whole @ turn.T
            direction = np.where(turned > 0, 1.0, -1.0) @ turn
            # A vector of zeros can have a code whose directions cancel out.
            length = np.maximum(np.sqrt((direction ** 2).sum(axis=1)), 1e-9)
            aligned = np.abs(turned).sum(axis=1)
            rest = np.sqrt(np.maximum(0, (whole ** 2).sum(axis=1) - (aligned / length) ** 2))
            code = packed(turned > 0).view(np.int64)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()), type=field.type)
                     for values, field in zip((whole.astype(np.int32), code), kind)]
            yield pa.StructArray.from_arrays([*lists, *map(pa.array, (aligned / length ** 2, length, rest))], fields=list(kind))

    return F.arrow_udf(read, StructType.fromDDL(CODED))


class Best:
    """The ``count`` best partners of each slot so far: the highest scores, ties by the smaller id."""

    def __init__(self, slots: int, count: int) -> None:
        self.count = count
        self.slot = self.score = self.id = np.empty(0, np.int64)
        # A partner below a full slot's lowest score can't enter it.
        self.floor = np.full(slots, -np.inf)

    def add(self, slot: np.ndarray, score: np.ndarray, number: np.ndarray) -> None:
        slot, score, number = np.r_[self.slot, slot], np.r_[self.score, score], np.r_[self.id, number]
        order = np.lexsort((number, -score, slot))
        slot, score, number = slot[order], score[order], number[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.count
        self.slot, self.score, self.id = slot[kept], score[kept], number[kept]
        last = place == self.count - 1
        self.floor[slot[last]] = score[last]


@dataclass
class Rows:
    id: np.ndarray
    label: np.ndarray
    whole: np.ndarray
    code: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dims: int) -> "Rows":
        words = -(-TURNS * (1 << (dims - 1).bit_length()) // 64)
        plain = [batch[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "label", "scale", "length", "rest")]
        return cls(*plain[:2], matrix(batch["whole"], dims).astype(np.int64), matrix(batch["code"], words).view(np.uint64), *plain[2:])


class Intervals:
    """Where the inner products of a block of anchors with other rows can lie."""

    def __init__(self, whole: np.ndarray) -> None:
        turned = whole @ turns(whole.shape[1]).T
        self.low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum((turned.max(axis=1, keepdims=True) - self.low) / ((1 << PLANES) - 1), 1e-9)
        levels = np.rint((turned - self.low) / self.step).astype(np.int64)
        rounded = self.low + self.step * levels
        self.total = rounded.sum(axis=1, keepdims=True)
        self.error = np.abs(turned - rounded).sum(axis=1, keepdims=True)
        self.planes = [packed(levels >> bit & 1 == 1) for bit in range(PLANES)]
        self.squared = (whole.astype(np.float64) ** 2).sum(axis=1, keepdims=True)

    def around(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible product of each anchor with each row."""
        levels = np.zeros((len(self.total), len(rows.id)))
        for bit, plane in enumerate(self.planes):
            ones = np.zeros(levels.shape, np.uint32)
            for word in range(plane.shape[1]):
                ones += np.bitwise_count(plane[:, word, None] & rows.code[:, word])
            levels += float(1 << bit) * ones
        ones = np.bitwise_count(rows.code).sum(axis=1)
        # The anchor's product with the row's code, as if it had just its rounded coordinates.
        along = 2 * (self.low * ones + self.step * levels) - self.total
        across = np.sqrt(np.maximum(0, self.squared - (np.maximum(0, np.abs(along) - self.error) / rows.length) ** 2))
        reach = rows.scale * self.error + rows.rest * across + 1e-9 * np.sqrt(self.squared) * (rows.rest + rows.scale * rows.length) + 1e-3
        return rows.scale * along - reach, rows.scale * along + reach


class Search:
    """A block of anchors and the best partners found for them so far.

    Without positives, an anchor looks for rows of its own label. With positives, it
    looks for rows of other labels for each of them, which score from ``lowest`` to 100
    percent of the positive.
    """

    def __init__(self, block: pa.RecordBatch, dims: int, count: int, lowest: int) -> None:
        self.anchors, self.dims, self.count, self.lowest = Rows.of(block, dims), dims, count, lowest
        self.intervals = Intervals(self.anchors.whole)
        self.positives = block["positives"].flatten()
        self.owner = np.arange(block.num_rows)
        if len(self.positives):
            self.owner = np.repeat(self.owner, block["positives"].value_lengths().to_numpy())
            self.bar = self.positives.field("score").to_numpy()
        self.best = Best(len(self.owner), count)

    def compare(self, rows: Rows) -> None:
        same = self.anchors.label[:, None] == rows.label
        low, high = self.intervals.around(rows)
        least = self.best.floor
        if len(self.positives):
            least = np.maximum(least, self.lowest * self.bar / 100)
            slot, row = np.nonzero(~same[self.owner] & (high[self.owner] >= least[:, None]) & (low[self.owner] <= self.bar[:, None]))
        else:
            same &= self.anchors.id[:, None] != rows.id
            if len(rows.id) >= self.count:
                # So many rows score at least this, so lower ones can't be among the best.
                sure = np.partition(np.where(same, low, -np.inf), -self.count, axis=1)[:, -self.count]
                least = np.maximum(least, sure)
            slot, row = np.nonzero(same & (high >= least[:, None]))
        score = np.einsum("ij,ij->i", self.anchors.whole[self.owner[slot]], rows.whole[row])
        if len(self.positives):
            fits = (self.lowest * self.bar[slot] <= 100 * score) & (score <= self.bar[slot])
            slot, row, score = slot[fits], row[fits], score[fits]
        self.best.add(slot, score, rows.id[row])

    def found(self) -> pa.RecordBatch:
        best = self.best
        positive = [self.positives.field(name).take(pa.array(best.slot)) if len(self.positives) else pa.nulls(len(best.slot), pa.int64())
                    for name in ("id", "score")]
        return pa.RecordBatch.from_arrays([pa.array(self.anchors.id[self.owner[best.slot]]), *positive, pa.array(best.id), pa.array(best.score)],
                                          names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def searching(dims: int, count: int, lowest: int):
    """A task that reads its anchors, which come first, and then compares them with its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, task = [], None
        for batch in batches:
            asked.append(batch.filter(batch["asked"]))
            rows = batch.filter(pc.invert(batch["asked"]))
            if rows.num_rows and task is None:
                block = pa.Table.from_batches(asked).combine_chunks()
                if not block.num_rows:
                    return
                task = Search(block.to_batches()[0], dims, count, lowest)
            for at in range(0, rows.num_rows, TILE):
                task.compare(Rows.of(rows.slice(at, TILE), dims))
        if task:
            yield task.found()

    return run


def partners(anchors: DataFrame, rows: DataFrame, dims: int, blocks: int, parts: int, count: int, lowest: int) -> DataFrame:
    """The best partners of the anchors within each part of the rows: every block of anchors meets every part in a task of its own."""
    block, part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(parts))
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    asked = anchors.select("*", F.lit(True).alias("asked"), block.alias("block"), every(parts).alias("part"))
    others = rows.select("*", F.lit(False).alias("asked"), part.alias("part"), every(blocks).alias("block"))
    task = (F.col("block") * parts + F.col("part")).cast("int")
    return (asked.unionByName(others, allowMissingColumns=True).repartitionById(blocks * parts, task).drop("block", "part")
            .sortWithinPartitions(F.desc("asked")).mapInArrow(searching(dims, count, lowest), FOUND))


def first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, count: int = 5, lowest: int = 80) -> DataFrame:
    """For each anchor and each of its ``count`` best partners of the same label, the best ``count`` rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A negative scores from
    ``lowest`` to 100 percent of the positive. Higher scores come first, ties by the smaller id.

    Rows without an id or label take no part, nor do those whose vector is null or
    empty or has a component that is null, not finite or 2**20 or more in size. A
    shorter vector counts as ending in zeros. Of rows with the same id, the one with the
    smallest label and vector counts.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))) & (F.size("embedding") > 0)
    once = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_row")).select("vec_id", "_row.*"))
    dims = vectors.where(usable).agg(F.max(F.size("embedding"))).first()[0] or 1
    rows = settled(once.select("vec_id", F.col("label").cast("long"), coded(dims)(F.col("embedding")).alias("_coded")).select("vec_id", "label", "_coded.*"))
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // BLOCK))
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // PART))
    nothing = F.lit(None).cast("array<struct<id: long, score: long>>")
    right = first(partners(anchors.withColumn("positives", nothing), rows, dims, blocks, parts, count, lowest), ["anchor_id"], count)
    # At most ``count`` positives for each anchor.
    known = right.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    wrong = partners(anchors.join(settled(known), "vec_id"), rows, dims, blocks, parts, count, lowest)
    return first(wrong, ["anchor_id", "positive_id"], count).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
