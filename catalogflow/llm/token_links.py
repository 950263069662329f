"""Which tokens of two tokenizers cover the same text, document by document and over the whole corpus.

All texts of a batch are walked in lockstep. A NumPy vector holds, for each of them,
the current token of either tokenizer. In each step every text links its two tokens
and moves on past the one that ends first, or past both where they end together,
which closes a group. Finished texts leave the vector. Long texts enter it at several
places where both tokenizers begin a token, so no text holds up the others.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from catalogflow.llm.bpe import byte_letters
from catalogflow.llm.byte_bpe import LETTER, NUMBER, PIECES, ByteBpe
from catalogflow.llm.texts import portions
from catalogflow.session import new_work_dir

LINKS = "links array<struct<a: int, b: int, n: int>>"

# A text may be entered anew after so many tokens.
STRETCH = 256

# The library that reads byte-level vocabularies fails on runs of a million blanks; longer texts than this are read without it.
LONG_TEXT = 100_000

# Pairs that make up at least one in so many of all links are sent to every task, so there are no more of them than this.
COMMON = 1 << 18


def byte_level_ranks(vocabulary: str) -> dict[bytes, int]:
    """The ordinary tokens of a byte-level vocabulary, given as its JSON file, whose ids must follow the order of its merges."""
    model = json.loads(Path(vocabulary).read_text())["model"]
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"the ids in {vocabulary} don't follow its merges")
    to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
    return {bytes(map(to_byte.__getitem__, token)): number for token, number in model["vocab"].items() if to_byte.keys() >= {*token}}


def piece_bytes(coder: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = map(coder.id_to_piece, range(coder.get_piece_size()))
    return [bytes([int(piece[3:5], 16)]) if coder.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(pieces)]


def walk(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of two tokenizations of the same bytes, given where their tokens end.

    Returns the tokens of each link, then the last tokens of each group, all as positions, for a and for b.
    """
    stops = ends_a[STRETCH - 1:-1:STRETCH]
    near = np.searchsorted(ends_b, stops)
    shared = ends_b[near] == stops
    at_a = np.r_[0, np.arange(STRETCH, len(ends_a), STRETCH)[shared]]
    at_b = np.r_[0, near[shared] + 1]
    stop = np.r_[stops[shared], ends_a[-1]]
    linked_a, linked_b, last_a, last_b = [], [], [], []
    while len(at_a):
        linked_a.append(at_a)
        linked_b.append(at_b)
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        together = end_a == end_b
        last_a.append(at_a[together])
        last_b.append(at_b[together])
        going = ~together | (end_a < stop)
        at_a, at_b, stop = (at_a + (end_a <= end_b))[going], (at_b + (end_b <= end_a))[going], stop[going]
    return np.concatenate(linked_a), np.concatenate(linked_b), np.sort(np.concatenate(last_a)), np.sort(np.concatenate(last_b))


@dataclass
class Linked:
    """The tokens, groups and links of several texts; groups and links are given by where each text's own end."""
    ids: tuple[np.ndarray, np.ndarray]
    group_ends: tuple[np.ndarray, np.ndarray]
    groups_until: np.ndarray
    links: tuple[np.ndarray, np.ndarray, np.ndarray]
    links_until: np.ndarray


class Linker:
    """Reads texts with both tokenizers and links their tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.a = tiktoken.Encoding("a", pat_str=PIECES.format(letter=LETTER, number=NUMBER, space=r"\s"), mergeable_ranks=ranks, special_tokens={})
        self.slow_a = ByteBpe(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = piece_bytes(self.b)
        self.size_a, self.size_b = np.zeros(max(ranks.values()) + 1, np.int64), np.array([*map(len, self.bytes_b)])
        self.size_a[[*ranks.values()]] = [*map(len, ranks)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both tokenizers, unless there are none or the model changes the text."""
        own = self.b.encode(text, num_threads=1) if text else []
        text = " " + text
        if not own or b"".join(map(self.bytes_b.__getitem__, own)) != text.encode():
            return None
        other = self.slow_a.encode(text) if len(text) > LONG_TEXT else self.a.encode_to_numpy(text, disallowed_special=())
        return np.asarray(other, np.int32), np.array(own, np.int32)

    def link(self, texts: list[str]) -> Linked:
        none = np.empty(0, np.int32)
        read = [self.tokens(text) or (none, none) for text in texts]
        ids_a, ids_b = (np.concatenate(side) for side in zip(*read))
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        link_a, link_b, last_a, last_b = walk(ends_a, ends_b) if len(ids_a) else (none,) * 4
        until = np.cumsum([len(tokens) for tokens, _ in read])
        # A text's links are counted together: its number, then both ids, make one key.
        keys = (np.searchsorted(until, link_a, side="right") * len(self.size_a) + ids_a[link_a]) * len(self.size_b) + ids_b[link_b]
        keys, times = np.unique(keys, return_counts=True)
        keys, key_b = np.divmod(keys, len(self.size_b))
        owner, key_a = np.divmod(keys, len(self.size_a))
        return Linked((ids_a, ids_b), (last_a + 1, last_b + 1), np.searchsorted(last_a, until), (key_a, key_b, times),
                      np.searchsorted(owner, np.arange(len(texts)), side="right"))


def lists(kind: pa.DataType, ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values, type=kind)


def link_lists(kind: pa.DataType, found: Linked) -> pa.Array:
    columns = [pa.array(values, pa.int32()) for values in found.links]
    return lists(kind, found.links_until, pa.StructArray.from_arrays(columns, fields=list(kind.value_type)))


def group_texts(found: Linked, names: tuple[np.ndarray, np.ndarray]) -> Iterator[bytes]:
    """The groups of each text in writing: ids of ``a``, a bar and ids of ``b``, with commas between ids and semicolons between groups.

    ``names`` holds the ids in writing for either side, first as they stand within a group, then as they end one.
    """
    ends_a, ends_b = found.group_ends
    written = np.empty(sum(map(len, found.ids)), object)
    # A group's own tokens stand behind all tokens of earlier groups, those of b also behind the group's a.
    for ids, ends, ahead, name in zip(found.ids, found.group_ends, (np.r_[0, ends_b][:-1], ends_a), names):
        closing = np.zeros(len(ids), np.int64)
        closing[ends - 1] = len(name) // 2
        written[np.arange(len(ids)) + np.repeat(ahead, np.diff(ends, prepend=0))] = name[ids + closing]
    groups = np.r_[0, found.groups_until]
    tokens = np.r_[0, ends_a + ends_b][groups].tolist()
    for start, end in zip(tokens, tokens[1:]):
        yield b"".join(written[start:end].tolist())[:-1]


def column(returns: str, byte_level: str, pieces: str, pack: Callable[[Linker, pa.DataType], Callable[[Linked], list[pa.Array]]]) -> Callable[[Column], Column]:
    ranks, model = byte_level_ranks(byte_level), Path(pieces).read_bytes()
    schema = StructType.fromDDL(returns)
    kind = to_arrow_type(schema)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        linker = Linker(ranks, model)
        columns = pack(linker, kind)
        for batch in batches:
            for texts in portions(batch):
                yield pa.StructArray.from_arrays(columns(linker.link(texts)), fields=list(kind))

    return F.arrow_udf(read, schema)


def linked(byte_level: str, pieces: str) -> Callable[[Column], Column]:
    """A column function from texts to their groups of tokens and their distinct links with the times that each occurs.

    ``byte_level`` is the JSON file of a byte-level BPE vocabulary, which reads a
    space before the text, and ``pieces`` a SentencePiece model, which adds one by
    itself. A null or empty text, and one that the model changes, has neither
    groups nor links.
    """
    def pack(linker: Linker, kind: pa.DataType):
        groups, links = (field.type for field in kind)
        pair = groups.value_type

        def columns(found: Linked) -> list[pa.Array]:
            sides = [lists(side.type, ends, pa.array(ids)) for side, ends, ids in zip(pair, found.group_ends, found.ids)]
            return [lists(groups, found.groups_until, pa.StructArray.from_arrays(sides, fields=list(pair))), link_lists(links, found)]

        return columns

    return column(f"groups array<struct<a: array<int>, b: array<int>>>, {LINKS}", byte_level, pieces, pack)


def digested(byte_level: str, pieces: str) -> Callable[[Column], Column]:
    """As ``linked``, with the numbers of tokens and groups and a digest of the groups in place of the groups."""
    def pack(linker: Linker, kind: pa.DataType):
        names = tuple(np.array([b"%d%c" % (number, mark) for mark in marks for number in range(len(size))], object)
                      for size, marks in ((linker.size_a, b",|"), (linker.size_b, b",;")))

        def columns(found: Linked) -> list[pa.Array]:
            counts = [np.diff(np.r_[0, ends][np.r_[0, found.groups_until]]) for ends in found.group_ends]
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in group_texts(found, names)]
            return [*map(pa.array, (*counts, np.diff(found.groups_until, prepend=0), digests)), link_lists(kind[4].type, found)]

        return columns

    return column(f"n_a long, n_b long, n_groups long, groups_sha256 string, {LINKS}", byte_level, pieces, pack)


def link_documents(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its token groups and links (see ``linked``)."""
    return docs.select(doc_id, linked(byte_level, pieces)(docs[text]).alias("_linked")).select(doc_id, "_linked.*")


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of tokens (``a``, ``b``) is linked in all documents, from rows with ``n`` links each.

    ``best`` marks the pairs that are linked most often among those of their ``b``, ties included.
    """
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # One row for each token of a vocabulary at most.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("_most")))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("_most")).alias("best"))


def alignment_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: its tokens, groups and links, and how common its links are in the whole corpus.

    ``n_best`` counts the links that are the most frequent ones of their ``b`` token,
    and ``count_sum`` adds up the frequencies of all. Repeated rows and rows without an
    id are kept, each with its own figures; documents without tokens have zeros.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "token-links")
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), digested(byte_level, pieces)(docs["text"]).alias("_linked"))
     .select("doc_id", "row", "_linked.*").write.parquet(f"{work}/documents"))
    read = spark.read.parquet(f"{work}/documents")
    links = read.select("row", F.inline("links"))
    link_counts(links).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    # Common pairs stand in most documents, but there are few of them; only links of rarer pairs are shuffled.
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") * COMMON >= total
    common = F.broadcast(counts.where(is_common))
    found = links.join(common, ["a", "b"]).unionByName(
        links.join(common, ["a", "b"], "left_anti").join(counts.where(~is_common), ["a", "b"]))
    sums = found.groupBy("row").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    summed = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_links", "n_best", "count_sum")]
    return read.drop("links").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *summed, "groups_sha256")
