"""Byte-level BPE as a tree reduction: encode the halves of a piece of text, then join them.

Two facts about BPE make the join exact. In an encoding, each pair of neighbouring
tokens, merged from scratch, gives just that pair; and tokens of which all
neighbours pass that test are the encoding. So only the tokens around the seam are
encoded again, in a window that grows until its outer neighbours pass the test:
nothing farther out can change. Decoding joins bytes up the same tree.
"""

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import Column, DataFrame

from catalogflow.llm.texts import per_portion

# How a text is split before encoding; no token crosses these pieces.
LETTER, NUMBER = r"\p{L}", r"\p{N}"
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"

# Texts with characters below this one alone are split by the faster standard library.
COMMON = 0x250
# Pieces of up to so many bytes are leaves of the tree.
LEAF = 16
# Encoded pieces and tested pairs are remembered up to this number; then a task starts afresh.
REMEMBERED = 300_000


def splitter() -> Callable[[str], list[str]]:
    """A function that gives the pieces of a text."""
    whole = regex.compile(PIECES.format(letter=LETTER, number=NUMBER, space=r"\s"))
    members = {name: "".join(re.escape(chr(c)) for c in range(COMMON) if regex.fullmatch(kind, chr(c)))
               for name, kind in (("letter", LETTER), ("number", NUMBER), ("space", r"\s"))}
    common = re.compile(PIECES.format(**members))
    only_common = re.compile(f"[\0-{chr(COMMON - 1)}]*")
    return lambda text: (common if only_common.fullmatch(text) else whole).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a token in Base64 and its id on each line."""
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, Path(path).read_bytes().splitlines())}


class ByteBpe:
    """Encodes and decodes with byte-level tokens whose ids are also their ranks."""

    def __init__(self, ids: dict[bytes, int]) -> None:
        self.ids = ids
        self.tokens = {number: token for token, number in self.ids.items()}
        self.split = splitter()
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Merge the neighbours of the lowest rank, leftmost first, until no two make a token."""
        size, find = len(data), self.ids.get
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := find(data[at:at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = ends[at]
            # A part that was merged away has no end; one that has grown has another.
            if not middle or middle >= size or ends[middle] != end:
                continue
            ends[at], ends[middle] = end, 0
            before[end] = at
            if end < size and (rank := find(data[at:ends[end]])) is not None:
                heapq.heappush(heap, (rank, at, ends[end]))
            if at and (rank := find(data[before[at]:end])) is not None:
                heapq.heappush(heap, (rank, before[at], end))
        out, at = [], 0
        while at < size:
            out.append(self.ids[data[at:ends[at]]])
            at = ends[at]
        return out

    def fit(self, left: int, right: int) -> bool:
        """Whether two neighbours, merged from scratch, give themselves back."""
        if (known := self.pairs.get((left, right))) is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs = {}
            known = self.pairs[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches of bytes from their own encodings."""
        if self.fit(left[-1], right[0]):
            return left + right
        back = ahead = 1
        while True:
            window = self.merge(self.decode(left[-back:] + right[:ahead]))
            starts = back >= len(left) or self.fit(left[-back - 1], window[0])
            stops = ahead >= len(right) or self.fit(window[-1], right[ahead])
            if starts and stops:
                return left[:-back] + window + right[ahead:]
            back, ahead = back * (1 if starts else 2), ahead * (1 if stops else 2)

    def reduce(self, data: bytes) -> list[int]:
        if len(data) <= LEAF:
            return self.merge(data)
        # Halves of a power of two: in a run of one character, tokens then end at the seam.
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def piece(self, text: str) -> tuple[int, ...]:
        data = text.encode()
        # A piece that is a token stays whole, even if no merges lead there.
        return (self.ids[data],) if data in self.ids else tuple(self.reduce(data))

    def encode(self, text: str) -> array:
        """The token ids of a text; strings of special tokens are ordinary text."""
        pieces = self.split(text)
        if len(self.known) > REMEMBERED:
            self.known = {}
        for new in {*pieces}.difference(self.known):
            self.known[new] = self.piece(new)
        return array("i", chain.from_iterable(map(self.known.__getitem__, pieces)))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of the tokens: those of the first half, then those of the second."""
        if len(ids) <= 1 << 12:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encoded(ranks: str) -> Callable[[Column], Column]:
    """A column function from texts to a struct with their token ids; ``ranks`` is a file on Spark's driver."""
    ids = read_ranks(ranks)

    def start():
        coder = ByteBpe(ids)
        return lambda texts: ((coder.encode(text).tolist(),) for text in texts)

    return per_portion("ids array<int>", start)


def digested(ranks: str) -> Callable[[Column], Column]:
    """A column function that encodes texts, decodes them again and keeps only counts and digests of both."""
    ids = read_ranks(ranks)

    def start():
        coder = ByteBpe(ids)

        def many(texts: list[str]) -> Iterator[tuple[int, str, str]]:
            for text in texts:
                tokens = coder.encode(text)
                line = np.asarray(tokens, "<u4").tobytes()
                yield len(tokens), hashlib.sha256(line).hexdigest(), hashlib.sha256(coder.decode(tokens)).hexdigest()

        return many

    return per_portion("n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def encoding_report(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its token count and digests of its ids (32-bit, little-endian) and decoded bytes.

    Empty and null texts have no tokens. Repeated rows and rows without an id are kept, and other columns don't matter.
    """
    return docs.select(doc_id, digested(ranks)(docs[text]).alias("coded")).select(doc_id, "coded.*")


def encode_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the token ids of its whole text; none for an empty or null one."""
    return docs.select(doc_id, encoded(ranks)(docs[text])["ids"].alias("ids"))
