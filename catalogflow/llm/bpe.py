"""BPE encoding by speculation: propose tokens greedily, verify them, merge exactly only where they fail.

Merging pairs step by step is the slow part of BPE. Here the longest known
tokens are proposed from left to right. A word's proposal is its true encoding
if each pair of neighbours, merged from scratch, comes out as just that pair; so
all distinct pairs of a batch are tested at once, and only words with a failing
pair are merged step by step.
"""

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from catalogflow.llm.texts import per_portion

# In texts of these characters alone, normalising is lower-casing and the pattern
# below splits as the tokenizer's own does; its own parts handle all other texts.
PLAIN = re.compile("[\t\n\r -~\xa1-įı-ſ]*")
LETTER, NUMBER = "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"
PLAIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^\\s{LETTER}{NUMBER}]+")

# Encoded words are remembered up to this number; then a task starts afresh.
REMEMBERED = 200_000
LONG_WORD = 100


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class WordBpe:
    """Encodes and decodes with a word-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        model = parts["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {number: token for token, number in self.ids.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.reach: dict[str, int] = {}
        for token in self.ids:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 0))
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens |= {number: token for token, number in self.special.items()}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.full = Tokenizer.from_str(spec)
        self.letters = byte_letters()
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text, normalised; specials are not looked for."""
        if PLAIN.fullmatch(text):
            return PLAIN_WORDS.findall(text.lower())
        to_byte = {letter: byte for byte, letter in enumerate(self.letters)}
        pieces = self.full.pre_tokenizer.pre_tokenize_str(self.full.normalizer.normalize_str(text))
        return [bytes(map(to_byte.__getitem__, piece)).decode() for piece, _ in pieces]

    def symbols(self, word: str) -> list[str]:
        parts = [self.letters[byte] for byte in word.encode()]
        parts[-1] += self.end
        return parts

    def merge(self, parts: list[str]) -> list[str]:
        """Exact BPE: merge the pair of the lowest rank, leftmost first, until none is left."""
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        parts, find, none = list(parts), self.ranks.get, len(self.ranks)
        ranks = [find(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < none:
            at = ranks.index(low)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = find((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = find((parts[at], parts[at + 1]), none)
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """The same with a heap of pairs, as a search of all pairs for each merge would take too long."""
        parts, after = list(parts), list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(self.ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if not parts[at] or right >= len(parts) or self.ranks.get((parts[at], parts[right])) != rank:
                continue
            parts[at] += parts[right]
            parts[right] = ""
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(parts) and (new := self.ranks.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(heap, (new, left))
        return [part for part in parts if part]

    def propose(self, word: str) -> list[int]:
        """The longest known token at each place, from left to right."""
        line, out, at = "".join(map(self.letters.__getitem__, word.encode())), [], 0
        ids, size = self.ids, len(line)
        while at < size:
            reach = self.reach.get(line[at:at + 2], 1)
            if size - at <= reach and (found := ids.get(line[at:] + self.end)) is not None:
                out.append(found)
                break
            # A token that isn't at the end must leave at least one letter.
            stop = min(size - 1, at + reach)
            while (found := ids.get(line[at:stop])) is None:
                stop -= 1
            out.append(found)
            at = stop
        return out

    def agrees(self, pair: int) -> bool:
        """Whether merging two neighbours from scratch gives them back; a negative right side means the token alone."""
        if (known := self.pairs.get(pair)) is None:
            tokens = [self.tokens[pair >> 32]] + ([self.tokens[pair & 0x7FFFFFFF]] if not pair >> 31 & 1 else [])
            parts = []
            for token in tokens:
                ends = bool(self.end) and token.endswith(self.end)
                letters = list(token.removesuffix(self.end) if ends else token)
                letters[-1] += self.end if ends else ""
                parts += letters
            known = self.pairs[pair] = self.merge(parts) == tokens
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that aren't known yet, all together."""
        words = {*words}
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [word for word in words if word not in self.known]
        if not new:
            return
        if len(self.pairs) > REMEMBERED:
            self.pairs = {}
        proposals = [self.propose(word) for word in new]
        counts = np.fromiter(map(len, proposals), np.int64, len(new))
        flat = np.fromiter(chain.from_iterable(proposals), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(new)), counts)
        last = np.r_[owner[1:] != owner[:-1], True]
        # The last token of a word has no right neighbour; it is tested alone if it is the only one.
        right = np.where(last, 1 << 31, np.r_[flat[1:], 0])
        tested = ~last | (counts[owner] == 1)
        pairs, back = np.unique((flat << 32 | right)[tested], return_inverse=True)
        good = np.fromiter(map(self.agrees, pairs.tolist()), bool, len(pairs))[back]
        for at in {*owner[tested][~good].tolist()}:
            proposals[at] = [self.ids[part] for part in self.merge(self.symbols(new[at]))]
        self.known.update(zip(new, map(tuple, proposals)))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each text; the words of all of them are learned together."""
        split: list[list[int | list[str]]] = []
        for text in texts:
            pieces = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
            split.append([self.special[piece] if piece in self.special else self.split(piece) for piece in pieces])
        self.learn(chain.from_iterable(piece for pieces in split for piece in pieces if isinstance(piece, list)))
        for pieces in split:
            out: list[int] = []
            for piece in pieces:
                if isinstance(piece, int):
                    out.append(piece)
                else:
                    out.extend(chain.from_iterable(map(self.known.__getitem__, piece)))
            yield out

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by a space: the vocabulary has no rule to join them otherwise."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encoded(vocabulary: str) -> Callable[[Column], Column]:
    """A column function from texts to a struct with their token ids; ``vocabulary`` is a file on Spark's driver."""
    spec = Path(vocabulary).read_text()

    def start():
        coder = WordBpe(spec)
        return lambda texts: ((ids,) for ids in coder.encode(texts))

    return per_portion("ids array<int>", start)


def digested(vocabulary: str) -> Callable[[Column], Column]:
    """A column function that encodes texts, decodes them again and keeps only counts and digests of both."""
    spec = Path(vocabulary).read_text()

    def start():
        coder = WordBpe(spec)
        numbers = {number: str(number) for number in coder.tokens}

        def many(texts: list[str]):
            for ids in coder.encode(texts):
                line = " ".join(map(numbers.__getitem__, ids))
                yield (len(ids), hashlib.sha256(line.encode()).hexdigest(),
                       hashlib.sha256(coder.decode(ids).encode()).hexdigest())

        return many

    return per_portion("n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def encoding_report(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its token count and digests; empty and null texts have no tokens."""
    return docs.select(doc_id, digested(vocabulary)(docs[text]).alias("coded")).select(doc_id, "coded.*")


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the token ids of its whole text."""
    return docs.select(doc_id, encoded(vocabulary)(docs[text])["ids"].alias("ids"))
