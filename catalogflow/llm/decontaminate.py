"""Benchmark decontamination: find test questions in a corpus, even with other numbers or names in them.

Numbers, names and units become typed placeholders, so that a re-parameterised
question has the same template. Windows of template words are joined by hash.
Each number, name and unit of the question must then stand for one thing in the
document: text that merely has the same shape fails there. Two of them may become
the same, as when 10 and 3 both turn into 5. Names are told by their capitals, so
texts are also compared with names as plain words: a copy in other letter case is
found if it keeps the names, or by the windows between the names if it has others.
"""

from collections.abc import Callable, Collection
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalogflow.llm.texts import per_portion

WORDS = 5
LEAST_SHARE = 0.8
# A window that stands alone on its line of match is no passage.
LEAST_IN_LINE = 3
# Windows between names speak for a question only if they are at least this share of its windows, and so many.
LEAST_BETWEEN_NAMES, FEWEST_BETWEEN_NAMES = 0.3, 5

UNITS = frozenset(b"""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons
pound pounds ounce ounces ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month
months year years dollar dollars euro euros cent cents percent degree degrees mph kmh watt watts volt volts joule joules""".split())
NOT_WORD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
REMEMBERED = 150_000
FILTER_BITS = 24
# Codes up to this one are placeholders.
NUMBER, UNIT, NAME = 3, 5, 7
PLACEHOLDERS = NAME


def template(word: bytes) -> tuple[int, int, int]:
    """The word's codes with numbers, units and names as placeholders, with numbers and units only, and in full.

    Letter case tells names from other words, but is no part of a code.
    """
    folded = word.decode().casefold().encode()
    value = xxh64_intdigest(folded, 1) | PLACEHOLDERS
    if any(48 <= c <= 57 for c in word):
        return NUMBER, NUMBER, value
    if folded in UNITS:
        return UNIT, UNIT, value
    if word[:1].isupper() and not word[1:].isupper() or word[0] == 0xC3 and 0x80 <= word[1] <= 0x9E:
        return NAME, value, value
    return value, value, value


def words_of(text: str) -> list[bytes]:
    """A text's words; a percent sign is the word for it."""
    return text.encode().replace(b"%", b" percent ").translate(NOT_WORD).split()


class WordNumbers(dict[bytes, int]):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def template_windows(wanted: np.ndarray | None, short: Collection[int] = ()) -> Callable[[Column], Column]:
    """A column function that lists a text's windows; ``wanted`` is a bit filter that leaves most others out.

    Every window is listed in two readings: with placeholders for names (0) and
    without them (1), as names can't be told in a text in capitals or lower case.
    A text of fewer words than a window is one window as a whole; one without words has none.
    Short windows, of the sizes in ``short``, are listed once for a text and without
    placeholders (2), as a few words of the same shape stand in many texts. Without a
    filter, only those that are a whole text are listed.
    """
    def start():
        seen = WordNumbers()
        known = np.empty((3, 0), np.uint64)

        def many(texts: list[str]):
            nonlocal known
            if len(seen) > REMEMBERED:
                seen.clear()
                known = known[:, :0]
            numbered = [np.fromiter(map(seen.__getitem__, words_of(text)), np.int32) for text in texts]
            new = islice(seen, known.shape[1], None)
            known = np.hstack([known, np.array(list(map(template, new)), np.uint64).reshape(-1, 3).T])
            sizes = np.array(list(map(len, numbered)))
            ends = np.cumsum(sizes)
            numbers = np.concatenate(numbered)
            codes = [column[numbers] for column in known]
            left = np.repeat(ends, sizes) - np.arange(len(numbers))
            listed = [[] for _ in texts]

            def add(reading: int, size: int, starts: np.ndarray) -> None:
                hashes = np.full(len(starts), 8 * reading + size, np.uint64)
                for k in range(size):
                    hashes = (hashes ^ codes[reading][starts + k]) * np.uint64(0x9E3779B97F4A7C15)
                    hashes ^= hashes >> np.uint64(29)
                if wanted is not None:
                    bits = hashes >> np.uint64(64 - FILTER_BITS)
                    hits = np.flatnonzero(wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)
                    hashes, starts = hashes[hits], starts[hits]
                owners = np.searchsorted(ends, starts, "right")
                if reading == 2:
                    first = np.unique(np.stack([owners, hashes.view(np.int64)]), axis=1, return_index=True)[1]
                    hashes, starts, owners = hashes[first], starts[first], owners[first]
                for h, at, owner in zip(hashes.view(np.int64).tolist(), starts.tolist(), owners.tolist()):
                    typed, full = codes[reading][at:at + size], codes[2][at:at + size]
                    slots = np.where(typed <= PLACEHOLDERS, full, 0).view(np.int64).tolist()
                    listed[owner].append({"hash": h, "reading": reading, "at": at - int(ends[owner] - sizes[owner]), "slots": slots,
                                          "named": bool((codes[0][at:at + size] == NAME).any())})

            whole = {size: (ends - size)[sizes == size] for size in range(1, WORDS)}
            for reading in (0, 1):
                add(reading, WORDS, np.flatnonzero(left >= WORDS))
                for size, starts in whole.items():
                    add(reading, size, starts)
            for size, starts in whole.items():
                if wanted is None:
                    add(2, size, starts)
                elif size in short:
                    add(2, size, np.flatnonzero(left >= size))
            return [(max(size - WORDS + 1, min(size, 1)), windows) for size, windows in zip(sizes.tolist(), listed)]

        return many

    return per_portion("n_windows long, windows array<struct<hash: long, reading: int, at: long, slots: array<long>, named: boolean>>", start)


def bit_filter(windows: DataFrame) -> np.ndarray:
    """Which leading bits the hashes have; of one fixed size, however many windows there are."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = windows.groupBy(F.shiftright(bit, 5).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 31 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    for row in words.collect():
        out[row["place"]] = row["bits"]
    return out.view(np.uint8)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document and question that it holds, with the share of the question's windows found.

    ``n_windows`` counts the windows compared: all, or those between names.
    Documents without a leak, and null or empty texts, have no row. Repeated rows
    are one document; rows without an id are told apart by their text.
    """
    items = benchmark.select("item_id", template_windows(None)(benchmark["text"]).alias("w"))
    between = F.size(F.filter("w.windows", lambda w: (w["reading"] == 1) & ~w["named"]))
    items = items.select("item_id", F.col("w.n_windows").alias("n_windows"), between.alias("n_between"), F.explode("w.windows").alias("i")).select(
        "item_id", "n_windows", "n_between", F.col("i.hash").alias("hash"), F.col("i.reading").alias("reading"), F.col("i.at").alias("item_at"),
        F.col("i.slots").alias("item_slots"), F.col("i.named").alias("named")).distinct()
    short = [row["size"] for row in items.where("reading = 2").select(F.size("item_slots").alias("size")).distinct().collect()]
    hits = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), template_windows(bit_filter(items), short)(docs["text"])["windows"].alias("w"))
    hits = hits.select("doc_id", "text_hash", F.explode("w").alias("d")).select(
        "doc_id", "text_hash", F.col("d.hash").alias("hash"), F.col("d.at").alias("doc_at"), F.col("d.slots").alias("doc_slots"))
    pairs = F.filter(F.arrays_zip("item_slots", "doc_slots"), lambda p: p["item_slots"] != 0)
    question = ["doc_id", "text_hash", "item_id", "n_windows", "n_between"]
    lines = hits.join(items, "hash").groupBy(*question, "reading", (F.col("doc_at") - F.col("item_at")).alias("line")).agg(
        F.collect_set("item_at").alias("found"), F.collect_set(F.when(F.col("named"), F.col("item_at"))).alias("with_names"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
    consistent = F.size(F.array_distinct("slots.item_slots")) == F.size("slots")
    passage = consistent & (F.size("found") >= F.least(F.lit(LEAST_IN_LINE), "n_windows"))

    def number_of(places: Column, lines: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(F.when(lines, places)))))

    def outcome(reading: int, found: Column, n_windows: Column) -> Column:
        own = passage & (F.col("reading") == reading)
        n_found = number_of(found, own)
        return F.struct((n_found / n_windows).alias("share"), n_found.alias("n_found"), n_windows.alias("n_windows"),
                        F.max(F.when(own, F.size("slots"))).alias("n_slots"))

    enough = F.col("n_between") >= F.greatest(F.lit(FEWEST_BETWEEN_NAMES), LEAST_BETWEEN_NAMES * F.col("n_windows"))
    # Where a document shows names in the question's places, they must be consistent.
    hidden = 4 * number_of(F.col("with_names"), F.col("reading") == 0) < F.col("n_windows") - F.col("n_between")
    best = F.greatest(*(outcome(reading, F.col("found"), F.col("n_windows")) for reading in (0, 1, 2)),
                      F.when(enough & hidden, outcome(1, F.array_except("found", "with_names"), F.col("n_between"))))
    return (lines.groupBy(*question).agg(best.alias("best"))
            .select("doc_id", "item_id", "best.share", "best.n_found", "best.n_windows", "best.n_slots", "text_hash")
            .where(F.col("share") >= least_share))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents that hold no question of the benchmark, as they were."""
    leaks = benchmark_leaks(docs, benchmark, least_share).select(
        F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col("_leak_id")) & (F.xxhash64(docs["text"]) == F.col("_leak_hash")), "left_anti")
