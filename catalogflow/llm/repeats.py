"""Suffix deduplication: cut every passage of 100 bytes or more that already stood earlier in the corpus.

Suffixes are sorted into buckets by their first bytes. Buckets are refined by the
bucket identifiers of later offsets, ``bucket(p, 2n) = (bucket(p, n), bucket(p + n, n))``,
until an identifier stands for a whole string; identifiers are hashes, so that
each task can name buckets alone and equal strings still meet.

Not every suffix needs to travel. Each 100-byte string is led by the smallest
32-byte bucket inside it, and equal strings by equal ones. Neighbouring strings
mostly share their leader, so one row stands for about 35 of them:

1. Runs of strings with one leader are compared as a whole. A run that stood
   earlier is cut; one whose leader is unique is done.
2. Where runs share a leader but differ, passages may begin or end. Such a run is
   split into groups of strings by their distance from the leader. The longer
   part that all strings of a group share is its new bucket.
3. Only where groups still share a bucket but differ are single strings compared.

Each task drops repeats among its own rows before they are shuffled, so a passage
that a third of all documents hold is one row for each ``ROWS_HELD`` rows of a task.
Where such rows meet again, a bucket is settled piece by piece, so memory stays bounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, LEADER = 100, 32
# Strings whose distances from the leader differ by less than this form a group.
GROUP = 12
PORTION = 1 << 20
# A task holds about so many rows before it drops repeats among them.
ROWS_HELD = 1 << 19
NO_ID = -(1 << 63)

# A place is one number that sorts by start: start (30 bits), size (31 bits), what it is (2 bits).
SINGLE, SEEN, OPEN, CUT = range(4)
ROWS = "bucket long, string long, doc long, place long"
CONSTANTS = ((0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9), (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def place(start: np.ndarray, size: np.ndarray | int, kind: int) -> np.ndarray:
    return start.astype(np.int64) << 33 | np.asarray(size, np.int64) << 2 | kind


def paired(bucket: np.ndarray, later: np.ndarray, family: int = 0) -> np.ndarray:
    """The identifier of each pair of a bucket and the bucket at a later offset."""
    first, second = (np.uint64(c) for c in CONSTANTS[family])
    out = bucket * first
    out ^= out >> np.uint64(32)
    out += later
    out *= second
    out ^= out >> np.uint64(29)
    return out


def buckets(data: np.ndarray, family: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the leader-sized and of the full strings at each offset of at least ``LENGTH`` bytes."""
    data = np.ascontiguousarray(data)
    now, size = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)), 8
    short = None
    while size < LENGTH:
        step = min(size, LENGTH - size)
        now, size = paired(now[:-step], now[step:], family), size + step
        short = now if size == LEADER else short
    return short, now


def leaders(short: np.ndarray) -> np.ndarray:
    """For each full string the offset of its smallest short bucket, the leftmost among equals."""
    bits = np.uint64(PORTION.bit_length() + 1)
    low = (short >> bits << bits) | np.arange(len(short), dtype=np.uint64)
    width, wanted = 1, LENGTH - LEADER + 1
    while width < wanted:
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return (low & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def run_name(full: np.ndarray, first: np.ndarray, last: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """The identifier of a whole run: its two ends together cover it."""
    return paired(full[first], full[last] + (last - first << 8 | leader - first).astype(np.uint64))


def batch_of(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.astype(np.int64, copy=False)) for c in columns], names=["bucket", "string", "doc", "place"])


def passed_on(doc: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows that need no comparing are dealt out by document and place."""
    return (doc * 31 + where) * -7046029254386353131, np.zeros_like(doc), doc, where


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that touch or overlap within a document, joined."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])]
    first = np.flatnonzero(new)
    return doc[first], start[first], np.maximum.reduceat(end, first)


def compare(bucket: np.ndarray, string: np.ndarray, doc: np.ndarray, where: np.ndarray, final: bool) -> Iterator[pa.RecordBatch]:
    """Sort rows into buckets and strings; cut what stood earlier and open what shares a bucket but not a string.

    While more rows may come (not ``final``), what is left to compare is handed on.
    """
    if not len(bucket):
        return
    order = np.lexsort((where, doc, string, bucket))
    bucket, string, doc, where = bucket[order], string[order], doc[order], where[order]
    kind, start, size = where & 3, where >> 33, where >> 2 & 0x7FFFFFFF
    new_bucket = np.r_[True, bucket[1:] != bucket[:-1]]
    new_string = new_bucket | np.r_[True, string[1:] != string[:-1]]
    first = np.maximum.accumulate(np.where(new_string, np.arange(len(doc)), 0))
    # A row repeated as it is, from a repeated document, is no earlier than itself.
    repeated = (doc != doc[first]) | (start != start[first])
    known = kind == SEEN
    cut = repeated & ~known & ~known[first]
    heads = np.flatnonzero(new_bucket)
    of = np.cumsum(new_bucket) - 1
    several = (np.add.reduceat(new_string.astype(np.int64), heads) > 1) | np.maximum.reduceat(known.astype(np.int64), heads).astype(bool)
    opened = several[of] & ~cut & ~known
    end = start + size - 1 + LENGTH
    d, s, e = merged(doc[cut], start[cut], end[cut])
    yield batch_of(*passed_on(d, place(s, e - s, CUT)))
    yield batch_of(*passed_on(doc[opened], place(start[opened], size[opened], OPEN)))
    if not final:
        rest = ~several[of] & ~cut
        yield batch_of(bucket[rest], string[rest], doc[rest], where[rest])
        # One row tells the other tasks that a bucket has opened.
        told = heads[several]
        yield batch_of(bucket[told], string[told], doc[told], place(start[told], size[told], SEEN))


def combined(rows_of):
    """As ``rows_of``, but the rows of many portions are compared with each other before they leave the task."""
    def settle(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in range(4)]
        ready = (columns[3] & 3) >= OPEN
        yield batch_of(*(c[ready] for c in columns))
        yield from compare(*(c[~ready] for c in columns), final=False)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in rows_of(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= ROWS_HELD:
                yield from settle(held)
                held, size = [], 0
        if held:
            yield from settle(held)

    return read


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads documents ``(doc, text)`` and gives the runs of strings that share a leader."""
    for batch in batches:
        docs, texts = batch.column(0).to_numpy(), batch.column(1)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for at in range(int(offsets[0]) if len(offsets) else 0, int(offsets[-1]) - LENGTH + 1 if len(offsets) else 0, PORTION):
            piece = data[at:min(at + PORTION + LENGTH - 1, offsets[-1])]
            if len(piece) < LENGTH:
                continue
            short, full = buckets(piece)
            leader = leaders(short)
            inside = np.ones(len(full), bool)
            for end in offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, at + len(piece), "left")] - at:
                inside[max(0, end - LENGTH + 1):end] = False
            breaks = np.r_[True, (leader[1:] != leader[:-1]) | (inside[1:] != inside[:-1])]
            first = np.flatnonzero(breaks)
            last = np.r_[first[1:], len(full)] - 1
            first, last = first[inside[first]], last[inside[first]]
            own = np.searchsorted(offsets, at + first, "right") - 1
            size = last - first + 1
            yield from compare(short[leader[first]].view(np.int64), run_name(full, first, last, leader[first]).view(np.int64),
                               docs[own], place(at + first - offsets[own], size, SINGLE), final=False)


def compare_sorted(strings: bool):
    """Reads rows sorted by bucket and settles them; ``strings`` are cut or stay, none opens.

    Whole buckets are settled at once. Of a bucket with more than ``ROWS_HELD`` rows only those
    stay in memory that later rows must be compared with.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def settle(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            ready = (columns[3] & 3) >= OPEN
            yield batch_of(*(c[ready] for c in columns))
            for batch in compare(*(c[~ready] for c in columns), final=True):
                yield batch if not strings else batch.filter(pa.array((batch.column(3).to_numpy() & 3) == CUT))

        def reduce(columns: list[np.ndarray]) -> tuple[list[pa.RecordBatch], list[np.ndarray]]:
            """What is settled in the first rows of a bucket, and the rows that stand for them."""
            ready = (columns[3] & 3) >= OPEN
            done, rest = [batch_of(*(c[ready] for c in columns))], [c[~ready] for c in columns]
            if strings:
                new = np.r_[True, rest[1][1:] != rest[1][:-1]][:len(rest[1])]
                # The last string may go on; its first row stays for the rows to come.
                last = np.flatnonzero(new)[-1:]
                done += [b.filter(pa.array((b.column(3).to_numpy() & 3) == CUT)) for b in compare(*rest, final=True)]
                return done, [c[last] for c in rest]
            stays = []
            for batch in compare(*rest, final=False):
                open_or_cut = (batch.column(3).to_numpy() & 3) >= OPEN
                done.append(batch.filter(pa.array(open_or_cut)))
                stays.append([c.to_numpy()[~open_or_cut] for c in batch.columns])
            return done, [np.concatenate(c) for c in zip(*stays)] if stays else rest

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy() for c in batch.columns]
            other = np.flatnonzero(columns[0] != columns[0][-1])
            cut = other[-1] + 1 if len(other) else 0
            if waiting and (cut or waiting[-1][0][-1] != columns[0][0]):
                yield from settle([np.concatenate(c) for c in zip(*waiting, [c[:cut] for c in columns])])
                waiting, size = [], 0
            elif cut:
                yield from settle([c[:cut] for c in columns])
            waiting.append([c[cut:] for c in columns])
            size += len(waiting[-1][0])
            if size > ROWS_HELD:
                done, left = reduce([np.concatenate(c) for c in zip(*waiting)])
                yield from done
                waiting, size = [left] if len(left[0]) else [], len(left[0])
        if waiting:
            yield from settle([np.concatenate(c) for c in zip(*waiting)])

    return read


def groups_of(piece: np.ndarray, head: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The groups of each run; runs begin at ``head`` in ``piece`` and at ``start`` in their document."""
    short, full = buckets(piece)
    led = leaders(short)
    leader, last = led[head], led[head + size - 1]
    # Two texts with one id share their places; a run only counts in the text that has it.
    own = leader == last
    leader, head, doc, start, size = leader[own], head[own], doc[own], start[own], size[own]
    most = leader - head
    low, high = (most - size + 1) // GROUP, most // GROUP
    count = high - low + 1
    run = np.repeat(np.arange(len(head)), count)
    group = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + low[run]
    leader, head = leader[run], head[run]
    first = leader - np.minimum(group * GROUP + GROUP - 1, most[run])
    last = leader - np.maximum(group * GROUP, (most - size + 1)[run])
    # Three short strings cover the part that all strings of a group share.
    common, rest = leader - group * GROUP, LENGTH - GROUP + 1 - LEADER
    bucket = paired(paired(short[common], short[common + rest // 2]), short[common + rest] + group.astype(np.uint64))
    yield from compare(bucket.view(np.int64), run_name(full, first, last, leader).view(np.int64), doc[run],
                       place(start[run] + first - head, last - first + 1, SINGLE), final=False)


def strings_of(piece: np.ndarray, head: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The single strings of each group, named twice over so that no two share a name by chance."""
    run = np.repeat(np.arange(len(head)), size)
    step = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    first, second = (buckets(piece, family)[1][head[run] + step].view(np.int64) for family in (0, 1))
    doc, at = doc[run], start[run] + step
    order = np.lexsort((at, doc, second, first))
    first, second, doc, at = first[order], second[order], doc[order], at[order]
    again = np.r_[False, (first[1:] == first[:-1]) & (second[1:] == second[:-1])]
    original = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
    cut = again & ((doc != doc[original]) | (at != at[original]))
    d, s, e = merged(doc[cut], at[cut], at[cut] + LENGTH)
    yield batch_of(*passed_on(d, place(s, e - s, CUT)))
    yield batch_of(first[~again], second[~again], doc[~again], place(at[~again], 1, SINGLE))


def opened(split):
    """Reads documents with their places and splits the open ones; cut places are handed on."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, lists = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            where, own = lists.flatten().to_numpy(), np.repeat(np.arange(len(docs)), counts)
            done = (where & 3) == CUT
            yield batch_of(*passed_on(docs[own[done]], where[done]))
            where, own = where[~done], own[~done]
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            start, size = where >> 33, where >> 2 & 0x7FFFFFFF
            fits = offsets[own] + start + size + LENGTH - 1 <= offsets[own + 1]
            own, start, size = own[fits], start[fits], size[fits]
            length = size + LENGTH - 1
            total = np.r_[0, np.cumsum(length)]
            edges = np.searchsorted(total, np.arange(0, total[-1] + PORTION, PORTION))
            for a, b in zip(edges[:-1], np.minimum(edges[1:], len(own))):
                if a < b:
                    head = total[a:b] - total[a]
                    inner = np.arange(total[b] - total[a]) - np.repeat(head, length[a:b])
                    piece = data[np.repeat(offsets[own[a:b]] + start[a:b], length[a:b]) + inner]
                    yield from split(piece, head, docs[own[a:b]], start[a:b], size[a:b])

    return read


def repeated_places(docs: DataFrame) -> DataFrame:
    """``(doc, places)``: where each document of ``(doc, text)`` repeats 100 bytes or more that stood earlier."""
    def met(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket", "string", "doc", "place")

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc").agg(F.collect_list("place").alias("places"))

    def split(rows: DataFrame, how) -> DataFrame:
        places = docs.join(by_document(rows), "doc", "left").select("doc", "text", "places")
        return met(places.mapInArrow(how, ROWS))

    runs = met(docs.mapInArrow(combined(find_runs), ROWS)).mapInArrow(compare_sorted(strings=False), ROWS)
    groups = split(runs, combined(opened(groups_of))).mapInArrow(compare_sorted(strings=False), ROWS)
    return by_document(split(groups, opened(strings_of)).mapInArrow(compare_sorted(strings=True), ROWS))


def cut_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, places in zip(batch.column(1), batch.column(2)):
            text, kept, spans, at = text.as_py(), [], [], 0
            where = np.sort(places.values.to_numpy()) if places.is_valid else ()
            for start, size in ((int(p) >> 33, int(p) >> 2 & 0x7FFFFFFF) for p in where):
                end = min(start + size, len(text))
                if start >= end:
                    continue
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            for start, end in spans:
                kept.append(text[at:start])
                at = end
            out.append((b"".join([*kept, text[at:]]), spans))
        yield pa.record_batch([batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()),
                               pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.list_(pa.list_(pa.int64())))],
                              names=["doc", "n_bytes", "kept", "spans"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the bytes that are left (``kept``) and the removed ``spans``.

    Earlier means a smaller id, or an earlier start in the same document; a
    missing id comes before all others. Null texts count as empty. Rows that
    repeat an id are the same document: if their texts differ, what repeats in
    one of them is cut from all.
    """
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    cut = (plain.join(repeated_places(plain), "doc", "left").select("doc", "text", "places")
           .mapInArrow(cut_places, "doc long, n_bytes long, kept binary, spans array<array<long>>"))
    return cut.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "kept", "spans")
