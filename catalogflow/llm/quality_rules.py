"""Quality rules: compression bands over whole documents and fixed chunks.

Repetitive text compresses too well and random text hardly at all. How well
clean prose compresses depends on its length, so each length has its own band.
"""

from collections.abc import Callable, Sequence

import zstandard
from pyspark.sql import Column, DataFrame

from catalogflow.llm.texts import WHITE_SPACE, per_text

SYMBOLS = b"#*$%&|<>"

# From so many bytes on, a text's compressed share of its size must lie between these two.
BANDS = ((0, 0.0, 10.0), (300, 0.48, 0.90), (1_000, 0.44, 0.80), (4_000, 0.40, 0.75), (20_000, 0.36, 0.72), (100_000, 0.28, 0.70))
CHUNK_BYTES = 4_096
# From so many bytes on, this share of a text's chunks may lie outside the band of their length: long texts may hold a table or a list.
BAD_CHUNKS = ((0, 0.0), (40_000, 0.1))

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, compressed_share double, bad_chunk_share double")


def repeated_window_words(words: Sequence[bytes]) -> int:
    """How many words stand in a 3-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, again = set(), set()
    for window in windows:
        (again if window in seen else seen).add(window)
    count = covered = 0
    for at, window in enumerate(windows):
        if window in again:
            count += at + 3 - max(at, covered)
            covered = at + 3
    return count


def allowed_bad_chunks(size: int, limits: Sequence[tuple[int, float]]) -> float:
    return max(limit for limit in limits if limit[0] <= size)[1]


def in_band(size: int, share: float, bands: Sequence[tuple[int, float, float]]) -> bool:
    _, low, high = max(band for band in bands if band[0] <= size)
    return low <= share <= high


def judge(bands: Sequence[tuple[int, float, float]] = BANDS, chunk_bytes: int = CHUNK_BYTES,
          bad_chunks: Sequence[tuple[int, float]] = BAD_CHUNKS) -> Callable[[Column], Column]:
    """A column function that measures a text and decides whether to keep it.

    Fewer than 50 words, or over half the words in repeated 3-word windows,
    reject a text at once (so do empty and null texts, which have no words).
    Otherwise the compressed share of the whole text and of its chunks
    decide, by the band of their length.
    """
    def start():
        packer = zstandard.ZstdCompressor(level=3)

        def one(text: str):
            data = text.encode()
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.strip()]
            repeated = repeated_window_words(words)
            failed = len(words) < 50 or 100 * repeated > 50 * len(words)
            share = len(packer.compress(data)) / max(1, len(data))
            chunks = [data[at:at + chunk_bytes] for at in range(0, len(data), chunk_bytes)]
            bad = sum(not in_band(len(chunk), len(packer.compress(chunk)) / len(chunk), bands) for chunk in chunks) / max(1, len(chunks))
            kept = not failed and in_band(len(data), share, bands) and bad <= allowed_bad_chunks(len(data), bad_chunks)
            return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
                    len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                    repeated, failed, kept, share, bad)

        return one

    return per_text(FIELDS, start)


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its measures and verdict; repeated rows are judged each."""
    return docs.select(doc_id, judge()(docs[text]).alias("judged")).select(doc_id, "judged.*")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their columns as they were."""
    return docs.where(judge()(docs[text])["kept"])
