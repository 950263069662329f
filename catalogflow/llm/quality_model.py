"""A quality score from compression: does a text pack better beside good texts or beside bad ones?

For each language, guessed from a text's own common words, two zstandard
dictionaries hold labelled good and bad text. Each chunk of a text is compressed
with both, and the difference in size, as a share of the text, is turned into a
probability by a logistic curve fitted on other labelled texts of that language.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.labelled import fold, labelled_sample
from catalogflow.llm.texts import per_text
from catalogflow.llm.toxicity import COMMON, NOT_WORD

DICTIONARY_BYTES = 128 << 10
CHUNK_BYTES = 4_096
LANGUAGE_OF = {word.encode(): name for name, words in COMMON.items() for word in words.split()}
# A language with fewer labelled texts of either kind is scored like texts in all languages together.
LEAST_TEXTS = 20


def language(text: str) -> str:
    """The language whose common words are most frequent; none if there are no such words."""
    words = text.encode().lower().translate(NOT_WORD).split()
    return max(Counter(map(LANGUAGE_OF.__getitem__, filter(LANGUAGE_OF.__contains__, words))).items(), key=lambda x: (x[1], x[0]), default=("", 0))[0]


def packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def lean(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """How much smaller the text gets beside good text than beside bad, per byte; 0 for an empty text."""
    data = text.encode()
    chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    return sum(len(bad.compress(chunk)) - len(good.compress(chunk)) for chunk in chunks) / max(1, len(data))


@dataclass
class CompressionClassifier:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def scorer(self) -> Callable[[str], float]:
        good, bad = packer(self.good), packer(self.bad)
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.slope * lean(text, good, bad) + self.offset, -30, 30))))


def fit_one(texts: list[str], labels: list[int], dictionary_bytes: int = DICTIONARY_BYTES) -> CompressionClassifier:
    """Even texts fill the dictionaries, odd ones the curve.

    Each even text has its middle in a dictionary, all equally long, so that no text is left out.

    Without labelled texts of both kinds every score is the share of good ones (0.5 if there are none).
    """
    def dictionary(label: int) -> bytes:
        own = [text.encode() for text, known in list(zip(texts, labels))[::2] if known == label]
        size = dictionary_bytes // max(1, len(own))
        return b"\n".join(data[max(0, (len(data) - size) // 2):][:size] for data in own).ljust(8)

    good, bad = dictionary(1), dictionary(0)
    y = np.array(labels[1::2], float)
    packer_good, packer_bad = packer(good), packer(bad)
    x = np.array([lean(text, packer_good, packer_bad) for text in texts[1::2]])
    share = (y.sum() + 1) / (len(y) + 2)
    slope, offset = 0.0, float(np.log(share / (1 - share)))
    if 0 < y.sum() < len(y):
        scale = x.std() or 1.0
        z = np.stack([x / scale, np.ones_like(x)], axis=1)
        # Both kinds weigh the same; a small penalty keeps the curve finite when they can be told apart.
        weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope_of = z.T @ (weight * (p - y)) + 0.1 * w
            w -= np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), slope_of)
        slope, offset = float(w[0] / scale), float(w[1])
    return CompressionClassifier(good, bad, slope, offset)


def fit(texts: list[str], labels: list[int], dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, CompressionClassifier]:
    """A classifier for each language with enough labelled texts, and one under "" for all others."""
    spoken = list(map(language, texts))
    models = {"": fit_one(texts, labels, dictionary_bytes)}
    for name in COMMON:
        own = [(text, label) for text, label, said in zip(texts, labels, spoken) if said == name]
        good = sum(label for _, label in own)
        if min(good, len(own) - good) >= LEAST_TEXTS:
            # Good and bad texts take turns, so that dictionaries and curve get half of each.
            own = sorted(enumerate(own), key=lambda x: (x[1][1], x[0]))
            models[name] = fit_one(*zip(*(pair for _, pair in own)), dictionary_bytes)
    return models


def scorer(models: dict[str, CompressionClassifier]) -> Callable[[str], float]:
    score = {name: model.scorer() for name, model in models.items()}
    return lambda text: score.get(language(text), score[""])(text)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                  per_class: int = 2_000, dictionary_bytes: int = DICTIONARY_BYTES, threshold: float = 0.7) -> DataFrame:
    """One row per document with a quality score from its text alone, and whether its label was held out from fitting.

    The fit uses up to ``per_class`` labelled texts of each kind, and parts of them
    that fill dictionaries of ``dictionary_bytes``. Empty and null texts get the score
    of a text that leans to neither side.
    """
    models = fit(*labelled_sample(docs, labels, "quality", folds, held_out, per_class), dictionary_bytes)

    def start():
        score = scorer(models)
        return lambda text: (score(text),)

    score: Column = per_text("score double", start)(docs["text"])["score"]
    return docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
