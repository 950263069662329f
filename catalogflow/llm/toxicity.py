"""A convolutional text classifier for toxicity, trained in numpy.

Each word and its first letters, which the forms of a word share, are hashed
into an embedding table, and the two entries are added; filters over one, two and three words
slide over the whole text, and each filter's highest answer enters a logistic
score. How sure the model must be is calibrated for each language, guessed from
a text's own common words.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.labelled import fold, labelled_rows
from catalogflow.llm.staging import settled
from catalogflow.llm.texts import per_text

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
STEM_BYTES = 4
EPOCHS, RATE = 4, 0.05
NOT_WORD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Common short words that tell languages apart.
COMMON = {
    "en": "the of and to is that with", "fr": "le les et des que est dans",
    "de": "der die und das ist nicht mit", "es": "el los que las por una con",
}
LEAST_TO_CALIBRATE = 20
# Texts that one task trains on, and pieces in which weights are averaged.
TEXTS_IN_TASK, PIECES = 4_000, 32


def word_buckets(text: str) -> np.ndarray:
    """A row for each word: the bucket of the whole word in the lower half, of its beginning in the upper half."""
    words = text.encode().lower().translate(NOT_WORD).split()
    whole = np.fromiter(map(crc32, words), np.int64, len(words)) % (BUCKETS // 2)
    stems = np.fromiter((crc32(word[:STEM_BYTES]) for word in words), np.int64, len(words)) % (BUCKETS // 2)
    return np.stack([whole, stems + BUCKETS // 2], axis=1)


def packed_words(text: str) -> bytes:
    """The buckets of a text's words in less room than the text."""
    return compress(word_buckets(text).astype("<u2").tobytes(), 1)


def unpacked_words(packed: bytes) -> np.ndarray:
    return np.frombuffer(decompress(packed), "<u2").astype(np.int64).reshape(-1, 2)


# For each bucket of a whole word, how many common words of each language are in it.
COMMON_IN_BUCKET = np.stack([np.bincount(word_buckets(words)[:, 0], minlength=BUCKETS // 2) for words in COMMON.values()], axis=1)


def language(buckets: np.ndarray) -> str:
    """The language whose common words are most frequent; the first one if there are none."""
    return list(COMMON)[COMMON_IN_BUCKET[buckets[:, 0]].sum(axis=0).argmax()]


@dataclass
class ConvolutionalClassifier:
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    shifts: dict[str, float] = field(default_factory=dict)

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        return self.embeddings[buckets[:, 0]] + self.embeddings[buckets[:, 1]]

    def scorer(self) -> Callable[[str], float]:
        score = self.bucket_scorer()
        return lambda text: score(word_buckets(text))

    def bucket_scorer(self) -> Callable[[np.ndarray], float]:
        # A filter's answer is a sum over its words: one product gives the parts of all filters for each word.
        kernels = np.concatenate([kernel[at:at + DIMENSIONS] for kernel in self.filters.values()
                                  for at in range(0, len(kernel), DIMENSIONS)], axis=1)

        def score(buckets: np.ndarray) -> float:
            best = {width: np.zeros(FILTERS, np.float32) for width in self.filters}
            for start in range(0, len(buckets), 1 << 16):
                piece = buckets[start:start + (1 << 16) + max(self.filters) - 1]
                parts = self.rows(piece) @ kernels
                column = 0
                for width in self.filters:
                    places = len(piece) - width + 1
                    if places > 0:
                        answers = parts[:places, column:column + FILTERS].copy()
                        for k in range(1, width):
                            answers += parts[k:k + places, column + k * FILTERS:column + (k + 1) * FILTERS]
                        best[width] = np.maximum(best[width], answers.max(axis=0))
                    column += width * FILTERS
            pooled = list(best.values())
            value = np.concatenate(pooled) @ self.weights + self.bias
            value -= self.shifts.get(language(buckets), 0.0)
            return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))

        return score


def begin(counts: np.ndarray, texts: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Weights before training: each entry starts from how much oftener it stands in toxic texts, the rest at random.

    ``counts`` has the texts with each bucket, ``texts`` all texts, each for the labels 0 and 1.
    The second half of the list holds the sums of squared steps.
    """
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), *(rng.normal(0, 0.3, (width * DIMENSIONS, FILTERS)) for width in WIDTHS),
               rng.normal(0, 0.3, FILTERS * len(WIDTHS)), np.zeros(1)]
    weights[0][:, 0] = np.log((counts[1] + 1) / (texts[1] + 2)) - np.log((counts[0] + 1) / (texts[0] + 2))
    return [x.astype(np.float32) for x in weights] + [np.full(x.shape, 1e-3, np.float32) for x in weights]


def classifier(state: list[np.ndarray], shifts: dict[str, float] | None = None) -> ConvolutionalClassifier:
    embeddings, *kernels, weights, bias = state[:len(state) // 2]
    return ConvolutionalClassifier(embeddings, dict(zip(WIDTHS, kernels)), weights, float(bias[0]), shifts or {})


def learn(state: list[np.ndarray], buckets: np.ndarray, label: int) -> None:
    """One step of stochastic gradient descent, in place."""
    half = len(state) // 2
    (embeddings, *kernels, weights, bias), (squares, *kernel_squares, weight_squares, _) = state[:half], state[half:]
    model, columns, pooled, seen = classifier(state), np.arange(FILTERS), [], {}
    tops = {width: np.full(FILTERS, -np.inf, np.float32) for width in WIDTHS}
    places = {width: np.zeros((FILTERS, width), np.int64) for width in WIDTHS}
    for start in range(0, len(buckets), 1 << 16):
        rows = model.rows(buckets[start:start + (1 << 16) + max(WIDTHS) - 1])
        for width, kernel in zip(WIDTHS, kernels):
            if len(rows) >= width:
                answers = np.concatenate([rows[at:len(rows) - width + 1 + at] for at in range(width)], axis=1) @ kernel
                place = answers.argmax(axis=0)
                found = answers[place, columns]
                better = found > tops[width]
                tops[width][better] = found[better]
                places[width][better] = start + place[better, None] + np.arange(width)
    for width in WIDTHS:
        words = places[width]
        pooled.append(np.maximum(tops[width], 0))
        if len(buckets) >= width:
            seen[width] = buckets[words], embeddings[buckets[words]].sum(axis=2).reshape(FILTERS, -1)
    pooled = np.concatenate(pooled)
    error = 1 / (1 + np.exp(-np.clip(pooled @ weights + bias[0], -30, 30))) - label
    back = (error * weights * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
    step = error * pooled
    weight_squares += step ** 2
    weights -= RATE * step / np.sqrt(weight_squares)
    bias -= RATE * 0.1 * error
    for k, (width, kernel) in enumerate(zip(WIDTHS, kernels)):
        if width in seen:
            words, best = seen[width]
            to_words = (back[k][:, None] * kernel.T).reshape(FILTERS, width, DIMENSIONS)
            step = best.T * back[k]
            kernel_squares[k] += step ** 2
            kernel -= RATE * step / np.sqrt(kernel_squares[k])
            to_words = np.repeat(to_words[:, :, None], 2, axis=2)
            np.add.at(squares, words, to_words ** 2)
            np.add.at(embeddings, words, -RATE * to_words / np.sqrt(squares[words]))


def bucket_counts(texts: Iterable[np.ndarray], labels: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    counts, total = np.zeros((2, BUCKETS)), np.zeros(2)
    for buckets, label in zip(texts, labels):
        counts[label, np.unique(buckets)] += 1
        total[label] += 1
    return counts, total


def score_counts(model: ConvolutionalClassifier, texts: Iterable[np.ndarray], labels: Iterable[int]) -> Counter:
    """How many texts have each language, label and score, in steps of 1/64 of the log odds."""
    score, found = model.bucket_scorer(), Counter()
    for buckets, label in zip(texts, labels):
        p = min(max(score(buckets), 1e-12), 1 - 1e-12)
        found[language(buckets), round(64 * float(np.log(p / (1 - p)))), int(label)] += 1
    return found


def calibrated(found: dict[tuple[str, int, int], int]) -> dict[str, float]:
    """For each language the shift with which 0.5 splits its labels with the fewest errors, halfway between neighbours."""
    shifts = {}
    for name in COMMON:
        steps = np.array(sorted({step for spoken, step, _ in found if spoken == name}))
        clean, toxic = (np.array([found.get((name, step, label), 0) for step in steps]) for label in (0, 1))
        if min(clean.sum(), toxic.sum()) < LEAST_TO_CALIBRATE:
            continue
        errors = np.r_[0, toxic.cumsum()] + np.r_[clean[::-1].cumsum()[::-1], 0]
        cuts = np.r_[steps[0] - 64, (steps[1:] + steps[:-1]) / 2, steps[-1] + 64] / 64
        fewest = np.flatnonzero(errors == errors.min())
        shifts[name] = float(cuts[fewest[len(fewest) // 2]])
    return shifts


def fit(texts: list[str], labels: list[int], seed: int = 5) -> ConvolutionalClassifier:
    """Train on a few texts at hand; with texts of one label only, every score is near that label."""
    words = [word_buckets(text) for text in texts]
    rng, state = np.random.default_rng(seed), begin(*bucket_counts(words, labels), seed)
    for _ in range(EPOCHS):
        for at in rng.permutation(len(words)):
            learn(state, words[at], labels[at])
    return classifier(state, calibrated(score_counts(classifier(state), words, labels)))


def fit_all(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> ConvolutionalClassifier:
    """Train on every text with a label outside the held-out fold.

    In each epoch every task trains on its own texts from the same weights, and the
    weights of all tasks are averaged. Word counts and thresholds are of all texts.
    Each text is read once; only the buckets of its words are shuffled and kept.
    """
    words = per_text("words binary", lambda: lambda text: (packed_words(text),))
    texts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text", F.lit(1)).alias("draw"), words(F.col("text"))["words"].alias("words"))
    rows = settled(labelled_rows(texts, labels, "toxic", folds, held_out, TEXTS_IN_TASK)
                   .sortWithinPartitions("draw", "words", "label").select("words", "label"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS + 1))
        for frame in frames:
            part, texts = bucket_counts(map(unpacked_words, frame["words"]), frame["label"])
            counts += np.c_[part, texts]
        at = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": at, "clean": counts[0, at], "toxic": counts[1, at]})

    counts = np.zeros((2, BUCKETS + 1))
    for r in rows.mapInPandas(count, "bucket int, clean double, toxic double").groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect():
        counts[:, r["bucket"]] = r["clean"], r["toxic"]
    state = begin(counts[:, :-1], counts[:, -1])
    for _ in range(EPOCHS):
        state = _epoch(rows, state)
    model = classifier(state)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = sum((score_counts(model, map(unpacked_words, frame["words"]), frame["label"]) for frame in frames), Counter())
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["language", "step", "label", "n"])

    found = rows.mapInPandas(scores, "language string, step int, label int, n long").groupBy("language", "step", "label").agg(F.sum("n").alias("n"))
    return classifier(state, calibrated({(r["language"], r["step"], r["label"]): r["n"] for r in found.collect()}))


def _epoch(rows: DataFrame, state: list[np.ndarray]) -> list[np.ndarray]:
    """The mean of the weights that the tasks reach, each from ``state``; averaged in pieces, so no task holds them all."""
    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, texts = [x.copy() for x in state], 0
        for frame in frames:
            for words, label in zip(frame["words"], frame["label"]):
                learn(own, unpacked_words(words), label)
            texts += len(frame)
        if texts:
            # Most weights stay as they are, and zeros take next to no room in a shuffle.
            pieces = np.array_split(np.concatenate([(x - y).ravel() for x, y in zip(own, state)]), PIECES)
            yield pd.DataFrame({"piece": range(PIECES), "texts": texts, "numbers": [x.tobytes() for x in pieces]})

    def mean(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(n * np.frombuffer(x, np.float32).astype(float) for n, x in zip(frame["texts"], frame["numbers"]))
        return pd.DataFrame({"piece": frame["piece"][:1], "numbers": [(total / frame["texts"].sum()).astype(np.float32).tobytes()]})

    found = (rows.mapInPandas(train, "piece int, texts long, numbers binary").groupBy("piece")
             .applyInPandas(mean, "piece int, numbers binary").collect())
    if not found:
        return state
    flat = np.frombuffer(b"".join(bytes(r["numbers"]) for r in sorted(found, key=lambda r: r["piece"])), np.float32)
    ends = np.cumsum([x.size for x in state])[:-1]
    return [x + part.reshape(x.shape) for part, x in zip(np.split(flat, ends), state)]


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                   threshold: float = 0.5) -> DataFrame:
    """One row per document with a toxicity score from its text alone, and whether its label was held out from fitting.

    The fit uses all labelled texts of the other folds. Empty and null
    texts are scored as texts in which no filter finds anything.
    """
    model = fit_all(docs, labels, folds, held_out)

    def start():
        score = model.scorer()
        return lambda text: (score(text),)

    score = per_text("score double", start)(docs["text"])["score"]
    return docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
