"""Personal data: strict patterns, and a character model for what they miss.

A small bidirectional LSTM reads windows of characters and a conditional random
field picks the best sequence of tags. Windows overlap, so that two of them tag each
character. Over the whole text their tags count as votes: a number or address is
personal data if at least half of the votes for its characters say so. Everything
the model looks for holds a digit or an ``@``, so only windows near one are read.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.texts import per_portion

KINDS = ("email", "ip", "card", "phone")
TAGS = len(KINDS) + 1
WINDOW, MIDDLE = 64, 32
HIDDEN = 16

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are never entered halfway, so that long ones take no longer than others.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NEAR = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # kind, start, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(numbers: list[int]) -> bool:
    doubled = (2 * n - 9 * (n > 4) for n in numbers[-2::-2])
    return (sum(numbers[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the strict patterns find, by kind and place."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return found


# --- the model -----------------------------------------------------------------------------------

CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "@", ".", "-", "+", "(", ")", " ", "_", "%",
           ":/", "\n\t\r", ",;!?\"'"]
PADDING = len(CLASSES) + 1
CLASS_OF = np.full(128, 0)
for number, members in enumerate(CLASSES, 1):
    CLASS_OF[[ord(c) for c in members]] = number


def classes(text: str) -> np.ndarray:
    """The class of each character; 0 for those in no class, which letters beyond ASCII share."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.where(points < 128, CLASS_OF[np.minimum(points, 127)], 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Tagger:
    """Both directions are computed side by side: the first axis of their arrays is the direction."""

    embed: np.ndarray  # direction, class, gates
    recur: np.ndarray  # direction, hidden, gates
    emit: np.ndarray  # both hidden states, tags
    moves: np.ndarray  # from tag, to tag

    def states(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        n, length = x.shape
        both = np.stack([x, x[:, ::-1]])
        h = c = np.zeros((2, n, HIDDEN), np.float32)
        kept, out = [], np.empty((length, 2, n, HIDDEN), np.float32)
        side = np.arange(2)[:, None]
        for t in range(length):
            gates = self.embed[side, both[:, :, t]] + h @ self.recur
            i, f, o = np.split(sigmoid(gates[..., :3 * HIDDEN]), 3, axis=-1)
            g = np.tanh(gates[..., 3 * HIDDEN:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            kept.append((h, before, i, f, o, g, squashed, both[:, :, t]))
            h = out[t] = o * squashed
        return np.concatenate([out[:, 0], out[::-1, 1]], axis=2).transpose(1, 0, 2), kept

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window."""
        scores = self.states(x)[0] @ self.emit
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for step in reversed(back):
            path.append(step[np.arange(len(x)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the negative log-likelihood of the tags ``y``, by forward-backward and through time."""
        states, kept = self.states(x)
        n, length = x.shape
        scores = states @ self.emit
        total = lambda a, axis: (top := a.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - top).sum(axis=axis))
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(total(ahead[-1][:, :, None] + self.moves, 1) + scores[:, t])
            behind.append(total(self.moves + (scores[:, length - t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        whole = total(ahead[:, -1], 1)[:, None, None]
        error = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + self.moves + (scores + behind)[:, 1:, None, :] - whole[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        error[np.arange(n)[:, None], np.arange(length), y] -= 1
        emit = np.einsum("nth,ntk->hk", states, error)
        back = (error @ self.emit.T).transpose(1, 0, 2)
        back = np.stack([back[..., :HIDDEN], back[::-1, :, HIDDEN:]], axis=1)
        embed, recur = np.zeros_like(self.embed), np.zeros_like(self.recur)
        dh = dc = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(length)):
            h, before, i, f, o, g, squashed, seen = kept[t]
            dh = dh + back[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=-1)
            one_hot = (seen[:, :, None] == np.arange(self.embed.shape[1])).astype(np.float32)
            embed += one_hot.transpose(0, 2, 1) @ gates
            recur += h.transpose(0, 2, 1) @ gates
            dh, dc = gates @ self.recur.transpose(0, 2, 1), dc * f
        return [a / n for a in (embed, recur, emit, pairs)]


def train(examples: list[tuple[str, list[Span]]], epochs: int = 20, batch: int = 128, rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fit a tagger to texts of up to one window each with their labelled spans, by Adam."""
    rng = np.random.default_rng(seed)
    x = np.full((len(examples), WINDOW), PADDING)
    y = np.zeros((len(examples), WINDOW), np.int64)
    for row, (text, spans) in enumerate(examples):
        x[row, :len(text)] = classes(text)[:WINDOW]
        for kind, start, end in spans:
            y[row, start:end] = kind + 1
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    model = Tagger(draw(2, PADDING + 1, 4 * HIDDEN), draw(2, HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN, TAGS), draw(TAGS, TAGS))
    model.embed[:, :, HIDDEN:2 * HIDDEN] += 1  # at first, cells remember
    weights = [model.embed, model.recur, model.emit, model.moves]
    means, squares, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            turn += 1
            for w, m, s, g in zip(weights, means, squares, model.gradients(x[order[at:at + batch]], y[order[at:at + batch]])):
                m += 0.1 * (g - m)
                s += 0.01 * (g ** 2 - s)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-6)
    return model


def labelled_examples(count: int = 2_560, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Windows of made-up prose with made-up personal data at known places, and with numbers that are none."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    number = lambda size: "".join(map(str, rng.integers(0, 10, size)))
    letters = lambda low, high: "".join(map(pick, ["abcdefghijklmnopqrstuvwxyz"] * rng.integers(low, high)))

    def word() -> str:
        plain = letters(1, 10)
        return pick([plain, plain, plain, plain.title(), plain.upper(), plain + pick(",.!;&#*%"), pick("éñüß") + plain])

    def personal(kind: int) -> str:
        if kind == 0:
            return pick([letters(2, 8), number(2), letters(2, 6) + pick("._-") + letters(2, 8)]) + "@" + letters(3, 9) + pick(["", number(1)]) + pick([".", "." + letters(3, 8) + "."]) + letters(2, 4)
        if kind == 1:
            return ".".join(str(n) for n in rng.integers(0, 256, 4))
        if kind == 2:
            return pick([pick(["", " ", "-"]).join(number(4) for _ in range(4))] * 4 + [pick(["", " ", "-"]).join(map(number, (4, 6, 5)))])
        area, mark = number(3), pick(["-", "-", ".", " "])
        return pick([f"+{number(1)} ({area}) {number(3)}-{number(4)}", f"+{number(2)} {area} {number(3)}-{number(4)}", f"({area}) {number(3)}-{number(4)}",
                     mark.join([area, number(3), number(4)]), mark.join([area, number(3), number(4)]), " ".join(number(2) for _ in range(5))])

    def harmless() -> str:
        return pick([number(rng.integers(1, 6)), f"{number(1)}.{number(1)}", f"{number(1)}.{number(1)}.{number(2)}",
                     f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}:{number(2)}", "%x" % rng.integers(1 << 60), number(10), "@" + letters(3, 8)])

    examples = []
    for _ in range(count):
        text, spans, kind = "", [], int(rng.integers(len(KINDS)))
        lead = rng.integers(0, 6)
        for place in range(14):
            if place == lead and rng.random() < 0.75:
                piece, joined = personal(kind), pick(["", "", "", letters(2, 7) + pick("=:")])
                spans = [(kind, len(text) + len(joined), len(text) + len(joined) + len(piece))]
                piece = joined + piece
            else:
                piece = harmless() if rng.random() < 0.15 else word()
            text += piece + pick([" ", " ", " ", " ", "\n", ". "])
        cut = int(rng.integers(0, 12))
        examples.append((text[cut:cut + WINDOW], [(k, max(0, s - cut), min(WINDOW, e - cut)) for k, s, e in spans if e > cut and s - cut < WINDOW]))
    return examples


# Numbers with their separators, and the characters that can't stand in an address.
NUMBERS = re.compile(r"[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
GROUP = re.compile(r"[0-9]+")
OUTSIDE = frozenset(" \t\r\n,;:!?\"'#*%&$|<>()[]=@")
CARD_DIGITS, PHONE_DIGITS = range(15, 20), range(9, 16)


def tagged(texts: list[str], model: Tagger) -> dict[int, np.ndarray]:
    """For each text with a tag: how often each kind was voted for, up to and including each character."""
    owners, places, windows = [], [], []
    side = (WINDOW - MIDDLE) // 2
    for number, text in enumerate(texts):
        near = {m.start() // MIDDLE for m in NEAR.finditer(text)}
        near = np.array(sorted({k + d for k in near for d in (-1, 0, 1) if 0 <= (k + d) * MIDDLE < len(text)}), np.int64)
        if len(near):
            padded = np.pad(classes(text), (side, WINDOW), constant_values=PADDING)
            owners.append(np.full(len(near), number))
            places.append(near * MIDDLE)
            windows.append(padded[near[:, None] * MIDDLE + np.arange(WINDOW)])
    if not owners:
        return {}
    owner, place, x = map(np.concatenate, (owners, places, windows))
    tags = np.concatenate([model.tags(x[at:at + 1_024]) for at in range(0, len(x), 1_024)])
    votes: dict[int, np.ndarray] = {}
    for number in np.unique(owner[tags.any(axis=1)]).tolist():
        rows = slice(*np.searchsorted(owner, (number, number + 1)))
        row, column = np.nonzero(tags[rows])
        counts = np.zeros((len(KINDS), len(texts[number]) + 2 * WINDOW), np.int32)
        np.add.at(counts, (tags[rows][row, column] - 1, place[rows][row] + column), 1)
        # Places in the windows are ahead of those in the text by the padding.
        votes[number] = counts.cumsum(axis=1)[:, side - 1:] if side else counts.cumsum(axis=1)
    return votes


def voted_spans(text: str, votes: np.ndarray) -> Iterator[Span]:
    """The numbers and addresses of a text that the votes make personal data."""
    agreed = lambda kind, start, end: votes[kind, end] - votes[kind, start] >= end - start
    at = free = -1
    while (at := text.find("@", max(at + 1, free))) >= 0:
        start, end = at, at + 1
        while start > max(free, 0) and text[start - 1] not in OUTSIDE:
            start -= 1
        while end < len(text) and text[end] not in OUTSIDE:
            end += 1
        free, end = end, end - (text[end - 1] in ".-")
        if start < at and "." in text[at + 2:end - 1] and agreed(0, start, end):
            yield 0, start, end
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < min(PHONE_DIGITS):
            continue
        groups = [m.span() for m in GROUP.finditer(text, *run.span())]
        for kind, sizes in ((2, CARD_DIGITS), (3, PHONE_DIGITS)):
            # Neighbouring groups that are voted for make one number.
            for own, members in groupby(groups, lambda group: agreed(kind, *group)):
                members = list(members)
                start, end = members[0][0], members[-1][1]
                lengths = [b - a for a, b in members]
                # A row of years isn't a phone number, nor is a number without any separator or plus sign.
                phone = {*lengths} != {4} and (len(members) > 1 or text[max(0, start - 1)] == "+")
                if own and sum(lengths) in sizes and (kind == 2 or phone):
                    while start and text[start - 1] in "+(":
                        start -= 1
                    yield kind, start, end


def all_spans(texts: list[str], model: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the model's that touch none of them."""
    votes = tagged(texts, model)
    for number, text in enumerate(texts):
        base = pattern_spans(text)
        merged = list(base)
        if number in votes:
            taken = bytearray(len(text))
            for _, start, end in base:
                taken[start:end] = b"\1" * (end - start)
            for kind, start, end in voted_spans(text, votes[number]):
                if 1 not in taken[start:end]:
                    taken[start:end] = b"\1" * (end - start)
                    merged.append((kind, start, end))
        yield base, sorted(merged)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def found_spans(model: Tagger) -> Callable[[Column], Column]:
    """A column function that gives the personal data of a text: what patterns find, and what the model adds."""
    return per_portion("base string, spans string", lambda: lambda texts: (
        (written(base), written(spans)) for base, spans in all_spans(texts, model)))


def personal_data_report(docs: DataFrame, model: Tagger | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with counts by kind and all spans; empty and null texts have none."""
    found = docs.select(doc_id, found_spans(model or train(labelled_examples()))(docs[text]).alias("found"))
    counts = [F.regexp_count("found.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(doc_id, *counts, F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def redact(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame, model: Tagger | None = None, text: str = "text") -> DataFrame:
    """The documents with each piece of personal data replaced by its kind; null texts stay null."""
    model = model or train(labelled_examples())
    clean = per_portion("text string", lambda: lambda texts: (
        (redact(whole, spans),) for whole, (_, spans) in zip(texts, all_spans(texts, model))))
    return docs.withColumn(text, F.when(docs[text].isNotNull(), clean(docs[text])["text"]))
