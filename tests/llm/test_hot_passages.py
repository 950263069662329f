"""Repeated passages that so many documents hold that their rows don't fit in memory at once; all in this process, with tiny limits."""

import random

import numpy as np
import pyarrow as pa
import pytest

from catalogflow.llm import repeats
from tests.llm.test_results import prose


def met(batches, rows):
    """All rows in the order in which a task gets them, a few at a time."""
    columns = [np.concatenate([b.column(k).to_numpy() for b in batches]) for k in range(4)]
    order = np.lexsort(columns[::-1])
    for at in range(0, len(order), rows):
        yield repeats.batch_of(*(c[order[at:at + rows]] for c in columns))


def removed(texts, rows):
    """The removed byte places of each text, from portions of a few texts."""
    def portions(places=None):
        for at in range(0, len(texts), 5):
            numbers = list(range(at, min(at + 5, len(texts))))
            columns = [pa.array(numbers, pa.int64()), pa.array([texts[n] for n in numbers], pa.binary())]
            if places is not None:
                columns.append(pa.array([places.get(n) for n in numbers], pa.list_(pa.int64())))
            yield pa.record_batch(columns, names=["doc", "text", "places"][:len(columns)])

    def by_document(batches):
        places = {}
        for batch in batches:
            for doc, where in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                places.setdefault(doc, []).append(where)
        return places

    settle = repeats.compare_sorted(strings=False)
    runs = settle(met(list(repeats.combined(repeats.find_runs)(portions())), rows))
    groups = settle(met(list(repeats.combined(repeats.opened(repeats.groups_of))(portions(by_document(runs)))), rows))
    found = by_document(repeats.compare_sorted(strings=True)(met(list(repeats.opened(repeats.strings_of)(portions(by_document(groups)))), rows)))
    return [{k for p in found.get(n, ()) for k in range(p >> 33, (p >> 33) + (p >> 2 & 0x7FFFFFFF))} for n in range(len(texts))]


@pytest.mark.parametrize("held", [1, 7, 60, 1 << 19])
def test_hot_passages_match_brute_force(monkeypatch, held):
    monkeypatch.setattr(repeats, "ROWS_HELD", held)
    rng = random.Random(held)
    common, other = prose(rng, 50), prose(rng, 40)
    texts = [(prose(rng, rng.randrange(12)) + common[rng.choice([0, 0, 40]):] + prose(rng, rng.randrange(12)) + rng.choice(["", other])).encode() for _ in range(120)]
    seen, wanted = set(), []
    for text in texts:
        cut = set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                cut |= set(range(at, at + 100))
            seen.add(text[at:at + 100])
        wanted.append(cut)
    for rows in (3, 50):
        assert removed(texts, rows) == wanted
