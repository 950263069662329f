"""Vector similarity compared with a brute-force NumPy search over whole tables."""

import math

import numpy as np
import pytest

from catalogflow.plans import jobs

from .model import load


def brute_candidates(tables, column, dim=768):
    out = []
    for p in load(tables, "products"):
        v = p[column]
        if v is None or len(v) != dim or any(x is None or not math.isfinite(x) for x in v):
            continue
        a = np.asarray(v, dtype=np.float64)
        if not a.any():
            continue
        out.append((p["id"], p["source"], a))
    return out


def cos(a, b):
    return float(a @ b / (np.sqrt(a @ a) * np.sqrt(b @ b)))


def brute_top_k(cands, k):
    out = {}
    for i, _, a in cands:
        scored = sorted(((-cos(a, b), j) for j, _, b in cands if j != i))
        out[i] = [(j, -s) for s, j in scored[:k]]
    return out


def test_similar_exact(spark, tables):
    want = brute_top_k(brute_candidates(tables, "info_embedding"), 10)
    got = {}
    for r in jobs.similar_products_exact(spark, tables).collect():
        got.setdefault(r.id, []).append((r.rank, r.other_id, r.similarity))
    assert set(got) == set(want)
    for i, w in want.items():
        g = sorted(got[i])
        assert [r for r, _, _ in g] == list(range(1, len(w) + 1))
        assert [o for _, o, _ in g] == [o for o, _ in w], i
        for (_, _, s), (_, ws) in zip(g, w):
            assert s == pytest.approx(ws, rel=1e-9)


def test_similar_approx_recall(spark, tables):
    cands = brute_candidates(tables, "info_embedding")
    want = brute_top_k(cands, 10)
    got = {}
    for r in jobs.similar_products_approx(spark, tables).collect():
        got.setdefault(r.id, []).append(r)
    assert set(got) == set(want)
    recall = []
    for i, w in want.items():
        assert len(got[i]) == len(w)
        assert len({r.other_id for r in got[i]}) == len(got[i])
        recall.append(len({r.other_id for r in got[i]} & {o for o, _ in w}) / max(1, len(w)))
        vecs = {c[0]: c[2] for c in cands}
        for r in got[i]:
            assert r.similarity == pytest.approx(cos(vecs[i], vecs[r.other_id]), rel=1e-6)
    assert sum(recall) / len(recall) >= 0.9


def test_near_duplicates(spark, tables):
    cands = brute_candidates(tables, "image_embedding")
    want = set()
    for x in range(len(cands)):
        for y in range(x + 1, len(cands)):
            (i, si, a), (j, sj, b) = cands[x], cands[y]
            if si != sj and cos(a, b) >= 0.99:
                want.add(tuple(sorted((i, j))))
    got = {(r.id_a, r.id_b) for r in jobs.near_duplicate_products(spark, tables).collect()}
    assert got == want


def planted_copies(spark):
    """120 made-up vectors of 16 numbers; every fourth comes again, a little changed, in another store."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(120):
        base = rng.standard_normal(16)
        rows.append((f"a{i:03d}", "a", base.tolist()))
        if i % 4 == 0:
            rows.append((f"b{i:03d}", "b", (base + 0.001 * rng.standard_normal(16)).tolist()))
    return spark.createDataFrame(rows, "id string, source string, vec array<double>")


def vectors_copied(df):
    """Whether a plan copies its rows for each pair of blocks before they are shuffled."""
    return "Generate explode" in df._jdf.queryExecution().toString()
