"""Feed scan and product rules compared with the brute-force model on whole tables."""

import json
from functools import lru_cache

import pytest

from catalogflow.plans import jobs

from .model import Model, canonical, loads_ordered

KEY = ("source", "run_at", "page", "pos")


@lru_cache(maxsize=None)
def model(tables):
    return Model(tables)


def rows_by(df, key=KEY):
    out = {}
    for r in df.collect():
        d = r.asDict(recursive=True)
        k = tuple(d[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = d
    return out


def _k(r, key=KEY):
    return tuple(r[c] for c in key)


def test_snapshot_completeness(spark, tables):
    got = rows_by(jobs.snapshot_completeness(spark, tables), ("source", "run_at"))
    want = model(tables).completeness
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for c in ("pages_read", "products", "stop_page", "stop_reason", "complete"):
            assert g[c] == w[c], (k, c, g[c], w[c])


def test_feed_dedupe_pages(spark, tables):
    got = rows_by(jobs.feed_dedupe_pages(spark, tables), ("source", "run_at", "page"))
    want = model(tables).pages
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ("ok", "status", "fetched_at", "body"):
            assert got[k][c] == w[c], (k, c)


def test_feed_flatten(spark, tables):
    got = rows_by(jobs.feed_flatten(spark, tables))
    want = {_k(r): r for r in model(tables).flat}
    assert set(got) == set(want)
    for k, w in want.items():
        assert canonical(loads_ordered(got[k]["product"])) == canonical(w["element"]), k


def test_quarantine_and_parse_partition_the_feed(spark, tables):
    m = model(tables)
    rejects = rows_by(jobs.quarantine_bad_rows(spark, tables))
    parsed = rows_by(jobs.parse_raw_products(spark, tables))
    assert set(rejects) == {_k(r) for r in m.rejects}
    assert set(parsed) == {_k(r) for r in m.raw}
    assert not set(rejects) & set(parsed)
    for r in m.rejects:
        assert rejects[_k(r)]["reason"] == r["reason"], _k(r)


PARSED_FIELDS = ["id", "handle", "title", "body_html", "vendor", "product_type", "tags",
                 "published_at", "created_at", "updated_at", "images"]


def test_parse_raw_products(spark, tables):
    got = rows_by(jobs.parse_raw_products(spark, tables))
    for r in model(tables).raw:
        g = got[_k(r)]
        for c in PARSED_FIELDS:
            assert g[c] == r[c], (_k(r), c, g[c], r[c])
        assert [dict(v) for v in g["variants"]] == [
            {k: v[k] for k in ("price", "compare_at_price", "option1", "title")}
            for v in r["variants"]], _k(r)


NORMALIZED_FIELDS = ["id", "product_url", "affiliate_url", "image_url", "brand", "title",
                     "description", "category", "gender", "size", "second_hand", "country",
                     "tags", "price", "sale", "additional_images", "other"]


def test_normalize_products(spark, tables):
    got = rows_by(jobs.normalize_products(spark, tables))
    want = {_k(n): n for n in model(tables).normalized}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for c in NORMALIZED_FIELDS:
            assert g[c] == w[c], (k, c, g[c], w[c])
        assert canonical(loads_ordered(g["metadata"])) == canonical(w["metadata"]), k


def test_info_text(spark, tables):
    from .model import info_text
    got = rows_by(jobs.info_text(spark, tables))
    for n in model(tables).normalized:
        assert got[_k(n)]["info_text"] == info_text(n), _k(n)


def test_dedupe_first_wins(spark, tables):
    got = rows_by(jobs.dedupe_first_wins(spark, tables), ("id",))
    want = {(n["id"],): n for n in model(tables).batch()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert (got[k]["page"], got[k]["pos"]) == (w["page"], w["pos"])


def test_stale_and_new_products(spark, tables):
    m = model(tables)
    stale = {r["id"]: r["source"] for r in jobs.stale_products(spark, tables).collect()}
    assert stale == m.stale()
    new = {r["id"] for r in jobs.new_products(spark, tables).collect()}
    assert new == {n["id"] for n in m.new()}


@pytest.mark.parametrize("name", ["validate_feed_pages"])
def test_validate_feed_pages_reasons(spark, tables, name):
    from .model import classify, load
    rows = load(tables, "feed_pages")
    want = sorted({(r["source"], r["run_at"], r["page"], r["status"], r["fetched_at"], *classify(r),
                    json.dumps(r["body"])) for r in rows}, key=str)
    got = jobs.validate_feed_pages(spark, tables).collect()
    assert len(got) == len(want)
    got_keys = sorted((r.source, r.run_at, r.page, r.status, r.fetched_at, r.reason, r.n_products)
                      for r in got)
    want_keys = sorted(w[:7] for w in want)
    assert got_keys == want_keys


def test_align_schemas(spark, tables):
    m = model(tables)
    keys = {}
    for r in m.flat:
        if isinstance(r["element"], dict):
            keys.setdefault((r["source"], r["run_at"]), set()).update(r["element"])
    got = rows_by(jobs.align_schemas(spark, tables))
    for r in m.flat:
        if not isinstance(r["element"], dict):
            assert _k(r) not in got
            continue
        rec = json.loads(got[_k(r)]["record"])
        want_keys = sorted(keys[(r["source"], r["run_at"])])
        assert list(rec) == want_keys
        for k in want_keys:
            assert rec[k] == r["element"].get(k)
