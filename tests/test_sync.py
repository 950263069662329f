"""Catalog sync: results, laws and variants on whole tables."""

import copy
import datetime as dt
import hashlib
import os
from functools import lru_cache

import pytest

from catalogflow.plans import jobs
from catalogflow.tables import CATALOG_NAMES

from .model import Model, info_text, load, reject_id

RUN_TS = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "odd")


@lru_cache(maxsize=None)
def model(tables):
    return Model(tables)


@lru_cache(maxsize=None)
def images(tables):
    return load(tables, "images")


def with_snapshots(m, runs, products):
    """The model as it is when ``runs`` (source to run time) are the latest snapshots and ``products`` are stored."""
    step = copy.copy(m)
    step.latest, step.products = lambda: runs, products
    return step


def by_id(df):
    return {r["id"]: r.asDict(recursive=True) for r in df.collect()}


def stand_in(data: bytes, dim=768):
    d = hashlib.md5(data).digest()
    return [d[i % 16] / 256 for i in range(dim)]


def image_vector(tables, url):
    """The stand-in vector of the first good download attempt of a URL, if there is one."""
    good = [r for r in images(tables) if r["url"] == url and r["status"] == 200 and r["content"] is not None
            and r["attempt"] in (1, 2, 3) and r["content"].startswith((b"\xff\xd8\xff", b"\x89PNG\r\n\x1a\n"))]
    return stand_in(min(good, key=lambda r: (r["attempt"], r["fetched_at"]))["content"]) if good else None


def test_catalog_sync_result(spark, small):
    m = model(small)
    got = by_id(jobs.catalog_sync(spark, small))
    stale, new = m.stale(), {n["id"]: n for n in m.new()}
    stored = {p["id"]: p for p in m.products if p["id"] not in stale}
    assert set(got) == set(stored) | set(new)
    for i, p in stored.items():
        assert got[i]["price"] == p["price"] and got[i]["created_at"] == p["created_at"]
    for i, n in new.items():
        g = got[i]
        assert g["created_at"] == RUN_TS
        for c in ("product_url", "image_url", "title", "description", "category", "size",
                  "price", "sale", "additional_images", "tags"):
            assert g[c] == n[c], (i, c)
        if n["image_url"] == "":
            assert g["image_embedding"] is None and g["info_embedding"] is None
        else:
            assert g["image_embedding"] == image_vector(small, n["image_url"])
            text = info_text(n)[:500]
            assert g["info_embedding"] == (stand_in(text.encode()) if text.strip() else None)


def test_restart_equals_one_run(spark, small):
    once = sorted(jobs.catalog_sync(spark, small).collect(), key=lambda r: r["id"])
    again = sorted(jobs.catalog_sync_restart(spark, small).collect(), key=lambda r: r["id"])
    assert once == again


def test_limited_run_never_deletes(spark, small):
    m = model(small)
    got = by_id(jobs.catalog_sync_limited(spark, small, limit=3))
    first, limited = {}, copy.copy(m)
    for r in sorted(m.flat, key=lambda r: (r["page"], r["pos"])):
        kept = first.setdefault((r["source"], r["run_at"]), [])
        if len(kept) < 3:
            kept.append((r["page"], r["pos"]))
    limited.normalized = [n for n in m.normalized if (n["page"], n["pos"]) in first[n["source"], n["run_at"]]]
    limited.stale = dict
    assert limited.new()
    assert set(got) == {p["id"] for p in m.products} | {n["id"] for n in limited.new()}
    with pytest.raises(ValueError):
        jobs.catalog_sync_limited(spark, small, limit=-1)


def test_no_embeddings(spark, small):
    m = model(small)
    got = by_id(jobs.catalog_sync_no_embeddings(spark, small))
    for n in m.new():
        assert got[n["id"]]["image_embedding"] is None
        assert got[n["id"]]["info_embedding"] is None


def test_dry_run_lists_changes(spark, small):
    m = model(small)
    got = {(r.source, r.id, r.action) for r in jobs.catalog_sync_dry_run(spark, small).collect()}
    want = ({(n["source"], n["id"], "insert") for n in m.new()}
            | {(s, i, "delete") for i, s in m.stale().items()})
    assert got == want


def test_delete_stale_and_insert_new_only(spark, small):
    m = model(small)
    after_delete = by_id(jobs.delete_stale(spark, small))
    assert set(after_delete) == {p["id"] for p in m.products} - set(m.stale())
    after_insert = by_id(jobs.insert_new_only(spark, small))
    # Stale rows are still there, so a product relisted under a new id clashes with its old row's URL.
    urls = {(p["source"], p["product_url"]) for p in m.products if p["product_url"]}
    entering = {n["id"] for n in m.new() if (n["source"], n["product_url"]) not in urls}
    assert entering
    assert set(after_insert) == {p["id"] for p in m.products} | entering


def test_snapshot_replay(spark, small):
    m = model(small)
    stored = {p["id"]: (p["source"], p["product_url"], p["title"], p["created_at"]) for p in m.products}
    for t in sorted({r["run_at"] for r in m.feed_pages}):
        runs = {r["source"]: t for r in m.feed_pages if r["run_at"] == t and r["source"] in m.stores}
        step = with_snapshots(m, runs, [{"id": i, "source": v[0], "product_url": v[1]} for i, v in stored.items()])
        new, stale = step.new(), step.stale()
        stored = {i: v for i, v in stored.items() if i not in stale}
        stored |= {n["id"]: (n["source"], n["product_url"], n["title"], t) for n in new}
    got = {r.id: (r.source, r.product_url, r.title, r.created_at) for r in jobs.snapshot_replay(spark, small).collect()}
    assert got == stored


def test_catalog_columns(spark, small):
    assert jobs.catalog_sync(spark, small).columns == CATALOG_NAMES


def test_run_summary_counts(spark, small):
    m = model(small)
    rows = {r.source: r for r in jobs.run_summary(spark, small).collect()}
    assert set(rows) == set(m.stores)
    stale = m.stale()
    for s, r in rows.items():
        assert r.deleted == sum(1 for v in stale.values() if v == s)
        assert r.inserted == sum(1 for n in m.new() if n["source"] == s)
        assert r.kept == sum(1 for p in m.products if p["source"] == s) - r.deleted
        assert r.run_at == m.latest().get(s)
        bad = [reject_id(x["element"]) for x in m.latest_rejects() if x["source"] == s]
        incomplete = r.run_at and (None in bad or not m.completeness[s, r.run_at]["complete"])
        in_batch = any(n["source"] == s for n in m.batch())
        assert r.status == ("no_feed" if not r.run_at else "incomplete" if incomplete else "ok" if in_batch else "empty")
        assert r.read - r.rejected - r.duplicates == sum(1 for n in m.batch() if n["source"] == s)


def row(i, url, title="t", source="s"):
    """An invented catalog row."""
    r = {n: None for n in CATALOG_NAMES}
    r.update(id=i, source=source, product_url=url, image_url="", brand="b", title=title,
             gender="man", metadata="{}", second_hand=False, country="CA",
             created_at=RUN_TS)
    return r
