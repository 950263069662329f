"""Product history, refreshed and backfilled rows, model vectors and ids shared by two sources."""

import datetime as dt
import math
import os
import struct
import zlib

import numpy as np
import onnxruntime
import pytest

from catalogflow.operators import history, sync, towers
from catalogflow.plans import jobs
from catalogflow.tables import PRODUCT_NAMES, read_table

from .model import Model, info_text, load, reject_id
from .test_sync import by_id, stand_in

VALUES = history.VERSION_VALUES


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def model(small):
    return Model(small)


def walk(m):
    """Versions found by walking each store's snapshots one after another."""
    out = []
    for source in m.stores:
        open_ = {}
        for run in sorted({r["run_at"] for r in m.feed_pages if r["source"] == source}):
            listed = {}
            for n in sorted((n for n in m.normalized if (n["source"], n["run_at"]) == (source, run)),
                            key=lambda n: (n["page"], n["pos"])):
                listed.setdefault(n["id"], tuple(n[c] for c in VALUES))
            rejected = [reject_id(r["element"]) for r in m.rejects if (r["source"], r["run_at"]) == (source, run)]
            size = sum((r["source"], r["run_at"]) == (source, run) for r in m.flat)
            for i in list(open_):
                kept = f"{i[len(source) + 1:]}" in rejected
                gone = i not in listed and m.completeness[source, run]["complete"] and size and None not in rejected and not kept
                if gone or (i in listed and listed[i] != open_[i][1]):
                    out.append((source, i, open_[i][0], run, *open_.pop(i)[1]))
            for i, values in listed.items():
                open_.setdefault(i, (run, values))
        out += [(source, i, start, None, *values) for i, (start, values) in open_.items()]
    return out


def test_product_versions(spark, small, model):
    got = [tuple(r) for r in jobs.product_versions(spark, small).select("source", "id", "valid_from", "valid_to", *VALUES).collect()]
    assert sorted(got, key=str) == sorted(walk(model), key=str)
    assert any(r[3] for r in got)


def test_versions_close_only_when_a_snapshot_tells(spark):
    """Invented runs 1 to 6: run 2 is incomplete, run 3 rejects product 1, run 4 lists others only, and it comes back in run 5."""
    def day(n):
        return dt.datetime(2026, 1, n)

    def row(run, i, title):
        return ("s", f"s_{i}", day(run), 1, 0, title, *[None] * 7)

    rows = spark.createDataFrame([row(1, 1, "a"), row(1, 2, "b"), row(4, 2, "b"), row(5, 1, "a"), row(6, 1, "c")],
                                 "source string, id string, run_at timestamp, page int, pos int, " + ", ".join(f"{c} string" for c in VALUES))
    rejects = spark.createDataFrame([("s", day(3), "1"), ("s", day(3), "2")], "source string, run_at timestamp, id string")
    runs = spark.createDataFrame([("s", day(n), n != 2, 1) for n in range(1, 7)], "source string, run_at timestamp, complete boolean, products long")
    got = {(r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.title) for r in history.product_versions(rows, rejects, runs).collect()}
    assert got == {("s_1", 1, 4, "a"), ("s_1", 5, 6, "a"), ("s_1", 6, None, "c"), ("s_2", 1, 5, "b")}


def test_ids_stay_unique_across_sources(spark):
    """Invented rows: two sources give the same new id, and a stored row of a third holds another."""
    columns = "source string, run_at timestamp, page int, pos int, id string"
    day = dt.datetime(2026, 1, 1)
    new = spark.createDataFrame([("a", day, 1, 0, "a_b_1"), ("a_b", day, 1, 0, "a_b_1"), ("a", day, 1, 1, "a_2")], columns)
    batch = new.union(spark.createDataFrame([("a", day, 1, 2, "a_c_3"), ("a", day, 1, 3, "a_4")], columns))
    stored = spark.createDataFrame([("a_c", "a_c_3"), ("a", "a_4")], "source string, id string")
    assert {(r.source, r.id) for r in sync.first_source_per_id(new).collect()} == {("a", "a_b_1"), ("a", "a_2")}
    assert {(r.source, r.pos, r.id) for r in sync.taken_ids(batch, stored, new).collect()} == {("a_b", 0, "1"), ("a", 2, "c_3")}


def test_sync_rejects(spark, small, model):
    got = {(r.source, r.run_at, r.page, r.pos, r.id, r.reason) for r in jobs.sync_rejects(spark, small).collect()}
    bad = {(r["source"], r["run_at"], r["page"], r["pos"], reject_id(r["element"]), r["reason"]) for r in model.latest_rejects()}
    assert {r for r in got if r[5] != "id_taken"} == bad


def test_refresh_stored_products(spark, small, model):
    got, today = by_id(jobs.refresh_stored_products(spark, small)), {(n["source"], n["id"]): n for n in model.batch()}
    assert len(got) == len(model.products)
    refreshed = 0
    for old in model.products:
        new, n = got[old["id"]], today.get((old["source"], old["id"]))
        assert new["created_at"] == old["created_at"]
        if n is None:
            assert new == old
            continue
        refreshed += 1
        assert all(new[c] == n[c] for c in PRODUCT_NAMES if c != "metadata")
        if n["image_url"] == "":
            assert new["image_embedding"] is None and new["info_embedding"] is None
        elif new["info_embedding"] != old["info_embedding"]:
            text = info_text(n)[:500]
            assert new["info_embedding"] == (stand_in(text.encode()) if text.strip() else None)
    assert refreshed


def usable(v):
    return v is not None and len(v) == 768 and all(x is not None and math.isfinite(x) for x in v)


def test_png_pixels():
    """A made-up picture written with each row filter reads back; a cut-off file doesn't."""
    pixels = np.random.default_rng(1).integers(0, 256, (3, 4, 3), dtype=np.uint8)
    left = np.diff(pixels[1], axis=0, prepend=np.zeros((1, 3), np.uint8))
    rows = b"".join(bytes([f]) + r.tobytes() for f, r in enumerate((pixels[0], left, pixels[2] - pixels[1])))

    def part(kind, data):
        return struct.pack(">I4s", len(data), kind) + data + struct.pack(">I", zlib.crc32(kind + data))

    file = (b"\x89PNG\r\n\x1a\n" + part(b"IHDR", struct.pack(">IIBBBBB", 4, 3, 8, 2, 0, 0, 0))
            + part(b"IDAT", zlib.compress(rows)) + part(b"IEND", b""))
    assert (towers.png_pixels(file) == pixels).all()
    with pytest.raises((ValueError, struct.error, zlib.error)):
        towers.png_pixels(file[:len(file) // 2])


def test_suggest_categories(spark, small, model):
    network = onnxruntime.InferenceSession(next(e["model"] for e in load(small, "encoder") if e["tower"] == "text"))
    names = sorted(set(model.taxonomy.values()))
    vectors = {n: network.run(None, {"tokens": towers.text_tokens(n.encode())[None]})[0][0].astype(float) for n in names}
    got = {r.id: r for r in jobs.suggest_categories(spark, small).collect()}
    wanted = {p["id"]: np.array(p["image_embedding"], float) for p in model.products
              if usable(p["image_embedding"]) and any(p["image_embedding"])}
    assert set(got) == set(wanted)
    for i, v in wanted.items():
        cosines = {n: v @ t / (np.linalg.norm(v) * np.linalg.norm(t)) for n, t in vectors.items()}
        assert got[i].similarity == pytest.approx(max(cosines.values()), abs=1e-12)
        assert cosines[got[i].category] == pytest.approx(got[i].similarity, abs=1e-12)


def test_embed_model_vectors(spark, small, model):
    rows = jobs.embed_model_vectors(spark, small).collect()
    assert {r.id for r in rows} == {n["id"] for n in model.new() if n["image_url"] != ""}
    assert all(usable(r.info_embedding) for r in rows) and any(r.image_embedding for r in rows)
