"""Prices, identities, stock and searches over all stores, compared with plain loops over the same rows."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import numpy as np
import onnxruntime
import pytest

from catalogflow.operators import history, towers
from catalogflow.plans import jobs
from catalogflow.operators.embed import StandInEncoder
from catalogflow.streaming.stock import watch_stock
from catalogflow.tables import FEED_PAGES_SCHEMA, read_table

from .model import Model, categorize, load, min_price, size_label
from .test_upkeep import usable


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


def first_rows(m):
    """The first row of each id in each snapshot, in feed order."""
    first = {}
    for r in sorted(m.raw, key=lambda r: (r["page"], r["pos"])):
        first.setdefault((r["source"], r["run_at"], r["id"]), r)
    return first


def test_price_index(spark, folder, model):
    last = {}
    for r in model.feed_pages:
        key = r["source"], r["run_at"].date()
        last[key] = max(last.get(key, r["run_at"]), r["run_at"])
    prices, ratios = {}, defaultdict(list)
    for (source, run, i), r in sorted(first_rows(model).items(), key=lambda x: x[0][1]):
        price = min_price(r["variants"])
        if last[source, run.date()] != run or price is None:
            continue
        if (source, i) in prices:
            for item in set((categorize(r["product_type"], r["tags"], model.taxonomy) or "").split(", ")) - {""}:
                ratios[run.date(), item].append(price / prices[source, i])
        prices[source, i] = price
    level, expected = defaultdict(lambda: 100.0), {}
    for day, item in sorted(ratios):
        change = math.prod(ratios[day, item]) ** (1 / len(ratios[day, item]))
        level[item] *= change
        expected[day, item] = (len(ratios[day, item]), pytest.approx(change), pytest.approx(level[item]))
    got = {(r.day, r.item): (r.products, r.change, r.level) for r in jobs.price_index(spark, folder).collect()}
    assert got == expected and got


def identities(records):
    """Merges groups of ids one record after another: (source, id) -> (first seen, identity)."""
    group, by_url, seen = {}, {}, {}
    for source, i, url, time in records:
        mine = group.setdefault((source, i), {i})
        if url:
            other = by_url.setdefault((source, url), i)
            theirs = group[source, other]
            if theirs is not mine:
                mine |= theirs
                for x in theirs:
                    group[source, x] = mine
        if time is not None:
            seen[source, i] = min(seen.get((source, i), time), time)
    late = dt.datetime.max
    return {(s, i): (seen.get((s, i)), min(ids, key=lambda x: (seen.get((s, x), late), x))) for (s, i), ids in group.items()}


def test_identities_of_the_tables(spark, folder, model):
    records = [(n["source"], n["id"], n["product_url"], n["run_at"]) for n in model.normalized]
    records += [(p["source"], p["id"], p["product_url"], p["created_at"]) for p in model.products]
    got = {(r.source, r.id): (r.first_seen, r.identity) for r in jobs.product_identities(spark, folder).collect()}
    assert got == identities(records)


def test_identities_follow_long_chains(spark):
    """Made-up records: a chain of 40 ids, each sharing a URL with the next, beside the same ids in another source."""
    day = dt.datetime(2026, 1, 1)
    chain = [("a", f"{(i * 7) % 41}", f"u{i + step}", day + dt.timedelta(days=(i * 11) % 41)) for i in range(40) for step in (0, 1)]
    apart = [("b", str(i), "", day) for i in range(40)] + [("b", "x", None, None), ("b", "y", "v", None), ("b", "z", "v", day)]
    records = chain + apart + chain[:5]
    rows = spark.createDataFrame(records, "source string, id string, product_url string, seen_at timestamp")
    got = {(r.source, r.id): (r.first_seen, r.identity) for r in history.product_identities(rows).collect()}
    assert got == identities(records)
    assert len({identity for (s, _), (_, identity) in got.items() if s == "a"}) == 1 and got["b", "y"] == (None, "z")


def stock_walk(m):
    """Every change of a size's stock, found by walking the snapshots in order."""
    elements = {(r["source"], r["run_at"], r["page"], r["pos"]): r["element"] for r in m.flat}
    state, out = {}, set()
    for (source, run, i), r in sorted(first_rows(m).items(), key=lambda x: x[0][1]):
        shown = defaultdict(list)
        element = elements[source, run, r["page"], r["pos"]]
        for v, read in zip(element.get("variants") or [], r["variants"]):
            shown[size_label(read) or ""].append(v.get("available"))
        for size, flags in shown.items():
            now = True if any(f is True for f in flags) else False if any(f is False for f in flags) else None
            if now is None:
                continue
            if state.get((source, i, size), now) != now:
                out.add((source, i, size, run, now))
            state[source, i, size] = now
    return out


def test_stock_changes_of_the_tables(spark, folder, model):
    got = [tuple(r) for r in jobs.stock_changes(spark, folder).collect()]
    assert sorted(got) == sorted(stock_walk(model))


def test_stock_stream_takes_pages_in_any_order(spark, tmp_path):
    """Made-up pages of product 1: sold out on day 2 and back on day 3, with the day between landed last."""
    def page(day, *variants):
        body = json.dumps({"products": [{"id": 1, "variants": [dict(zip(("option1", "available"), v)) for v in variants]}]})
        return "a", dt.datetime(2026, 1, day), 1, 200, dt.datetime(2026, 1, day), body

    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def arrive(*pages):
        spark.createDataFrame(pages, FEED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        return {(r.size, r.run_at.day, r.in_stock) for r in watch_stock(spark, landing, state).collect()}

    first, sold_out = page(1, ("S", True), ("M", True)), page(2, ("S", False), ("S", None), ("M", "false"))
    assert arrive(page(3, ("S", True), ("M", False)), first) == {("M", 3, False)}
    assert arrive(sold_out) == {("M", 3, False), ("S", 2, False), ("S", 3, True)}
    assert arrive(sold_out, first) == {("M", 3, False), ("S", 2, False), ("S", 3, True)}


def test_search_products(spark, folder, model):
    network = onnxruntime.InferenceSession(next(e["model"] for e in load(folder, "encoder") if e["tower"] == "text"))
    pictures = {p["id"]: np.array(p["image_embedding"], float) for p in model.products
                if usable(p["image_embedding"]) and any(p["image_embedding"])}
    # An id as a search text is a text like any other; blank texts find nothing.
    texts = ["red dress", "Red dress", "red dress", "été " * 40, min(pictures), "", " \u2003", None]
    got = defaultdict(list)
    for r in jobs.search_products(spark, folder, spark.createDataFrame([(t,) for t in texts], "search string"), k=7).collect():
        got[r.search].append((r.rank, r.id, r.similarity))
    assert set(got) == {t for t in texts if t and t.strip()}
    for text, found in got.items():
        vector = network.run(None, {"tokens": towers.text_tokens(text.encode())[None]})[0][0].astype(float)
        cosines = {i: v @ vector / np.linalg.norm(v) / np.linalg.norm(vector) for i, v in pictures.items()}
        best = sorted(cosines, key=lambda i: (-round(cosines[i], 12), i))[:7]
        assert [(n, i) for n, i, _ in sorted(found)] == list(enumerate(best, 1))
        assert all(s == pytest.approx(cosines[i], abs=1e-11) for _, i, s in found)
