"""A brute-force, single-process model of the catalog rules, for tests.

It reads small tables into Python objects and applies each rule directly,
row by row, so the Spark operators can be compared with it on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

from .html_model import html_text

PAGE_SIZE = 250
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def load(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in rows]


def loads_ordered(text):
    return json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))


def canonical(value):
    """Comparable form of a JSON value that keeps key order."""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


# ---------------------------------------------------------------- pages

def classify(row):
    if row["status"] != 200:
        return "http_error", None
    if row["body"] is None:
        return "no_body", None
    try:
        d = json.loads(row["body"])
    except ValueError:
        return "not_json", None
    if not isinstance(d, dict):
        return "not_json", None
    if not isinstance(d.get("products"), list):
        return "no_products", None
    return "ok", len(d["products"])


def dedupe_pages(feed_pages):
    groups = defaultdict(list)
    for r in feed_pages:
        groups[(r["source"], r["run_at"], r["page"])].append(r)
    out = {}
    for key, rows in groups.items():
        tagged = [(r, *classify(r)) for r in rows]
        usable = [t for t in tagged if t[1] == "ok"]
        if usable:
            r, _, n = max(usable, key=lambda t: (t[0]["fetched_at"], t[0]["body"]))
            out[key] = dict(ok=True, status=r["status"], fetched_at=r["fetched_at"],
                            body=r["body"], n=n)
        else:
            r = max(rows, key=lambda r: (r["fetched_at"], r["status"]))
            out[key] = dict(ok=False, status=r["status"], fetched_at=r["fetched_at"],
                            body=None, n=None)
    return out


def completeness(pages):
    snaps = defaultdict(dict)
    for (s, t, p), v in pages.items():
        snaps[(s, t)][p] = v
    out = {}
    for key, by_page in snaps.items():
        page, included, products = 1, [], 0
        while True:
            v = by_page.get(page)
            if v is None:
                reason = "missing"
                break
            if not v["ok"]:
                reason = "failed"
                break
            if v["n"] == 0:
                reason = "empty"
                break
            included.append(page)
            products += v["n"]
            if v["n"] < PAGE_SIZE:
                reason = "short"
                break
            page += 1
        out[key] = dict(pages_read=len(included), products=products, stop_page=page,
                        stop_reason=reason, complete=reason in ("empty", "short"),
                        included=included)
    return out


def flatten(feed_pages):
    pages = dedupe_pages(feed_pages)
    comp = completeness(pages)
    rows = []
    for (s, t), c in comp.items():
        for p in c["included"]:
            elements = loads_ordered(pages[(s, t, p)]["body"])["products"]
            for pos, e in enumerate(elements):
                rows.append(dict(source=s, run_at=t, page=p, pos=pos, element=e))
    return rows


# ---------------------------------------------------------------- products

def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def reject_id(e):
    return text(e.get("id")) if isinstance(e, dict) else None


def reject_reason(e):
    if not isinstance(e, dict):
        return "not_object"
    idt = text(e.get("id"))
    if idt is None or idt == "":
        return "no_id"

    def bad_list(key, ok):
        if key not in e or e[key] is None:
            return False
        v = e[key]
        return not isinstance(v, list) or any(not ok(x) for x in v)

    if bad_list("tags", lambda x: isinstance(x, str)):
        return "bad_tags"
    pt = e.get("product_type")
    if pt is not None and not isinstance(pt, str) and bool(pt):
        return "bad_type"
    if bad_list("images", lambda x: isinstance(x, dict)):
        return "bad_images"
    if bad_list("variants", lambda x: isinstance(x, dict)):
        return "bad_variants"
    return None


def parse(e):
    def keep_empty(k):
        return "" if k not in e else text(e[k])
    variants = []
    for v in e.get("variants") or []:
        variants.append(dict(price=text(v.get("price")), compare_at_price=text(v.get("compare_at_price")),
                             option1=text(v.get("option1")), title=text(v.get("title")),
                             has_price="price" in v))
    return dict(id=text(e.get("id")), handle=keep_empty("handle"), title=keep_empty("title"),
                body_html=text(e.get("body_html")), vendor=text(e.get("vendor")),
                product_type=keep_empty("product_type"),
                tags=[text(t) for t in (e.get("tags") or [])],
                published_at=text(e.get("published_at")), created_at=text(e.get("created_at")),
                updated_at=text(e.get("updated_at")),
                images=[text(i.get("src")) for i in (e.get("images") or [])],
                variants=variants)


PRICE_RE = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def parse_price(t):
    if t is None:
        return None
    core = t.strip(WS_CHARS)
    if not PRICE_RE.fullmatch(core):
        return None
    x = float(core)
    return x if math.isfinite(x) else None


def min_price(variants):
    ps = [p for p in (parse_price(v["price"]) for v in variants) if p is not None and p > 0]
    return min(ps) if ps else None


def price_label(x, rates):
    if x is None:
        return None
    return ",".join(f"{x * r:.2f}{c}" for c, r in rates)


def sale(variants):
    for v in variants:
        p = parse_price(v["price"]) if v["has_price"] else 0.0
        c = parse_price(v["compare_at_price"])
        if p is None or c is None:
            continue
        if c > p:
            return f"Sale: {p:.2f}CAD (was {c:.2f}CAD)"
    return None


def size_label(v):
    if v["option1"] not in (None, ""):
        return v["option1"]
    if v["title"] not in (None, ""):
        return v["title"]
    return None


def sizes(variants):
    out = []
    for v in variants:
        s = size_label(v)
        if s is not None and s not in out:
            out.append(s)
    return ", ".join(out) if out else None


def tag_categories(tags, taxonomy):
    return sorted({taxonomy[t.lower()] for t in tags if t.lower() in taxonomy})


def categorize(pt, tags, taxonomy):
    cats = set(tag_categories(tags, taxonomy))
    if pt:
        cats.update(w.title() for w in re.split(r"[\s&]+", pt) if w)
    if cats:
        return ", ".join(sorted(cats))
    return pt if pt not in (None, "") else None


def split_images(images):
    srcs = [s for s in images if s not in (None, "")]
    return (srcs[0] if srcs else ""), (" , ".join(srcs[1:]) if len(srcs) > 1 else None)


def metadata(r):
    return {"product_id": r["id"], "handle": r["handle"], "vendor": r["vendor"],
            "product_type": r["product_type"], "tags": r["tags"],
            "published_at": r["published_at"], "created_at": r["created_at"],
            "updated_at": r["updated_at"], "variants_count": len(r["variants"])}


def info_text(n):
    meta = n["metadata"]
    parts = [n["title"], n["brand"], n["description"], n["category"], n["gender"], n["price"],
             n["size"], "None" if meta["product_type"] is None else meta["product_type"],
             " ".join(meta["tags"])]
    return " ".join(p for p in parts if p)


def normalize(raw, store, rates, taxonomy):
    image_url, additional = split_images(raw["images"])
    handle = raw["handle"]
    base = store["base_url"].rstrip("/")
    url = f"{base}/collections/{store['collection']}/products/{handle}" if handle else ""
    return dict(
        id=f"{raw['source']}_{raw['id']}", product_url=url, affiliate_url=None,
        image_url=image_url, brand=store["brand"], title=raw["title"],
        description=html_text(raw["body_html"]),
        category=categorize(raw["product_type"], raw["tags"], taxonomy),
        gender=store["gender"], metadata=metadata(raw), size=sizes(raw["variants"]),
        second_hand=store["second_hand"], country=store["country"],
        tags=raw["tags"] or None, price=price_label(min_price(raw["variants"]), rates),
        sale=sale(raw["variants"]), additional_images=additional, other=None)


class Model:
    """All rule outputs over one tables folder."""

    def __init__(self, tables_dir: str):
        self.feed_pages = load(tables_dir, "feed_pages")
        self.stores = {s["source"]: s for s in load(tables_dir, "stores")}
        self.rates = [(r["code"], r["rate"]) for r in sorted(load(tables_dir, "rates"),
                                                             key=lambda r: r["ord"])]
        self.taxonomy = {t["tag"]: t["category"] for t in load(tables_dir, "taxonomy")}
        self.products = load(tables_dir, "products")
        self.pages = dedupe_pages(self.feed_pages)
        self.completeness = completeness(self.pages)
        self.flat = flatten(self.feed_pages)
        for r in self.flat:
            r["reason"] = reject_reason(r["element"])
        self.rejects = [r for r in self.flat if r["reason"]]
        self.raw = []
        for r in self.flat:
            if not r["reason"]:
                self.raw.append({**{k: r[k] for k in ("source", "run_at", "page", "pos")},
                                 **parse(r["element"])})
        self.normalized = []
        for r in self.raw:
            store = self.stores.get(r["source"])
            if store:
                n = normalize(r, store, self.rates, self.taxonomy)
                n.update(source=r["source"], run_at=r["run_at"], page=r["page"], pos=r["pos"])
                self.normalized.append(n)

    def latest(self):
        latest = {}
        for r in self.feed_pages:
            if r["source"] in self.stores:
                latest[r["source"]] = max(latest.get(r["source"], r["run_at"]), r["run_at"])
        return latest

    def batch(self):
        latest = self.latest()
        rows = [n for n in self.normalized if latest.get(n["source"]) == n["run_at"]]
        first = {}
        for n in sorted(rows, key=lambda n: (n["page"], n["pos"])):
            first.setdefault((n["source"], n["id"]), n)
        by_url, out = {}, []
        for n in sorted(first.values(), key=lambda n: (n["page"], n["pos"])):
            if n["product_url"] == "":
                out.append(n)
            elif (n["source"], n["product_url"]) not in by_url:
                by_url[(n["source"], n["product_url"])] = n
                out.append(n)
        return out

    def latest_rejects(self):
        latest = self.latest()
        return [r for r in self.rejects if latest.get(r["source"]) == r["run_at"]]

    def keep(self):
        keep = defaultdict(set)
        for n in self.batch():
            keep[n["source"]].add(n["id"])
        for r in self.latest_rejects():
            rid = reject_id(r["element"])
            if rid is not None:
                keep[r["source"]].add(f"{r['source']}_{rid}")
        return keep

    def may_delete(self, limited=False):
        keep, latest = self.keep(), self.latest()
        null_id = {r["source"] for r in self.latest_rejects() if reject_id(r["element"]) is None}
        out = set()
        for s, t in latest.items():
            c = self.completeness.get((s, t))
            if c and c["complete"] and not limited and keep.get(s) and s not in null_id:
                out.add(s)
        return out

    def stale(self):
        keep, may = self.keep(), self.may_delete()
        return {p["id"]: p["source"] for p in self.products
                if p["source"] in may and p["id"] not in keep[p["source"]]}

    def new(self):
        stale = self.stale()
        surv = [p for p in self.products if p["id"] not in stale]
        ids = {p["id"] for p in surv}
        urls = {(p["source"], p["product_url"]) for p in surv if p["product_url"] != ""}
        return [n for n in self.batch() if n["id"] not in ids and
                (n["product_url"] == "" or (n["source"], n["product_url"]) not in urls)]
