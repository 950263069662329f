"""Golden cases of the product rules on small hand-built feeds (made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from catalogflow.functions.html import html_text_python, html_to_text
from catalogflow.operators import products as P
from catalogflow.operators.dimensions import taxonomy_map
from catalogflow.sources import feed
from catalogflow.tables import FEED_PAGES_SCHEMA

RUN = dt.datetime(2026, 3, 2)
RATES = [("CAD", 1.0), ("USD", 0.72), ("EUR", 0.67), ("GBP", 0.57), ("CZK", 16.5), ("PLN", 2.9)]
TAXONOMY = [("hoodie", "Hoodies"), ("hoodies", "Hoodies"), ("zip up", "Hoodies"),
            ("denim", "Denim"), ("jeans", "Denim"), ("knitwear", "Knitwear"),
            ("sweater", "Knitwear"), ("tee", "Tees"), ("tees", "Tees"),
            ("longsleeve", "Longsleeves"), ("sweatpants", "Sweatpants"), ("jacket", "Jackets"),
            ("basics", "Basics"), ("tops", "Tops"), ("bottoms", "Bottoms"),
            ("small goods", "Small Goods")]
MISSING = object()


def variant(price=MISSING, compare=MISSING, option1=MISSING, title=MISSING):
    v = {}
    for k, x in (("price", price), ("compare_at_price", compare), ("option1", option1),
                 ("title", title)):
        if x is not MISSING:
            v[k] = x
    return v


def pages_of(spark, products_by_page, source="shop_a"):
    rows = [(source, RUN, i + 1, 200, RUN, json.dumps({"products": ps}))
            for i, ps in enumerate(products_by_page)]
    return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)


def raw_of(spark, products):
    return P.parse_raw_products(feed.feed_flatten(pages_of(spark, [products]), with_variant=True))


def one_column(spark, products, column):
    rows = raw_of(spark, products).select("pos", column.alias("x")).orderBy("pos").collect()
    return [r.x for r in rows]


PRICE_CASES = [
    ([variant("140.00", option1="M")],
     "140.00CAD,100.80USD,93.80EUR,79.80GBP,2310.00CZK,406.00PLN", None, "M"),
    ([variant("19.99", option1="S")],
     "19.99CAD,14.39USD,13.39EUR,11.39GBP,329.83CZK,57.97PLN", None, "S"),
    ([variant("10.25", title="Default Title")],
     "10.25CAD,7.38USD,6.87EUR,5.84GBP,169.12CZK,29.72PLN", None, "Default Title"),
    ([variant("80", "100", "M"), variant("50", "90", "S"), variant("60", option1="M")],
     "50.00CAD,36.00USD,33.50EUR,28.50GBP,825.00CZK,145.00PLN",
     "Sale: 80.00CAD (was 100.00CAD)", "M, S"),
    ([variant("0", "20", "", "L"), variant("-5", option1="l"), variant("n/a")],
     None, "Sale: 0.00CAD (was 20.00CAD)", "L, l"),
    ([variant(compare="20")], None, "Sale: 0.00CAD (was 20.00CAD)", None),
    ([variant(None, "20")], None, None, None),
    ([variant("50", "50"), variant("50", "")],
     "50.00CAD,36.00USD,33.50EUR,28.50GBP,825.00CZK,145.00PLN", None, None),
    ([], None, None, None),
    ([variant(45.0, option1=42), variant("nan"), variant("1_000"), variant("12d"),
      variant(" 7.5e1 ", "1e400")],
     "45.00CAD,32.40USD,30.15EUR,25.65GBP,742.50CZK,130.50PLN", None, "42"),
]


def test_price_sale_size(spark):
    products = [{"id": i, "variants": v} for i, (v, _, _, _) in enumerate(PRICE_CASES)]
    prices = one_column(spark, products, P.multi_currency_price(F.col("variants"), RATES))
    sales = one_column(spark, products, P.sale(F.col("variants")))
    sizes = one_column(spark, products, P.variant_sizes(F.col("variants")))
    for i, (_, price, sale, size) in enumerate(PRICE_CASES):
        assert (prices[i], sales[i], sizes[i]) == (price, sale, size), i


CATEGORY_CASES = [
    ("zip up hoodie", [], "Hoodie, Up, Zip"),
    ("Hoodies & Tops", ["HOODIE", "tops"], "Hoodies, Tops"),
    ("men's t-shirt", ["Tee"], "Men'S, T-Shirt, Tees"),
    ("", ["jeans", "denim", " tee", "new"], "Denim"),
    ("&", [], "&"),
    (None, [], None),
    ("knit wear\x1ftop", ["ZIP UP"], "Hoodies, Knit, Top, Wear"),
]


def test_categories(spark):
    tax = taxonomy_map(spark.createDataFrame(TAXONOMY, "tag string, category string"))
    products = [{"id": i, "product_type": t, "tags": g} for i, (t, g, _) in enumerate(CATEGORY_CASES)]
    got = one_column(spark, products, P.categorize(F.col("product_type"), F.col("tags"), tax))
    assert got == [c for _, _, c in CATEGORY_CASES]


HTML_CASES = [
    ("<p> Soft </p><p>cotton</p>", "Soft cotton"),
    ("un<b>lined</b>.", "un lined ."),
    ("A &amp;amp; B", "A & B"),
    ('<script>var t="</p>";</script><!-- x --><p>ok</p>', "ok"),
    ("<p>a < b</p>", "a < b"),
    ("<p>&nbsp;</p>", None),
    ("", None),
    (None, None),
    ('<a title="x>y">link</a> &eacute;t&#233; <style>p{}</style>', "link été"),
    ("<template><p>hidden</p></template>shown", "shown"),
    ("<p>line\tinner  space </p>", "line\tinner  space"),
]


@pytest.mark.parametrize("body,text", HTML_CASES)
def test_html_python_helper(body, text):
    assert html_text_python(body) == text


def test_html_column(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(HTML_CASES)], "i int, b string")
    got = [r.x for r in df.select("i", html_to_text(F.col("b")).alias("x")).orderBy("i").collect()]
    assert got == [t for _, t in HTML_CASES]


def test_images_and_info_text(spark):
    products = [
        {"id": 1, "images": [{"src": None}, {"src": "a"}, {"src": ""}, {"src": "b"}, {"src": "b"}]},
        {"id": 2},
    ]
    raw = raw_of(spark, products).orderBy("pos")
    rows = raw.select(P.image_url(F.col("images")).alias("u"),
                      P.additional_images(F.col("images")).alias("a")).collect()
    assert [(r.u, r.a) for r in rows] == [("a", "b , b"), ("", None)]


def test_info_text_rules(spark):
    stores = spark.createDataFrame(
        [("shop_a", "Shop A", "https://a.example/", "shop-all", "man", "CA", False)],
        "source string, brand string, base_url string, collection string, gender string, "
        "country string, second_hand boolean")
    rates = spark.createDataFrame([(i + 1, c, r) for i, (c, r) in enumerate(RATES)],
                                  "ord int, code string, rate double")
    tax = spark.createDataFrame(TAXONOMY, "tag string, category string")
    products = [{"id": 1, "title": "Cap", "product_type": "hat", "tags": ["new"]},
                {"id": 2, "title": "Cap", "product_type": None},
                {"id": 3, "title": "Cap"}]
    norm = P.normalize_products(raw_of(spark, products), stores, rates, tax)
    got = [r.t for r in norm.orderBy("pos").select(P.info_text_of(norm).alias("t")).collect()]
    assert got == ["Cap Shop A Hat man hat new", "Cap Shop A man None", "Cap Shop A man"]
    urls = [r.product_url for r in norm.orderBy("pos").collect()]
    assert urls == ["", "", ""]


def test_rejects_keep_the_page(spark):
    products = [{"id": 1, "tags": [None]}, {"id": 2, "images": [None]}, {"id": 3, "variants": [None]},
                "not a product", {"id": ""}, {"id": 4, "product_type": 7}, {"id": 5, "product_type": 0},
                {"id": 6, "tags": "jeans"}, {"id": 7}]
    flat = feed.feed_flatten(pages_of(spark, [products]), with_variant=True)
    rejects = {r.pos: (r.reason, r.id) for r in P.quarantine_bad_rows(flat).collect()}
    assert rejects == {0: ("bad_tags", "1"), 1: ("bad_images", "2"), 2: ("bad_variants", "3"),
                       3: ("not_object", None), 4: ("no_id", ""), 5: ("bad_type", "4"),
                       7: ("bad_tags", "6")}
    kept = sorted(r.pos for r in P.parse_raw_products(flat).collect())
    assert kept == [6, 8]


@pytest.mark.parametrize("sizes,rows,complete", [
    ([250, 250, 10, 250], 510, True),
    ([250, 0], 250, True),
    ([250, "error", 250], 250, False),
    ([0], 0, True),
])
def test_paging(spark, sizes, rows, complete):
    landed = []
    for i, n in enumerate(sizes):
        if n == "error":
            landed.append(("shop_a", RUN, i + 1, 503, RUN, "<html>busy</html>"))
        else:
            body = json.dumps({"products": [{"id": i * 1000 + j} for j in range(n)]})
            landed.append(("shop_a", RUN, i + 1, 200, RUN, body))
    fp = spark.createDataFrame(landed, FEED_PAGES_SCHEMA)
    pages = feed.dedupe_pages(fp)
    comp = feed.snapshot_completeness(pages).first()
    assert (comp.products, comp.complete) == (rows, complete)
    assert feed.feed_flatten(fp).count() == rows


@pytest.mark.parametrize("url", [
    "https://CDN.Example.com/a.jpg", "https://user:pw@cdn.example.com:8443/a.jpg",
    "http://cdn.example.com", "//cdn.example.com/a.jpg", "https://[2001:DB8::1]:443/a.png",
    "not a url", "/relative/a.jpg", "https://cdn.example.com?x=1", "ftp://files.example/x"])
def test_url_host_matches_standard_parser(spark, url):
    from urllib.parse import urlsplit

    from catalogflow.operators.reports import url_host
    got = spark.createDataFrame([(url,)], "u string").select(url_host(F.col("u"))).first()[0]
    assert got == urlsplit(url).hostname
