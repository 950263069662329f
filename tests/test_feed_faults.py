"""Feeds and product texts that are odd but usable, or look usable and aren't. All bodies are made up."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogflow.functions.html import html_to_text
from catalogflow.operators.embed import BatchEncoder
from catalogflow.operators.reports import feed_field_profile
from catalogflow.sources import feed

DAY = dt.datetime(2026, 3, 2)


def pages(spark, *bodies):
    rows = [("a", DAY, number, 200, DAY, body) for number, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "source string, run_at timestamp, page int, status int, fetched_at timestamp, body string")


def test_repeated_keys_keep_the_page(spark):
    full = json.dumps({"products": [{"id": n} for n in range(249)]})
    first = full[:-2] + ', {"id": 900, "id": 901, "images": [{"src": "x", "src": "y"}], "variants": [{"price": "1", "price": "2"}]}]}'
    landed = pages(spark, first, '{"products": [{"id": 902, "tags": [], "tags": ["a"]}]}')
    flat = feed.feed_flatten(landed)
    assert flat.count() == 251
    assert feed.snapshot_completeness(feed.dedupe_pages(landed)).first()["products"] == 251


@pytest.mark.parametrize("body, reason", [
    ('{"products": []}', "ok"), (' {"products": []}\n', "ok"), ('{"products": []} xyz', "not_json"),
    ('{"products": []} {"products": []}', "not_json"), ('{"products": []}, {}', "not_json"),
    ("{'products': []}", "not_json"), ("[1]", "not_json"), ('{"errors": 1}', "no_products"),
])
def test_pages_hold_one_json_object(spark, body, reason):
    landed = pages(spark, body)
    assert feed.validate_feed_pages(landed).first()["reason"] == reason
    assert feed.snapshot_completeness(feed.dedupe_pages(landed)).first()["complete"] == (reason == "ok")


@pytest.mark.parametrize("body, text", [
    ("<b " + "x" * 50_000 + ">bold</b> end", "bold end"),
    ("<b " + "a=1 " * 20_000 + ">bold</b> end", "bold end"),
    # A cut-off tag reaches to the end.
    ("Sizes S<M run small " + "x" * 50_000, "Sizes S"),
    ("A &AMP; B", "A & B"), ("&COPY; x", "© x"), ("a<3 b &eacute;", "a<3 b é"),
    ("<!-->seen", "seen"), ("<!-- a --!>seen", "seen"), ('<a title="1 > 0">x</a>', "x"), ("one<!-- -->two", "one two"),
])
def test_text_of_odd_bodies(spark, body, text):
    got = spark.createDataFrame([(body,)], "b string").select(html_to_text(F.col("b"))).first()[0]
    assert got == text


def test_one_bad_input_gets_no_vector(spark):
    def load():
        def model(inputs):
            if b"bad" in inputs:
                raise ValueError("can't be read")
            return [[float(len(x))] for x in inputs]

        return model

    rows = spark.createDataFrame([(b"a",), (b"bad",), (b"abc",), (None,)], "x binary").coalesce(1)
    vectors = [r["v"] for r in BatchEncoder(load, dim=1).encode(rows, "x", "v").collect()]
    assert vectors == [[1.0], None, [3.0], None]


def test_field_types_add_up(spark, data_root):
    landed = spark.read.parquet(f"{data_root}/odd/feed_pages.parquet")
    flat = feed.feed_flatten(landed, with_variant=True)
    wanted, sources, total = Counter(), {}, Counter()
    names = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    products = [(r["run_at"], r["source"], json.loads(r["product"])) for r in flat.drop("pv").collect()]
    products = [p for p in products if isinstance(p[2], dict)]
    fields = {(run, field) for run, _, product in products for field in product}
    for run, source, product in products:
        total[run] += 1
        for field in (field for day, field in fields if day == run):
            key = run, field, names[type(product[field])] if field in product else "missing"
            wanted[key] += 1
            sources.setdefault(key, set()).add(source)
    found = {(r["run_at"], r["field"], r["json_type"]): (r["products"], r["sources"]) for r in feed_field_profile(flat).collect()}
    assert found == {key: (count, len(sources[key])) for key, count in wanted.items()} and len(found) > 10


def test_models_get_a_few_hundred_inputs_at_once(spark):
    """The made-up model's vectors tell how many inputs came together; a null input gets none."""
    rows = spark.range(3_000).coalesce(1).selectExpr("id", "if(id = 5, null, cast(string(id) as binary)) AS data")
    encoder = BatchEncoder(lambda: lambda inputs: [[float(len(inputs)), float(x)] for x in inputs], 2)
    found = {r.id: r.v for r in encoder.encode(rows, "data", "v").collect()}
    assert found.pop(5) is None and len(found) == 2_999
    assert all(v[1] == i and v[0] <= 256 for i, v in found.items())
