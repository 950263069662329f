"""Texts of product bodies against a plain HTML5 reader and written-out cases. All bodies are made up."""

import random

import pytest
from pyspark.sql import functions as F

from catalogflow.functions.html import html_text_python, html_to_text, needs_fallback

from .html_model import html_text

CASES = [
    ("Soft <b", "Soft"), ("caf&eacute;<!-- hidden", "café"), ("cafe<!-- hidden", "cafe"),
    ("x <textarea><b>t</b></textarea> y", "x <b>t</b> y"), ("a</>b", "ab"), ("a</ b>c", "a c"), ("a</", "a</"), ("a<", "a<"),
    ("<title>a &lt; b</title>c", "a < b c"), ("<xmp>&lt;<i></xmp>c", "<<i> c"), ("a<plaintext><b>", "a <b>"),
    ("<script><!-- <script> </script> x --></script>seen", "seen"), ("<script-x>seen</script-x>", "seen"),
    ('<a href=x="y>z">', 'z">'), ('<a ="x>y">', 'y">'), ("<a href='x>y'>z", "z"), ('<a href="x>y', None),
    ("<template>a<template>b</template>c</template>d", "d"), ("a<![CDATA[b>c]]>d", "a c]]>d"), ("<svg><![CDATA[b>c]]></svg>d", "b>c d"),
    ("<svg><title>a<b>c</b></title></svg>", "a c"), ("<?php echo 1 ?>x<!doctype html>y", "x y"),
]


@pytest.mark.parametrize("body, text", CASES)
def test_written_out_cases(body, text):
    assert html_text_python(body) == text
    if "svg" not in body:
        assert html_text(body) == text


PIECES = ["<", ">", "</", "/>", "<!--", "-->", "--!>", "-", "<b>", "</b>", "<a href=", '"', "'", "=", " ", "x", "y z", "&amp;", "&lt;", "&eacute;", "&",
          "<script>", "</script>", "<style>", "</style >", "<title>", "</title>", "<textarea>", "</textarea>", "<template>", "</template>", "<xmp>",
          "</xmp>", "<!", "<?", "</>", "\n", "<p class='a'>", "<img src=a/>", "script"]


def test_random_bodies(spark):
    rng = random.Random(12)
    bodies = ["".join(rng.choices(PIECES if k % 2 else PIECES[:21], k=rng.randrange(1, 14))) for k in range(20_000)]
    wanted = list(map(html_text, bodies))
    assert list(map(html_text_python, bodies)) == wanted
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, b string").select("n", "b", html_to_text(F.col("b")).alias("text"), needs_fallback(F.col("b")).alias("hard"))
    found = rows.orderBy("n").collect()
    assert [(r["b"], r["text"]) for r in found] == list(zip(bodies, wanted))
    assert sum(not r["hard"] for r in found) > 5_000
