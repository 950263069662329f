"""Text rules shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.split``/``str.strip`` see it: Unicode
# White_Space plus the separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
WS_CLASS_BODY = r"\s\x{1c}-\x{1f}"


def strip_ws(c: Column) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or white space only."""
    return c.rlike(rf"(?U)^{WS}*$")


def title_case_word(w: Column) -> Column:
    """Title-case one word: in every run of cased letters the first is upper
    case and the rest lower case; other characters are kept ("men's" gives
    "Men'S", "t-shirt" gives "T-Shirt")."""
    runs = F.regexp_extract_all(w, F.lit(r"(\p{LC}+|\P{LC}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(r"^\p{LC}"), F.initcap(r)).otherwise(r)), "")


def type_words(product_type: Column) -> Column:
    """Split a product type on runs of white space or '&' and title-case each piece."""
    pieces = F.split(product_type, rf"(?U)[{WS_CLASS_BODY}&]+")
    pieces = F.filter(pieces, lambda p: p != "")
    return F.transform(pieces, title_case_word)


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)
