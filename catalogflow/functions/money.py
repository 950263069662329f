"""Price parsing and money labels.

Prices are binary doubles. Amounts are printed with ``format_number(x,
'0.00')``, which rounds the exact binary value of the double (so 19.99 x 16.5
prints 329.83), with no thousands separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS

# A price is an optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent, with white space around it.
PRICE_PATTERN = rf"(?U)^{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*$"


def parse_price(text: Column) -> Column:
    """The double value of a price text, or NULL when it is not a finite price."""
    core = F.regexp_extract(text, PRICE_PATTERN, 1)
    parsed = F.when(text.rlike(PRICE_PATTERN), core.try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)


def money(x: Column) -> Column:
    """Two decimals, correctly rounded from the exact binary value."""
    return F.call_function("format_number", x, F.lit("0.00"))


def currency_label(base: Column, rates: list[tuple[str, float]]) -> Column:
    """``{amount}{code}`` for every (code, rate) in order, joined by ','.

    Each amount is the unrounded base times the rate, rounded once.
    """
    parts = [F.concat(money(base * F.lit(float(rate))), F.lit(code)) for code, rate in rates]
    return F.when(base.isNotNull(), F.concat_ws(",", *parts))


def sale_label(price: Column, compare: Column) -> Column:
    return F.concat(F.lit("Sale: "), money(price), F.lit("CAD (was "), money(compare), F.lit("CAD)"))
