"""License scans: which licences a text names, and what its licence expressions allow.

An Aho-Corasick automaton finds licence phrases and notices in one pass over a
text's words. Expressions behind an SPDX tag, such as ``MIT OR GPL-2.0-only WITH
Classpath-exception-2.0``, are read by a shunting-yard parser.
"""

import re
from collections.abc import Callable
from itertools import product

import ahocorasick
from pyspark.sql import Column, DataFrame

from catalogflow.llm.texts import per_text

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further phrases, the label they give and how surely they license the text.
NOTICES = {
    "lesser general public license": ("lgpl", 0.9), "affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9), "eclipse public license": ("epl", 0.9),
    "bsd license": ("bsd", 0.8), "isc license": ("isc", 0.8), "boost software license": ("bsl", 0.9),
    "cc0": ("cc0", 0.8), "creative commons zero": ("cc0", 0.8), "released into the public domain": ("public-domain", 0.8),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "all rights reserved": ("reserved", 0.5),
}
# Short names and other spellings.
NOTICES |= {
    f"{name}{version}": (label, 0.8) for name, label in (("gpl", "gpl"), ("lgpl", "lgpl"), ("agpl", "agpl"))
    for version in ("v2", "v3", " v2", " v3", "2", "3", " license", " licence")
}
NOTICES |= {
    "gnu gpl": ("gpl", 0.8), "gnu lgpl": ("lgpl", 0.8), "gnu agpl": ("agpl", 0.8), "apache 2 0": ("apache", 0.8),
    "bsd 2 clause": ("bsd", 0.8), "bsd 3 clause": ("bsd", 0.8), "2 clause bsd": ("bsd", 0.8), "3 clause bsd": ("bsd", 0.8),
    "the unlicense": ("public-domain", 0.8), "unlicense org": ("public-domain", 0.8), "mpl 2 0": ("mpl", 0.8), "epl 2 0": ("epl", 0.8),
    "mit licensed": ("mit", 0.8), "mit licence": ("mit", 0.8), "apache licence": ("apache", 0.8), "general public licence": ("gpl", 0.8),
}
# Creative Commons licences are named by letters, by words or by their address.
CONDITIONS = {
    "nc": ("nc", "noncommercial", "non commercial"), "sa": ("sa", "sharealike", "share alike"),
    "nd": ("nd", "noderivatives", "no derivatives", "noderivs"),
}
NOTICES |= {
    " ".join(words): (f"cc-by{form}", 0.8) for form in ("", "-sa", "-nc", "-nd", "-nc-sa", "-nc-nd")
    for words in product(("cc by", "creative commons by", "creative commons attribution", "creativecommons org licenses by"),
                         *(CONDITIONS[part] for part in form.split("-")[1:]))
}
BASE_CERTAINTY = 0.8
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]+)", re.IGNORECASE)

# What a licence asks of those who use the text, from nothing much to a closed door.
PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, CLOSED = range(4)
TERMS = ("permissive", "weak copyleft", "copyleft", "closed")
FAMILIES = {
    "mit": ("mit", PERMISSIVE), "apache": ("apache", PERMISSIVE), "bsd": ("bsd", PERMISSIVE),
    "isc": ("isc", PERMISSIVE), "bsl": ("bsl", PERMISSIVE), "cc0": ("cc0", PERMISSIVE),
    "unlicense": ("public-domain", PERMISSIVE), "cc": ("cc-by", PERMISSIVE),
    "0bsd": ("bsd", PERMISSIVE),
    "cc-by-sa": ("cc-by-sa", COPYLEFT), "cc-by-nc": ("cc-by-nc", CLOSED), "cc-by-nd": ("cc-by-nd", CLOSED),
    "cc-by-nc-sa": ("cc-by-nc-sa", CLOSED), "cc-by-nc-nd": ("cc-by-nc-nd", CLOSED), "lgpl": ("lgpl", WEAK_COPYLEFT),
    "mpl": ("mpl", WEAK_COPYLEFT), "epl": ("epl", WEAK_COPYLEFT), "gpl": ("gpl", COPYLEFT), "agpl": ("agpl", COPYLEFT),
}
PART = re.compile(r"[ \t]*([()]|[a-z0-9+]+(?:[.-]+[a-z0-9+]+)*)", re.IGNORECASE)
VERSION = re.compile(r"v?[0-9][0-9.]*\+?$")
BINDS = {"or": 1, "and": 2, "with": 3}
NOT_WORD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, terms string")


def family(licence: str) -> tuple[str, int] | None:
    """The label and terms of the longest known beginning of a licence's name; a version may be joined to it, as in GPLv2."""
    parts = licence.lower().split("-")[:4]
    names = ["-".join(parts[:n]) for n in range(len(parts), 0, -1)]
    return next((FAMILIES[name] for name in (*names, VERSION.sub("", parts[0])) if name in FAMILIES), None)


def evaluate(expression: str) -> tuple[set[str], int] | None:
    """The labels in a licence expression and its terms; None if it is malformed.

    OR lets the user choose, so the mildest side counts; AND binds to the
    strictest; WITH adds an exception, which softens copyleft by one step.
    """
    values: list[tuple[set[str], int]] = []
    waiting: list[str] = []

    def apply() -> None:
        sign, (right, r), (left, l) = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            values.append((left, l - 1 if l in (WEAK_COPYLEFT, COPYLEFT) else l))
        else:
            values.append((left | right, min(l, r) if sign == "or" else max(l, r)))

    after_value = False
    for token in re.findall(r"[()]|[^()\s]+", expression.lower()):
        if (token in BINDS or token == ")") != after_value:
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                apply()
            waiting.append(token)
            after_value = False
        else:
            label, terms = family(token) or (token, CLOSED)
            values.append(({label}, terms))
            after_value = True
    if not after_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def leading_expression(text: str) -> str:
    """The longest licence expression at the start of a text that may go on with something else.

    Prose can go on with a small "and" or "or": what follows one must look like a licence.
    """
    at = end = depth = 0
    before, after_value = "", False
    while part := PART.match(text, at):
        token, at = part[1], part.end()
        if (token.lower() in BINDS or token == ")") != after_value:
            break
        if token in "()":
            depth += 1 if token == "(" else -1
        elif before in BINDS and token.isalpha() and not family(token):
            break
        else:
            after_value = token.lower() not in BINDS
        if depth < 0:
            break
        if after_value and not depth:
            end = at
        before = token
    return text[:end]


def scan_licenses() -> Callable[[Column], Column]:
    """A column function that lists the licences of a text.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where the
    base phrases stand; ``labels`` adds what notices and expressions name.
    ``score`` is the certainty that the text is licensed, ``terms`` what its
    expressions demand together (null without one). Texts that are empty or
    null have no words, no labels and a score of 0.
    """
    def start():
        finder = ahocorasick.Automaton()
        for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
            finder.add_word(f" {phrase} ", phrase)
        finder.make_automaton()

        def one(text: str):
            words = text.encode().lower().translate(NOT_WORD).split()
            line = f" {b' '.join(words).decode()} "
            places, notices, doubt, tagged = [], {}, 1.0, False
            for end, phrase in finder.iter(line):
                if phrase in BASE_PHRASES:
                    places.append((end - len(phrase) - 1, BASE_PHRASES[phrase]))
                    doubt *= 1 - BASE_CERTAINTY
                elif phrase == TAG:
                    tagged = True
                else:
                    # Of notices that begin at one place, the longest comes last and counts.
                    notices[end - len(phrase)] = NOTICES[phrase]
            labels = {label for label, _ in notices.values()}
            for _, certainty in notices.values():
                doubt *= 1 - certainty
            terms = None
            for found in EXPRESSION.finditer(text) if tagged else ():
                if value := evaluate(found[1].rstrip(" \t.-")) or evaluate(leading_expression(found[1])):
                    labels |= value[0]
                    terms = max(value[1], terms or 0)
                    doubt = 0.0
            base = {label for _, label in places}
            first, last = (line.count(" ", 0, at) for at in (min(places)[0], max(places)[0])) if places else (None, None)
            return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)),
                    1 - doubt, None if terms is None else TERMS[terms])

        return one

    return per_text(FIELDS, start)


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licences found in its whole text."""
    return docs.select(doc_id, scan_licenses()(docs[text]).alias("found")).select(doc_id, "found.*")
