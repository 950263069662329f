"""Plain text of an HTML product body, read as HTML5.

Text nodes are taken in document order, leaving out comments and the
contents of ``script``, ``style`` and ``template``. Each node is
entity-decoded, stripped of white space and dropped when empty; the rest
are joined by one space and entity-decoded once more. An empty result is
NULL. A tag or comment that the body cuts off reaches to the end.

Most bodies are handled in the JVM: the body is split on markup with one
regular expression and the common named entities are replaced natively.
Bodies that need more (numeric or rarer named character references, elements
whose content is read by rules of their own, odd markup) are sent, and only
those, to a tokenizer in Python, in Arrow batches.
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import WS

# The rest of a tag after its name. Quoted attribute values may hold '>';
# nothing is tried twice, so that long tags need no deep stack.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\z)|'[^']*+(?:'|\z))?+)*+(?:>|\z)"

# Markup that separates text nodes and contributes no text: comments,
# script/style elements with their bodies, tags, declarations and processing
# instructions.
MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    rf"|<(script|style)(?=[\s/>]){_REST}.*?(?:</\1(?=[\s/>]){_REST}|\z)"
    rf"|</?[a-z]{_REST}"
    r"|<(?:[!?]|/[^a-z>])[^>]*+(?:>|\z)"
)

# Named references decoded natively, '&amp;' last so that one pass never
# decodes what another reference produced.
NATIVE_ENTITIES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
    ("&nbsp;", "\u00a0"), ("&copy;", "\u00a9"), ("&middot;", "\u00b7"),
    ("&amp;", "&"),
]
_NAMES = "amp|lt|gt|quot|apos|nbsp|copy|middot"

# Bodies that the native path cannot read exactly: elements with rules of their
# own, end tags without a name, tag names with "=", scripts that start with a comment,
# quotes inside an unquoted attribute value, and other character references.
FALLBACK_PATTERN = (
    r"(?is)<(?:template|textarea|title|xmp|iframe|noembed|noframes|plaintext|svg|math)\b"
    r"|</>|</?[a-z][^\s/>=]*+=|<script[^>]*>[^<]*+<!--|=\s*+[^\s\"'>][^\s>\"']*+(?:[\"']|(?<==)\s++[\"'])|[\s/]=\s*+[\"']"
    rf"|&(?!(?-i:{_NAMES});)[a-z#]"
    rf"|&amp;(?!(?-i:{_NAMES});)[a-z#]"
)


def _decode_native(c: Column) -> Column:
    for ref, char in NATIVE_ENTITIES:
        c = F.replace(c, F.lit(ref), F.lit(char))
    return c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+$", "")


def html_text_native(body: Column) -> Column:
    pieces = F.split(body, MARKUP_PATTERN)
    pieces = F.transform(pieces, lambda p: _strip(_decode_native(p)))
    pieces = F.filter(pieces, lambda p: p != "")
    text = _decode_native(F.array_join(pieces, " "))
    return F.when(text != "", text)


_BLANK = r"[\t\n\f\r ]"
_ATTRIBUTE = rf"""=?[^\t\n\f\r />=]*+(?:{_BLANK}*+={_BLANK}*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\t\n\f\r >"'][^\t\n\f\r >]*+)?+)?+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[A-Za-z][^\t\n\f\r />]*+)(?:[\t\n\f\r /]++|(?=[^\t\n\f\r />]){_ATTRIBUTE})*+(?:>|\Z)"
    r"|(?P<nothing></>)"
    r"|<(?:[!?]|/[^A-Za-z>])[^>]*+(?:>|\Z)", re.DOTALL)

# Elements whose content holds no markup: with character references, and without.
_TEXT_ONLY = {"title", "textarea"}
_RAW = {"script", "style", "xmp", "iframe", "noembed", "noframes", "plaintext"}
_SCRIPT_MARK = re.compile(r"<!--|-->|<(/?)script(?=[\t\n\f\r />])", re.IGNORECASE)


def _script_end(body: str, at: int) -> int:
    """Where the end tag of a script stands: within a comment, a script inside the script hides its own end tag."""
    in_comment = inner = False
    while mark := _SCRIPT_MARK.search(body, at):
        if mark[0] == "<!--":
            in_comment = True
        elif mark[0] == "-->":
            in_comment = inner = False
        elif not mark[1]:
            inner = in_comment
        elif inner:
            inner = False
        else:
            return mark.start()
        # "<!-->" opens a comment and closes it again.
        at = mark.start() + 2
    return len(body)


def _content_end(body: str, at: int, name: str) -> int:
    if name == "script":
        return _script_end(body, at)
    end = None if name == "plaintext" else re.compile(rf"</{name}(?=[\t\n\f\r />])", re.IGNORECASE).search(body, at)
    return end.start() if end else len(body)


def text_nodes(body: str) -> Iterator[str]:
    """The text nodes of an HTML body, decoded, without those of scripts, styles and templates."""
    at, templates, foreign, node = 0, 0, 0, ""
    while token := _TOKEN.search(body, at):
        text, at = body[at:token.start()], token.end()
        node += _html.unescape(text)
        if token["nothing"]:
            continue
        if token["cdata"] is not None:
            if foreign:
                node += token["cdata"]
                continue
            # Outside drawings and formulas this is a comment, which ends at the first ">".
            at = (body.find(">", token.start()) + 1) or len(body)
        if not templates:
            yield node
        node, name = "", (token["name"] or "").lower()
        step = -1 if token["end"] else 1
        if name == "template":
            templates = max(0, templates + step)
        elif name in ("svg", "math") and not token[0].endswith("/>"):
            foreign = max(0, foreign + step)
        elif step == 1 and not foreign and name in _TEXT_ONLY | _RAW:
            content, at = body[at:_content_end(body, at, name)], _content_end(body, at, name)
            if name not in ("script", "style"):
                node = _html.unescape(content) if name in _TEXT_ONLY else content
        elif step == 1 and name in ("script", "style"):
            at = _content_end(body, at, name)
    if not templates:
        yield node + _html.unescape(body[at:])


def html_text_python(body: str | None) -> str | None:
    """The description text of one body (used for the hard rows)."""
    stripped = (node.strip() for node in text_nodes(body or ""))
    return _html.unescape(" ".join(node for node in stripped if node)) or None


@F.arrow_udf(T.StringType())
def _html_text_udf(bodies: pa.Array) -> pa.Array:
    return pa.array(map(html_text_python, bodies.to_pylist()), pa.string())


def needs_fallback(body: Column) -> Column:
    return body.rlike(FALLBACK_PATTERN)


def html_to_text(body: Column) -> Column:
    """Description text of an HTML body column (NULL for NULL, "" or no text)."""
    hard = F.when(needs_fallback(body), body)
    return F.when(needs_fallback(body), _html_text_udf(hard)).otherwise(html_text_native(body))
