"""The text of an HTML body, read one character at a time by the states of the HTML5 tokenizer.

Slow and plain, to check the library's patterns against. Drawings and formulas (``svg``, ``math``) aren't covered.
"""

import html

BLANK = "\t\n\f\r "
HIDDEN = ("script", "style")
DECODED = ("title", "textarea")
RAW = ("xmp", "iframe", "noembed", "noframes", "plaintext", *HIDDEN)


def is_letter(c):
    return c.isascii() and c.isalpha()


def read_tag(body, at):
    """The tag's name, and where it ends: past its ">" or at the end of the body."""
    name, state, quote = "", "name", ""
    while at < len(body):
        c = body[at]
        at += 1
        if state == "quoted":
            state = "between" if c == quote else state
        elif c == ">":
            return name.lower(), at
        elif state == "name":
            if c in BLANK or c == "/":
                state = "between"
            else:
                name += c
        elif state == "between":
            state = state if c in BLANK or c == "/" else "attribute"
        elif state in ("attribute", "after attribute"):
            if c == "=":
                state = "before value"
            elif c == "/":
                state = "between"
            else:
                state = "after attribute" if c in BLANK else "attribute"
        elif state == "before value":
            if c in "\"'":
                state, quote = "quoted", c
            elif c not in BLANK:
                state = "value"
        elif state == "value" and c in BLANK:
            state = "between"
    return name.lower(), at


def past(body, at, *marks):
    """The place behind the first of the marks."""
    while at < len(body):
        for mark in marks:
            if body.startswith(mark, at):
                return at + len(mark)
        at += 1
    return at


def read_comment(body, at):
    for short in (">", "->"):
        if body.startswith(short, at):
            return at + len(short)
    return past(body, at, "-->", "--!>")


def named_tag(body, at, mark):
    """Whether ``mark`` and a whole tag name stand here."""
    after = body[at + len(mark):at + len(mark) + 1]
    return body[at:at + len(mark)].lower() == mark and after != "" and after in BLANK + "/>"


def read_content(body, at, name):
    """Where the content of an element without markup ends."""
    escaped = twice = False
    while at < len(body):
        if name == "script" and body.startswith("<!--", at):
            escaped, at = True, at + 2
        elif name == "script" and body.startswith("-->", at):
            escaped, twice, at = False, False, at + 3
        elif name == "script" and escaped and not twice and named_tag(body, at, "<script"):
            twice, at = True, at + 7
        elif name != "plaintext" and named_tag(body, at, f"</{name}"):
            if not twice:
                return at
            twice, at = False, at + 8
        else:
            at += 1
    return at


def text_nodes(body):
    nodes, at, templates = [""], 0, 0
    while at < len(body):
        is_end = body.startswith("</", at)
        first = body[at + 1 + is_end:at + 2 + is_end]
        if body[at] != "<" or not first or not (is_end or is_letter(first) or first in "!?"):
            nodes[-1] += "" if templates else body[at]
            at += 1
        elif is_end and first == ">":
            at += 3
        elif is_letter(first):
            name, at = read_tag(body, at + 1 + is_end)
            nodes.append("")
            if name == "template":
                templates = max(0, templates + (-1 if is_end else 1))
            elif not is_end and name in DECODED + RAW:
                end = read_content(body, at, name)
                if name not in HIDDEN and not templates:
                    content = body[at:end]
                    # Decoding comes last, so what isn't to be decoded is written as references.
                    nodes[-1] = content if name in DECODED else content.replace("&", "&amp;")
                at = end
        else:
            at = read_comment(body, at + 4) if body.startswith("<!--", at) else past(body, at, ">")
            nodes.append("")
    return [html.unescape(node) for node in nodes]


def html_text(body):
    """The nodes without outer white space, joined by a space and decoded once more; None if nothing is left."""
    return html.unescape(" ".join(filter(None, map(str.strip, text_nodes(body or ""))))) or None
