"""Extract the visible text, title and links from an HTML page in a single pass."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Matches a comment, a raw text element or any other tag. Unclosed ones extend to the end of input.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|template|noscript)\b[^>]*+>?
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<name>[!?/]?[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
# HTML elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)


@dataclass(frozen=True)
class Page:
    """A parsed page. `text` has one line per block, whitespace collapsed; `links` are unresolved."""

    title: str | None
    text: str
    links: list[str]


def parse_html(markup: str) -> Page:
    """Parse HTML into a `Page`, tolerating malformed markup."""
    title, links, lines, position = None, [], [[]], 0
    for tag in _MARKUP_PATTERN.finditer(markup):
        lines[-1].append(markup[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif name == "a" and (href := _HREF_PATTERN.search(tag["attributes"])):
            links.append(_unescape(href[href.lastindex]))
        elif title is None and (tag["raw"] or "").lower() == "title":
            title = _normalize_text([tag["content"]])
    lines[-1].append(markup[position:])
    return Page(
        title, "\n".join(filter(None, map(_normalize_text, filter(any, lines)))), links
    )


def _normalize_text(parts: list[str]) -> str:
    return " ".join("".join(map(_unescape, parts)).split())


def _unescape(text: str) -> str:
    # Replace huge numeric references first: they are invalid and can exceed Python's int digit limit.
    return (
        html.unescape(re.sub(r"&#[0-9]{99,};?", "\ufffd", text))
        if "&" in text
        else text
    )
