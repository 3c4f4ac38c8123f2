"""Elements and text of HTML pages, found in one scan over a page's tags.

The scan follows how deep elements of one name are nested, reads quoted attribute values whole and
skips comments and scripts. It runs in Python workers: cutting pages with regular
expressions in the JVM can't follow the depth and took ten times as long.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from pyspark.sql import Column
from pyspark.sql import functions as F

_SKIPPED = r"<!--.*?(?:-->|\Z)|<(?:script|style)\b.*?</(?:script|style)\s*>"
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+"""
_ATTRIBUTE = re.compile(r"""([^\s=>/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?""")
_ANY_TAG = re.compile(rf"{_SKIPPED}|<[/!?a-z](?:{_ATTRIBUTES})>", re.I | re.S)


@dataclass(frozen=True)
class Element:
    """Elements of one tag name: all of them, those with the class `token` among others, or those
    whose class attribute is exactly `classes`."""

    tag: str
    token: str = ""
    classes: str = ""

    def fits(self, attributes: str) -> bool:
        wanted = self.classes or self.token
        if wanted not in attributes:
            return False
        if not wanted:
            return True
        given = next((a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes) if name.lower() == "class"), "")
        return given == self.classes if self.classes else self.token in given.split()


class Scan:
    """Finds several kinds of elements in one pass over a page's tags."""

    def __init__(self, *elements: Element) -> None:
        self.elements = elements
        names = "|".join(sorted({e.tag for e in elements}))
        self._tags = re.compile(rf"{_SKIPPED}|<(/?)({names})(?=[\s/>])({_ATTRIBUTES})>", re.I | re.S)
        self._fitting = lru_cache(10_000)(self._fits)  # pages repeat the same few opening tags

    def _fits(self, name: str, attributes: str) -> list[int]:
        return [i for i, e in enumerate(self.elements) if e.tag == name.lower() and e.fits(attributes)]

    def spans(self, markup: str) -> list[list[tuple[int, int]]]:
        """Where the inner markup of each kind's elements starts and ends, in page order.

        Elements inside one another all count. One that is never closed runs to the end.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in self.elements]
        waiting: dict[str, list[list[tuple[int, int]]]] = {e.tag: [] for e in self.elements}
        for tag in self._tags.finditer(markup):
            closing, name, attributes = tag.groups()
            if name is None:
                continue
            depth = waiting[name.lower()]
            if not closing:
                fitting, opened = self._fitting(name, attributes), []
                for i in fitting:
                    opened.append((i, len(found[i])))
                    found[i].append((tag.end(), len(markup)))
                depth.append(opened)
            elif depth:
                for i, place in depth.pop():
                    found[i][place] = (found[i][place][0], tag.start())
        return found

    def markups(self, markup: str) -> list[list[str]]:
        """Inner markup of each kind's elements, in page order."""
        return [[markup[a:b] for a, b in spans] for spans in self.spans(markup)]


def text(markup: str) -> str:
    """Text content without the white space around it (non-breaking spaces included)."""
    return unescape(_ANY_TAG.sub("", markup)).strip()


def read_pages(read: Callable[[str], object], schema: str, html: str = "html") -> Column:
    """What `read` finds in each page, a null page read as empty.

    Pages go to the Python workers a few at a time. Arrow batches hold ten thousand rows, and
    that many whole pages with all their texts would fill a worker's memory.
    """
    return F.udf(read, schema, useArrow=False).asNondeterministic()(F.coalesce(html, F.lit("")))
