"""Main text of web pages by scoring the tree of their elements.

Each paragraph gives points for its length and commas to the elements around it,
fewer with each level; an element's points shrink with the share of its text that
stands in links. The best element is kept, and so are its siblings, however short,
unless much of their text stands in links and they come nowhere near it.
Menus, headers, notices, adverts, forms and reader comments are left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from audiencelab.sources.tables import read_table

#: Elements that never hold article text.
SKIPPED = set("head nav header footer aside form button select textarea menu dialog noscript template iframe object svg math canvas audio video".split())
#: Words in a class, id or role that name parts around an article, whatever else is there.
OUTSIDE = set("ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu footer breadcrumb breadcrumbs cookie cookies consent gdpr comment comments disqus respond newsletter subscribe".split())
#: Words that do so unless a word of ``INSIDE`` stands beside them.
DOUBTFUL = set("header masthead sidebar banner notice alert popup modal overlay share sharing social related recommended widget toolbar pagination login signup search complementary contentinfo".split())
INSIDE = set("article content main body post entry story text".split())
BLOCKS = set("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary fieldset hr center".split())
#: Blocks that hold text themselves and pass their points to the element around them.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre figcaption summary address".split())
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "param", "track"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|xmp|noembed)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_PART = re.compile(r"[a-z]+")


def is_outside(tag: str, attributes: str) -> bool:
    """Whether an element stands around the article rather than in it."""
    if tag in SKIPPED:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    words = {w for m in _NAMES.findall(attributes) for w in _PART.findall(m.lower())}
    return bool(words & OUTSIDE or words & DOUBTFUL and not words & INSIDE)


class Page:
    """The block elements of a page and the texts in them, in page order."""

    def __init__(self, html: str):
        self.parent, self.tag = [-1], ["html"]
        self.texts: list[tuple[int, str, float]] = []  # element, text, share of it in links
        stack, skipped, depth, in_link = [0], "", 0, 0
        open_tags: Counter[str] = Counter()
        words: list[str] = []
        linked = 0

        def close_text() -> None:
            nonlocal linked
            text = " ".join("".join(words).split()) if words else ""
            if text:
                self.texts.append((stack[-1], text, min(1.0, linked / len(text))))
            words.clear()
            linked = 0

        def close_last() -> str:
            tag = self.tag[stack.pop()]
            open_tags[tag] -= 1
            return tag

        for m in _TOKEN.finditer(html):
            if text := m[5]:
                if not skipped:
                    words.append(unescape(text))
                    linked += len(words[-1]) if in_link else 0
                continue
            if not (tag := m[3]):
                continue
            tag, closing = tag.lower(), m[2] == "/"
            if skipped:  # only the same kind of element can end the part that is left out
                if tag == skipped and tag not in VOID:
                    depth += -1 if closing else 1
                    skipped = skipped if depth else ""
                continue
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                words.append(" ")
            elif not closing and is_outside(tag, m[4]) and tag not in VOID:
                if tag in BLOCKS or tag in SKIPPED:
                    close_text()
                if not m[4].endswith("/") or tag not in ("svg", "math"):
                    skipped, depth = tag, 1
            elif tag in BLOCKS:
                close_text()
                if closing:
                    while open_tags[tag]:
                        if close_last() == tag:
                            break
                    continue
                if self.tag[stack[-1]] == "p":  # a block ends an open paragraph
                    close_last()
                while len(stack) > 1 and self.tag[stack[-1]] in ENDED_BY.get(tag, ()) and self.tag[stack[-1]] not in LISTS:
                    close_last()
                if tag not in VOID:
                    self.parent.append(stack[-1])
                    self.tag.append(tag)
                    stack.append(len(self.tag) - 1)
                    open_tags[tag] += 1
        close_text()

    def main_text(self) -> str:
        n = len(self.tag)
        points, size, links = [0.0] * n, [0] * n, [0.0] * n
        for element, text, share in self.texts:
            gain = 1 + text.count(",") + min(len(text) / 100, 3.0)
            at, level = self.parent[element] if self.tag[element] in LEAVES else element, 1
            while at >= 0 and level <= 4:
                points[at] += gain / level
                at, level = self.parent[at], level * 2
        for element, text, share in self.texts:
            size[element] += len(text)
            links[element] += len(text) * share
        for element in range(n - 1, 0, -1):  # elements come after the ones around them
            size[self.parent[element]] += size[element]
            links[self.parent[element]] += links[element]
        score = [p * (1 - b / a) if a else 0.0 for p, a, b in zip(points, size, links)]
        if not self.texts:
            return ""
        best = max(range(n), key=lambda i: (score[i], -i))
        above = best
        while above >= 0 and self.tag[above] not in ("article", "main"):
            above = self.parent[above]
        if above >= 0:  # an article element is taken whole
            best = above
        kept = {best} | {i for i in range(1, n) if above < 0 and self.parent[i] == self.parent[best] and (
            score[i] >= 0.2 * score[best] or size[i] and links[i] < 0.25 * size[i])}
        inside = [False] * n
        for i in range(n):
            inside[i] = i in kept or self.parent[i] >= 0 and inside[self.parent[i]]
        return "\n".join(text for element, text, _ in self.texts if inside[element])


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, one per line; empty if there is none."""
    return Page(html or "").main_text()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its length in code points.

    Null and empty pages have an empty text. Unclosed and wrongly nested
    elements are read as browsers do for paragraphs, lists and tables. Rows
    are independent, so repeated ones get the same text; columns with the new
    names are replaced, ``html`` is dropped.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*kept, "text", "n_chars"])

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
