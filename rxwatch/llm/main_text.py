"""Main text of web pages by tag-path ratios.

Every text block of a page belongs to the path of elements from the root to it.
Text length and punctuation are added up per path; a path's sums are smoothed
with those of the containers it lies in, and both measures are fused into one
score. Paths that reach ``THRESHOLD`` of the best score are content, and show where the
rest of it is: in the outermost ``<main>`` or ``<article>`` around the best path, or else in
the smallest element that holds ``MOST`` of the text on content paths. Every block in there
is main text, however short or deeply nested. Where that element is the body, only what stands between the first and the last content path is taken, with the
headings before it.
Elements that never hold article text (menus, forms, adverts, reader comments
and so on, by tag, role, class or id) are left out before. A class or id does not
count where the element holds the page's content, as layout wrappers do.

A null, empty or text-free page gives an empty text. Broken markup is read as
browsers do in the common cases: unclosed paragraphs end where the next begins
and an end tag closes what was left open inside its element. Repeated pages give
the same text each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

THRESHOLD = 0.2
#: Share of the text on content paths that the content element of a page without ``<main>`` and ``<article>`` holds.
MOST = 0.8
#: Weight of a container's sums for the paths one level below it.
SMOOTHING = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt "
    "u var wbr".split())
NOISE_TAGS = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe object svg "
    "dialog menu".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related respond "
    "share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Of these, words that end many names of ordinary text, as in "market-share".
WEAK_ENDINGS = frozenset("related share sharing".split())
#: Words that may follow one of ``NOISE_NAMES`` in the name of such an element, as in "comment-list".
NOISE_PARTS = frozenset(
    "area bar block box button buttons container form icons inner item items label link links list posts section signup "
    "slot title trail unit widgets wrap wrapper".split())
#: Words before one of ``NOISE_NAMES`` that make it a remark on the layout, as in "no-sidebar".
LAYOUT = frozenset("has hide is no show with without".split())
CONTENT = ("main", "article")
#: Elements whose own class never makes them noise.
FRAME = frozenset(("html", "body", "main"))
HEADINGS = frozenset(f"h{k}" for k in range(1, 7))
PUNCTUATION = re.compile(r"[.,;:!?、。，]")
#: Elements that end when one of the same kind begins beside them.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def names_noise(name: str) -> bool:
    """Whether a class or id is that of an element without article text: "site-footer", "comment-list", "sidebar-2"."""
    words = re.findall(r"[a-z]+", name.lower())
    if not words or not LAYOUT.isdisjoint(words):
        return False
    return (words[-1] in NOISE_NAMES - WEAK_ENDINGS
            or words[0] in NOISE_NAMES and (NOISE_PARTS | NOISE_NAMES).issuperset(words[1:]))


class PageBlocks(HTMLParser):
    """Collects the blocks of a page and which elements with a noise name or content tag they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Element, whether it or one around it is noise, the numbers of the noted elements it is or lies in, and its own.
        self.open: list[tuple[str, bool, tuple[int, ...], int]] = []
        self.outer: list[int] = [-1]  # by an element's number, that of the one around it; 0 is the page
        self.roots = {0}  # the page, its html element and its body
        self.noted: list[tuple[str, bool, tuple[int, ...]]] = []  # content tag or "", has a noise name, own and outer numbers
        self.size: dict[int, int] = defaultdict(int)  # characters in each noted element; -1 is the page
        self.found: list[tuple[tuple[str, ...], int, list[tuple[tuple[int, ...], str]]]] = []
        self.parts: list[tuple[tuple[int, ...], str]] = []

    def end_block(self) -> None:
        if self.parts:
            around = [(t, own) for t, *_, own in self.open if t not in INLINE]
            self.found.append((tuple(t for t, _ in around if t not in ("html", "body")), around[-1][1] if around else 0, self.parts))
        self.parts = []

    def noise_by_name(self) -> set[int]:
        """Elements with a noise name, but for those that hold the page's content.

        That is its longest ``<main>`` and ``<article>``, or most of the text of a page that has neither. An
        article with a noise name, such as a comment, only counts as content where there is no other.
        """
        named = {k for k, (_, noise, _) in enumerate(self.noted) if noise}
        content = [max(own, key=lambda k: (k not in named, self.size[k])) for kind in CONTENT
                   if (own := [k for k, (tag, *_) in enumerate(self.noted) if tag == kind])]
        if len(content) > 1 and content[1] in named:
            del content[1]
        if content:
            return named.difference(*(self.noted[k][2] for k in content))
        return {k for k in named if 2 * self.size[k] <= self.size[-1]}

    def blocks(self) -> Iterator[tuple[tuple[str, ...], int, str]]:
        """(path, number of its element, text) of the blocks that are not noise."""
        noise = self.noise_by_name()
        for path, element, parts in self.found:
            if text := " ".join("".join(t for within, t in parts if noise.isdisjoint(within)).split()):
                yield path, element, text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(((), " "))
            return
        if tag not in INLINE:
            self.end_block()
            if tag == "body":
                self.close_to("head")
            if closes := SELF_CLOSING.get(tag, {"p"} if tag not in FRAME else None):
                block = next((t for t, *_ in reversed(self.open) if t not in INLINE), None)
                if block in closes:
                    self.close_to(block)
        _, noise, within, outer = self.open[-1] if self.open else ("", False, (), 0)
        noise = noise or self.is_noise(tag, attrs)
        if not noise and ((named := self.has_noise_name(tag, attrs)) or tag in CONTENT):
            within = (*within, len(self.noted))
            self.noted.append((tag if tag in CONTENT else "", named, within))
        if tag in ("html", "body"):
            self.roots.add(len(self.outer))
        self.open.append((tag, noise, within, len(self.outer)))
        self.outer.append(outer)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.end_block()
        self.close_to(tag)

    def close_to(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        _, noise, within, _ = self.open[-1] if self.open else ("", False, (), 0)
        if not noise:
            self.parts.append((within, data))
            for k in (-1, *within):
                self.size[k] += len(data.strip())

    @staticmethod
    def is_noise(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag in NOISE_TAGS or tag not in FRAME and any(
            name == "role" and value in NOISE_ROLES or name == "hidden" for name, value in attrs)

    @staticmethod
    def has_noise_name(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in FRAME and any(
            name in ("class", "id") and any(map(names_noise, (value or "").split())) for name, value in attrs)


def content_blocks(blocks: list[tuple[tuple[str, ...], int, str]], strong: set[tuple[str, ...]], outer: list[int],
                   roots: set[int]) -> list[str]:
    """The main text's blocks on a page without ``<main>`` and ``<article>``; ``strong`` has the content paths."""
    size, number = defaultdict(int), defaultdict(int)
    for path, element, text in blocks:
        while element >= 0:
            size[element] += len(text) * (path in strong)
            number[element] += 1
            element = outer[element]
    # Numbers grow inwards: the last element that holds most of the content is the smallest around it.
    content = max(k for k, n in size.items() if n >= MOST * size[0])
    if number[content] == 1 and outer[content] >= 0:
        content = outer[content]
    if content not in roots:
        def inside(element: int) -> bool:
            while element > content:
                element = outer[element]
            return element == content

        return [text for _, element, text in blocks if inside(element)]
    at = [k for k, (path, *_) in enumerate(blocks) if path in strong]
    first = at[0]
    while first and blocks[first - 1][0] and blocks[first - 1][0][-1] in HEADINGS:
        first -= 1
    return [text for *_, text in blocks[first : at[-1] + 1]]


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by single spaces."""
    if not html:
        return ""
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = list(page.blocks())
    if not blocks:
        return ""
    frame_end = lambda path: next((k for k, tag in enumerate(path, 1) if tag in CONTENT), 0)
    length, marks = defaultdict(float), defaultdict(float)
    for path, _, text in blocks:
        points = len(PUNCTUATION.findall(text))
        for k in range(min(1, len(path)), len(path) + 1):
            length[path[:k]] += len(text)
            marks[path[:k]] += points

    def score(path: tuple[str, ...]) -> float:
        smooth = lambda sums: sum(sums[path[:k]] * SMOOTHING ** (len(path) - k) for k in range(len(path) + 1) if path[:k] in sums)
        return (smooth(length) * (1 + smooth(marks))) ** 0.5

    scores = {path: score(path) for path in dict.fromkeys(path for path, *_ in blocks)}
    best = max(scores, key=scores.get)
    strong = {path for path in scores if scores[path] >= THRESHOLD * scores[best]}
    if not frame_end(best):
        return " ".join(content_blocks(blocks, strong, page.outer, page.roots))
    content = best[:frame_end(best)]
    return " ".join(text for path, _, text in blocks if path[:len(content)] == content or path in strong)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html``, plus ``text`` and its code points ``n_chars``; columns of these names are replaced."""
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    schema = T.StructType([pages.schema[c] for c in others]).add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{html}`")).mapInArrow(extract, schema)
