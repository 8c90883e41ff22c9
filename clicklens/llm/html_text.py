"""Main text of a web page by the distribution of text over its lines.

Markup is stripped to lines, one per block.  The text lengths in a sliding
window of lines surge where the main text begins and dive to nothing where it
ends; what lies between is kept.  Element names and classes are hints, which
the distribution can overrule.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from clicklens.llm.texts import text_fields

# Elements that never hold main text.
_SKIPPED = frozenset("""aside button canvas datalist dialog footer head iframe input label menu nav noscript
    object option script select style svg template textarea title""".split())
# Words for such a part, when a whole class or id consists of them and of words for its place or shape.
_MARKED = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices popup promo
    related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
_PLACES = frozenset("""area bar block bottom box buttons container left links list page right section site top
    wrap wrapper""".split())
_REPLIES = frozenset(("comment", "comments"))
_BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3
    h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul""".split())
_CELLS = frozenset(("td", "th"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = ("article", "main")
_NAME = re.compile(r"[a-z]+")


def _marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Marking words of an element: ``social-box`` has one, ``has-sidebar`` none."""
    found: set[str] = set()
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for token in (value or "").lower().split():
                words = set(_NAME.findall(token))
                if words <= _MARKED | _PLACES:
                    found |= words & _MARKED
    return found


class _Open(NamedTuple):
    """An open element, and what it and those around it say about its text."""

    tag: str = ""
    skipped: bool = False
    mark: int = 0  # innermost mark, 0 for none
    article: int = 0  # 0 for none
    linked: bool = False
    titled: bool = False


class _Lines(HTMLParser):
    """Strips markup to ``lines`` of (article, pieces); a piece is (mark, whether in a link, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, list[tuple[int, bool, str]]]] = []
        self.open: list[_Open] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.pieces: list[tuple[int, bool, str]] = []
        self.marks = [(0, False)]  # the mark around each one, and whether it marks replies; the first is the page
        self.articles = 0
        self.base = 0  # place of the open article among the open elements

    def now(self) -> _Open:
        return self.open[-1] if self.open else _Open()

    def end_line(self) -> None:
        if self.pieces:
            self.lines.append((self.now().article, self.pieces))
        self.pieces = []

    def enter(self, element: _Open) -> None:
        self.places[element.tag].append(len(self.open))
        self.open.append(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
        if tag in _VOID or tag in _CELLS:
            self.pieces.append((0, False, " "))
        if tag in _VOID:
            return
        if tag == "p" and any(element.tag == "p" for element in self.open[-3:]):
            self.handle_endtag("p")
        now = self.now()
        marks = set() if tag in ("html", "body") else _marks(attrs)
        if tag in _ARTICLE and not marks and not now.article and not self.marks[now.mark][1]:
            # Parts left open before an article do not reach into it, but replies may be articles themselves.
            self.articles += 1
            self.base = len(self.open)
            self.enter(_Open(tag, article=self.articles))
            return
        mark = now.mark
        if marks or tag == "form":
            self.marks.append((mark, self.marks[mark][1] or bool(marks & _REPLIES)))
            mark = len(self.marks) - 1
        skipped = now.skipped or tag in _SKIPPED or (tag == "header" and not now.article)
        self.enter(_Open(tag, skipped, mark, now.article, now.linked or tag == "a", now.titled or tag == "h1"))

    def handle_endtag(self, tag: str) -> None:
        first = self.base if self.now().article else 0
        if tag in _BLOCKS:
            self.end_line()
        if self.places[tag] and self.places[tag][-1] >= first:
            at = self.places[tag][-1]
            while len(self.open) > at:
                self.places[self.open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        now = self.now()
        if not now.skipped:
            # A title often links to its own page.
            self.pieces.append((now.mark, now.linked and not now.titled, data))


def _left_out(page: _Lines, least: int) -> list[bool]:
    """Whether the text under each mark is left out.

    A mark does not count when its element holds most of the page's text, and
    at least ``least`` characters.  Replies often outgrow what they answer, so
    theirs counts unless there is next to nothing else, and always beside an
    article.
    """
    sizes, answered = [0] * len(page.marks), False
    for article, pieces in page.lines:
        for mark, linked, text in pieces:
            size = 0 if linked else len(text.strip())
            sizes[mark] += size
            answered = answered or (size > 0 and article > 0 and not page.marks[mark][1])
    for mark in range(len(sizes) - 1, 0, -1):
        sizes[page.marks[mark][0]] += sizes[mark]
    out = [False] * len(sizes)
    for mark, (around, replies) in enumerate(page.marks[1:], 1):
        share = (1.0 if answered else 0.9) if replies else 0.5
        out[mark] = out[around] or sizes[mark] < least or sizes[mark] <= share * sizes[0]
    return out


class _Region(NamedTuple):
    """Lines of one article, or lines outside articles between a rise from zero and the next fall to zero."""

    article: int
    peak: int  # highest window sum
    size: int
    lines: list[str]


def _regions(page: _Lines, out: list[bool], window: int) -> list[_Region]:
    regions: list[_Region] = []
    recent, peak, size, region, texts, within = [0] * window, 0, 0, [], 0, 0

    def end() -> None:
        nonlocal recent, peak, size, region, texts
        # Outside an article the fall begins after the last line with text of its own.
        if lines := region if within else region[:texts]:
            regions.append(_Region(within, peak, size, lines))
        recent, peak, size, region, texts = [0] * window, 0, 0, [], 0

    for article, pieces in page.lines:
        pieces = [piece for piece in pieces if not out[piece[0]]]
        text = " ".join("".join(piece[2] for piece in pieces).split())
        if not text:
            continue
        if article != within:
            end()
            within = article
        length = max(0, len(text) - sum(len(piece[2].strip()) for piece in pieces if piece[1]))
        recent = [*recent[1:], length]
        peak, size = max(peak, sum(recent)), size + length
        if region or length or within:
            region.append(text)
        if length:
            texts = len(region)
        if not sum(recent) and not within:
            end()
    end()
    return regions


def main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """Main text of a page, one line per block; empty if there is none.

    Outside articles, a region of lines begins where the window sum rises from
    zero and ends where it falls back to zero.  It is main text if the sum
    reaches ``surge`` characters somewhere, or the highest sum where that is
    lower.  Text in links does not count towards the sums but is kept between
    other lines.  So menus before and after a story are left out.

    Where a page marks articles, each is kept with all its lines, however
    short it is.  Surging text outside them is kept as well if there is more
    of it than in the articles.
    """
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    regions = _regions(page, _left_out(page, 4 * surge), window)
    inside = [region for region in regions if region.article]
    outside = [region for region in regions if not region.article]
    limit = surge if inside else max(1, min(surge, max((region.peak for region in outside), default=0)))
    outside = [region for region in outside if region.peak >= limit]
    more = sum(region.size for region in outside) > sum(region.size for region in inside)
    return "\n".join(line for region in regions if region.article or (more and region.peak >= limit) for line in region.lines)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Main text of every page: the ``keep`` columns, ``text`` and ``n_chars``.

    A null or empty page has an empty text.  Repeated rows are extracted each;
    other columns are ignored.
    """
    def measure(html: str) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    return text_fields(pages, "html", keep, {"text": "string", "n_chars": "bigint"}, lambda: measure)
