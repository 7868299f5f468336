"""Elements and text blocks of one HTML page, with a hash for every element's subtree."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
NOT_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script search select "
    "style svg template textarea title video".split()
)
# Words that mark menus, page furniture, adverts, notices and reader comments. A name in class, id or role counts
# when it is made of these and of words for parts of a page alone: `cookie-bar` does, `share-price` doesn't.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer discussion footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notification pagination popup promo promoted promotion related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
PAGE_PARTS = frozenset(
    "area bar block bottom box container content global group inner item left links list main mobile outer page panel "
    "post posts primary right secondary section site slot top unit wrap wrapper".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
# An open element of the first kind ends where one of the second kind starts.
ENDS_BEFORE = {
    "p": BLOCKS,
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr"}),
    "td": frozenset({"td", "th", "tr"}),
    "th": frozenset({"td", "th", "tr"}),
}
# Elements that may stand in a head; any other ends it, and so does text.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
WORD = re.compile(r"[a-z]+")


def _names_furniture(names: str, in_article: bool) -> bool:
    """Whether one of the names in a class, id or role marks page furniture; an article has a header of its own."""
    for name in names.lower().split():
        words = set(WORD.findall(name))
        marks = words & FURNITURE
        if marks and words <= FURNITURE | PAGE_PARTS and not (in_article and marks == {"header"}):
            return True
    return False


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    landmark: bool  # inside an article or the page's main part
    furniture: bool  # ruled out by its own markup or an ancestor's
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)
    hash: int = 0
    letters: int = 0
    link_letters: int = 0


class PageTree(HTMLParser):
    """Parses a page of any quality: `elements` in order of their end, `blocks` of (element, text) in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("", None, False, False)
        self.open = [self.root]
        self.links = 0
        self.buffer: list[str] = []
        self.elements: list[Element] = []
        self.blocks: list[tuple[Element, str]] = []
        self.feed(html)
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self._close_top()

    def _end_block(self) -> None:
        text = " ".join("".join(self.buffer).split())
        self.buffer.clear()
        if text:
            self.blocks.append((self.open[-1], text))

    def _close_top(self) -> None:
        done = self.open.pop()
        done.hash = done.digest.intdigest()
        parent = self.open[-1]
        parent.digest.update(b"<%d>" % done.hash)
        parent.letters += done.letters
        parent.link_letters += done.link_letters
        self.elements.append(done)

    def _end_head(self) -> None:
        while any(element.tag == "head" for element in self.open):
            self._close_top()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1].tag == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.buffer.append(" ")
        top = self.open[-1]
        if tag in BLOCKS:
            self._end_block()
            while top.tag in ENDS_BEFORE and tag in ENDS_BEFORE[top.tag]:
                self._close_top()
                top = self.open[-1]
        # The outermost article is the page's own; those inside it may be comments or teasers.
        own = tag in ("html", "body", "main") or (tag == "article" and not top.landmark) or tag in PROSE and top.landmark
        named = any(value and name in ("class", "id", "role") and _names_furniture(value, top.landmark) for name, value in attrs)
        ruled_out = tag in NOT_TEXT or (named and not own) or (tag == "header" and not top.landmark)
        # Inline elements matter only where they, or what they stand in, are ruled out.
        if tag in VOID or not (tag in BLOCKS or ruled_out or top.furniture):
            return
        main = tag in ("article", "main") or dict(attrs).get("role") == "main"
        element = Element(tag, top, top.landmark or main, top.furniture or ruled_out)
        element.digest.update(tag.encode())
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        if not any(element.tag == tag for element in self.open):
            return
        if tag in BLOCKS:
            self._end_block()
        while self.open[-1].tag != tag:
            self._close_top()
        self._close_top()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._end_head()
        top = self.open[-1]
        letters = len(data) - data.count(" ")
        top.letters += letters
        if self.links:
            top.link_letters += letters
        top.digest.update(data.encode("utf-8", "replace"))
        if not top.furniture:
            self.buffer.append(data)
