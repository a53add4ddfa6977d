"""Parse a web page into a tree of block elements, with a score and a generalised path for each container.

Parsing takes linear time and accepts any input: unclosed or unmatched tags, truncated pages, or no markup at all.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Tag categories: potential article containers, boilerplate, other block-level elements, and elements without content.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS) | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre summary table th tr ul".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Keywords in a class, id, role or custom tag that indicate adverts, boilerplate, content, or a modifier to ignore.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup related replies
    reply respond share sharing sidebar social subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_MODIFIER_WORDS = frozenset(
    "author category format has is no status tag with without".split()
)

# Elements on which "header" refers to part of the article rather than the page header.
_INNER_HEADERS = frozenset("h2 h3 h4 h5 h6 th tr".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Capture at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])\d*|[A-Z]?[a-z0-9]+")

# Fraction of a container's text score that propagates to its parent.
_DECAY = 0.6


class _TagInfo(NamedTuple):
    """A start tag's path step, container weight, and definite (``furniture``) or likely boilerplate flags."""

    step: str
    weight: float
    furniture: bool
    suspect: bool


class _Element:
    __slots__ = (
        "tag",
        "look",
        "parent",
        "chars",
        "link_chars",
        "links",
        "value",
        "titled",
        "has_main",
        "dropped",
    )

    def __init__(self, tag: str, tag_info: _TagInfo, parent: "_Element | None"):
        self.tag = tag
        self.look = tag_info
        self.parent = parent
        self.chars = self.link_chars = self.links = self.value = 0
        self.titled = tag == "h1"
        self.has_main = tag == "main"
        self.dropped = False

    def lineage(self) -> list["_Element"]:
        """Return the elements from the root down to this one."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements[::-1]


class Page:
    def __init__(self, html: str):
        self._elements = [_Element("body", _TagInfo("body", 1.0, False, False), None)]
        self._blocks: list[tuple[_Element, str]] = []
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._hiding: list[str] = []
        self._hidden_in: _Element | None = None
        self._link_in: _Element | None = None
        self._parse(html)
        self._drop_furniture()

    def best_path(self) -> str | None:
        """Return the path of the container most likely to hold the article, or None if the page has no usable text."""
        best = _best_container(self._elements)
        return (
            " ".join(element.look.step for element in best.lineage())
            if best.chars
            else None
        )

    def text_at(self, path: str) -> str | None:
        """Return the text of the best container at ``path``, one block per line, or None if no container matches.

        Siblings with identical classes are included. If the container has no headline, a headline that is a direct
        child of one of its ancestors is also included.
        """
        steps, depths = path.split(" "), {None: 0}
        for element in self._elements:
            parent_depth = depths.get(element.parent, len(steps))
            if parent_depth < len(steps) and element.look.step == steps[parent_depth]:
                depths[element] = parent_depth + 1
        container = _best_container(
            element for element, depth in depths.items() if depth == len(steps)
        )
        if container is None:
            return None
        included = {container}
        ancestors = set() if container.titled else set(container.lineage())
        has_exact_class = "." in steps[-1] and "*" not in steps[-1]
        for element in self._elements:
            is_headline = element.tag == "h1" and element.parent in ancestors
            is_continuation = (
                has_exact_class
                and element.parent is container.parent
                and element.look == container.look
            )
            if (
                element.parent in included or is_headline or is_continuation
            ) and not element.dropped:
                included.add(element)
        return "\n".join(text for element, text in self._blocks if element in included)

    def _parse(self, html: str) -> None:
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag == "main":
                # Any element still open here, such as a "sidebar-layout", wraps the article and is not boilerplate.
                self._hiding.clear()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            parent = self._open[-1]
            tag_info = self._look_here(tag, attributes)
            if (
                tag in _HEADING_TAGS
                and "header" in parent.look.step
                and self._open_tags["article"]
            ):
                parent = parent.parent
            self._open.append(_Element(tag, tag_info, parent))
            self._elements.append(self._open[-1])
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _IGNORED_TAGS
            or attributes in ("/", " /")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        elif self._hiding:
            if tag == self._hiding[-1]:
                self._hiding.append(tag)
        else:
            self._open[-1].links += tag == "a"
            if (
                tag_info := self._look_here(tag, attributes)
            ).furniture or tag_info.suspect:
                self._hiding.append(tag)
                self._hidden_in = self._open[-1]
            elif tag == "a":
                self._link_in = self._open[-1]

    def _look_here(self, tag: str, attributes: str) -> _TagInfo:
        """Classify a tag in context. In ``<pre>``, classes like "comment" are syntax highlighting, not boilerplate."""
        tag_info = _classify_tag(tag, attributes)
        return tag_info._replace(suspect=False) if self._open_tags["pre"] else tag_info

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._close()
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif self._hiding and tag == self._hiding[-1]:
            self._hiding.pop()
        elif tag == "a":
            self._link_in = None

    def _close(self) -> str:
        """Close the innermost block and any inline elements still open inside it."""
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if self._link_in is element:
            self._link_in = None
        if self._hiding and self._hidden_in is element:
            self._hiding.clear()
        return element.tag

    def _add_text(self, text: str) -> None:
        if not self._hiding:
            self._pending.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            if self._link_in:
                self._open[-1].link_chars += len(self._pending[-1].strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self._blocks.append((self._open[-1], text))
            self._open[-1].chars += len(text)
        self._pending = []

    def _drop_furniture(self) -> None:
        """Aggregate text statistics bottom-up, excluding boilerplate, then mark boilerplate subtrees as dropped."""
        page_chars = sum(element.chars for element in self._elements)
        for element in self._elements:
            element.value = element.chars - element.link_chars
        for element in reversed(self._elements[1:]):
            element.dropped = _is_boilerplate(element, page_chars)
            if not element.dropped:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.value += element.value * (
                    _DECAY if element.tag in _CONTAINER_TAGS else 1
                )
                parent.titled |= element.titled
                parent.has_main |= element.has_main
        for element in self._elements[1:]:
            element.dropped |= element.parent.dropped


def main_text(html: str, paths: Iterable[str]) -> tuple[str, str | None]:
    """Return ``(text, path)`` for the first matching path, falling back to the page's own best path."""
    page = Page(html)
    for path in paths:
        if (text := page.text_at(path)) is not None:
            return text, path
    path = page.best_path()
    return page.text_at(path) if path else "", path


def _best_container(elements: Iterable[_Element]) -> _Element | None:
    """Return the highest-scoring container, breaking ties by document order."""
    containers = (
        e
        for e in elements
        if (e.tag in _CONTAINER_TAGS or not e.parent) and not e.dropped
    )
    return max(
        containers,
        key=lambda element: element.value * element.look.weight,
        default=None,
    )


def _is_boilerplate(element: _Element, page_chars: int) -> bool:
    if element.look.furniture:
        return True
    if element.look.suspect:
        wraps_article = (
            element.has_main or element.titled and 2 * element.chars > page_chars
        )
        return not wraps_article
    is_menu = (
        element.links >= 3
        and element.link_chars > 0.8 * element.chars
        and not element.has_main
    )
    return is_menu and element.tag in ("div", "ol", "section", "td", "ul")


def _classify_tag(tag: str, attributes: str) -> _TagInfo:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = set()
    words = set(tag.split("-") if "-" in tag else ())
    if tag in _HEADING_TAGS or tag == "a":
        # Heading and anchor ids are derived from their text (e.g. "related-work") and do not indicate their role.
        attrs.pop("id", None)
    for attribute in ("class", "id", "role", "itemprop") if attrs else ():
        for name in attrs.get(attribute, "").split():
            parts = [part.lower() for part in _NAME_WORD.findall(name)]
            if parts and parts[0] not in _MODIFIER_WORDS:
                words.update(parts)
                if attribute == "class":
                    classes.add(_SERIAL_NUMBER.sub("*", name.lower()))
    if tag in _INNER_HEADERS:
        words.discard("header")
    # Links are often part of a sentence or heading, so only advert keywords mark them as boilerplate.
    blocklist = _ADVERT_WORDS if tag == "a" else _BOILERPLATE_WORDS
    hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE.search(attrs["style"]))
    )
    return _TagInfo(
        step=".".join([tag, *sorted(classes)]),
        weight=(
            2.5
            if tag == "article"
            else 1.3 if tag == "main" or words & _CONTENT_WORDS else 1.0
        ),
        furniture=hidden or tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS,
        suspect=tag == "form" or not words.isdisjoint(blocklist),
    )
