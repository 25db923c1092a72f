"""Detect a page's headline and boilerplate elements from its markup."""

from __future__ import annotations

import re
from collections.abc import Iterable

from loanlake.llm.html_tree import HEADINGS, Element, HtmlTree

# Elements that never contain the article.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object select svg
    template video""".split()
)
# Class, id or role keywords that indicate boilerplate, and their common prefixes and suffixes.
BOILERPLATE_WORDS = (
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus footer gdpr masthead menu modal nav navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
BOILERPLATE_PREFIXES = "bottom left main page right side site sub top user".split()
BOILERPLATE_SUFFIXES = (
    "area banner bar block box container links list section slot wrap wrapper".split()
)
# Keywords for article content, headers, footers, and boilerplate that may also wrap a whole page.
CONTENT_WORDS = frozenset("article content entry main post story".split())
HEADER_WORDS = frozenset("banner header masthead".split())
FOOTER_WORDS = frozenset("contentinfo footer".split())
LAYOUT_WORDS = frozenset("form sidebar".split())
# Headings of comment and teaser sections, in English, German, French and Spanish.
BOILERPLATE_HEADINGS = (
    r"(?:\d+ |reader )?comments|1 comment|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    r"related (?:articles|posts|stories)|you may also like",
    r"(?:\d+ )?(?:kommentare|commentaires|comentarios)",
)
PAGE_TAGS = frozenset("body html page".split())

_BOILERPLATE_WORD = re.compile(
    "(?:{})?(?:{})(?:{})?".format(
        *map("|".join, (BOILERPLATE_PREFIXES, BOILERPLATE_WORDS, BOILERPLATE_SUFFIXES))
    )
)
_BOILERPLATE_HEADING = re.compile(
    rf"(?:{'|'.join(BOILERPLATE_HEADINGS)})(?: ?\(\d+\))?:?"
)
_LABEL = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S+)""", re.IGNORECASE
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S*")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(
    r"""display:\s*none|visibility:\s*hidden|aria-hidden=["']?true"""
)


def _labels(element: Element) -> set[str]:
    values = _MODIFIER.sub("", " ".join(_LABEL.findall(element.attributes)))
    return {word.lower() for word in _LABEL_WORD.findall(values)} | {element.tag}


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes.lower()
    names = _QUOTED.sub("", attributes).replace("=", " ").split()
    return "hidden" in names or bool(_HIDDEN_STYLE.search(attributes))


class PageOutline:
    """Structural classification of a page. List attributes hold flags indexed by element number.

    ``headline`` is the most likely article heading, if any, and ``is_titled`` is true if it matches
    the page title. ``scope`` is the ``article`` element containing the headline, falling back to
    the root element.
    """

    def __init__(self, tree: HtmlTree):
        self._tree, elements = tree, tree.elements
        self._labels = [_labels(e) if e.attributes else {e.tag} for e in elements]
        self.content = [not labels.isdisjoint(CONTENT_WORDS) for labels in self._labels]
        self.linked = self._within(e.tag == "a" for e in elements)

        in_article = self._within(e.tag in ("article", "main") for e in elements)
        self._borders = [self._is_border(e, in_article[e.number]) for e in elements]
        self._labelled = [self._is_labelled(e) for e in elements]
        self._barred = self._within(
            e.tag in BOILERPLATE_TAGS or bool(e.attributes) and _is_hidden(e)
            for e in elements
        )
        self.headline, self.is_titled = self._find_headline()
        articles = [
            e for e in elements if e.tag == "article" and e.holds(self.headline)
        ]
        self.scope = articles[-1] if articles else elements[0]
        self.furniture = self._within(self._condemned())

    def _within(self, flags: Iterable[bool]) -> list[bool]:
        in_flagged = list(flags)
        for element in self._tree.elements[1:]:
            in_flagged[element.number] |= in_flagged[element.parent.number]
        return in_flagged

    def _holding(self, flags: Iterable[bool]) -> list[bool]:
        contains_flagged = list(flags)
        for element in reversed(self._tree.elements[1:]):
            contains_flagged[element.parent.number] |= contains_flagged[element.number]
        return contains_flagged

    def _is_border(self, element: Element, in_article: bool) -> bool:
        """Return whether ``element`` is a footer or a site header (not an article header)."""
        labels = self._labels[element.number]
        belongs_to_article = in_article or not labels.isdisjoint(
            ("article", "entry", "post")
        )
        keywords = FOOTER_WORDS if belongs_to_article else FOOTER_WORDS | HEADER_WORDS
        return element.tag not in PAGE_TAGS and not labels.isdisjoint(keywords)

    def _is_labelled(self, element: Element) -> bool:
        labels = self._labels[element.number]
        has_boilerplate_label = "form" in labels or any(
            map(_BOILERPLATE_WORD.fullmatch, labels)
        )
        return (
            self._borders[element.number]
            or has_boilerplate_label
            and element.tag not in PAGE_TAGS
        )

    def _find_headline(self) -> tuple[Element | None, bool]:
        """Return the best headline candidate and whether it matches the page title.

        Candidates are ``h1`` elements and headings that match at least half of the title. Those
        that meet both criteria and are outside boilerplate rank highest.
        """
        title = self._tree.title.casefold()
        in_header_or_footer = self._within(self._borders)
        in_boilerplate = self._within(self._labelled)
        best, best_score = (None, False), 0
        for block in self._tree.blocks:
            heading, index = block.holder, block.holder.number
            if (
                heading.tag not in HEADINGS
                or self._barred[index]
                or in_header_or_footer[index]
            ):
                continue
            shorter, longer = sorted((block.text.casefold(), title), key=len)
            matches_title = shorter in longer and 2 * len(shorter) >= len(longer) > 0
            is_unlinked_h1 = (
                heading.tag == "h1" and not self.linked[block.runs[0][1].number]
            )
            score = (
                4 * matches_title + 2 * is_unlinked_h1 + 3 * (not in_boilerplate[index])
            )
            if (matches_title or is_unlinked_h1) and score > best_score:
                best, best_score = (heading, matches_title), score
        return best

    def _announced(self) -> set[Element]:
        """Return the containers that start with a boilerplate heading such as "3 comments"."""
        containers, previous = set(), None
        for block in self._tree.blocks:
            current = block.holder
            is_leading_heading = current.tag in HEADINGS and not current.parent.holds(
                previous
            )
            if is_leading_heading and _BOILERPLATE_HEADING.fullmatch(
                block.text.casefold()
            ):
                containers.add(current.parent)
            previous = current
        return {element for element in containers if element.tag not in PAGE_TAGS}

    def _landmarks(self) -> set[Element]:
        """Return the elements that locate the article: the headline and any ``main`` element.

        If the headline is uncertain, also include every ``article`` that contains an ``h1``.
        """
        elements = self._tree.elements
        landmarks = {e for e in elements if e.tag == "main" or e is self.headline}
        if self.is_titled or self.scope.tag == "article":
            return landmarks
        contains_h1 = self._holding(e.tag == "h1" for e in elements)
        return landmarks | {
            e for e in elements if e.tag == "article" and contains_h1[e.number]
        }

    def _condemned(self) -> Iterable[bool]:
        """Yield a boilerplate flag for each element.

        Wrappers around the main article are never excluded because of their labels. Other
        ``article`` elements are treated as replies or teasers.
        """
        elements = self._tree.elements
        flagged_by_heading = self._announced()
        landmarks = self._landmarks()
        wraps_landmark = self._holding(e in landmarks for e in elements)
        content = [
            e
            for e in elements
            if self.content[e.number] and not self._labelled[e.number]
        ]
        first, last = (
            (content[0], content[-1]) if content and not landmarks else (None, None)
        )
        for index, element in enumerate(elements):
            is_other_article = element.tag == self.scope.tag == "article"
            is_flagged = (
                self._labelled[index]
                or is_other_article
                or element in flagged_by_heading
            )
            has_layout_label = not self._labels[index].isdisjoint(LAYOUT_WORDS)
            wraps_content = (
                has_layout_label and element.holds(first) and element.holds(last)
            )
            yield self._barred[index] or is_flagged and not (
                wraps_landmark[index] or wraps_content
            )
