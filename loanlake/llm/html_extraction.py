"""Extract the main text of web pages by scoring their element trees.

Boilerplate identified by tag, role, class or id is excluded first. Each remaining text block is
scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
An element's score is penalized by its link density. The top-scoring container is selected, along
with any siblings that contain the headline or appear to continue the article.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from loanlake.llm.batches import make_text_udf
from loanlake.llm.columns import sanitized_text
from loanlake.llm.html_outline import PAGE_TAGS, PageOutline
from loanlake.llm.html_tree import (
    BLOCK_TAGS,
    HEADINGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    HtmlTree,
)

CONTAINER_TAGS = frozenset("article div section td tr".split())

MIN_PARAGRAPH_LENGTH = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the article in ``html``, one block per line, in document order.

    Character references are decoded and whitespace within a block is collapsed. Markup may be
    malformed, unclosed or arbitrarily nested. Pages that are null, empty or have no article yield
    an empty string. Each row is parsed in full, without a shuffle, regardless of its other columns.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", make_text_udf(extract_batches, "string")(sanitized_text("html"))
    )


def main_text(html: str) -> str:
    """Return the article text of a single HTML page."""
    return "\n".join(_ScoredPage(HtmlTree(html)).article())


class _ScoredPage:
    """Text statistics and scores for a page's elements, in lists indexed by element number.

    ``most_points`` is the highest score that any element in a subtree gets from its own blocks.
    ``headed`` is the headline's container, unless that is the whole page. The scores of that
    container's own blocks are doubled.
    """

    def __init__(self, tree: HtmlTree):
        self.elements = tree.elements
        self.outline = PageOutline(tree)
        (
            self.lines,
            self.chars,
            self.link_chars,
            self.links,
            self.points,
            self.most_points,
        ) = ([0] * len(self.elements) for _ in range(6))
        self.blocks: list[tuple[str, Element]] = []

        in_boilerplate = self.outline.furniture
        in_link = self.outline.linked
        for block in tree.blocks:
            runs = [
                (run, element)
                for run, element in block.runs
                if not in_boilerplate[element.number]
            ]
            if text := Block(block.holder, runs).text:
                link_texts = [
                    run.strip() for run, element in runs if in_link[element.number]
                ]
                self._score(text, link_texts, block.holder)
        direct_scores = self.most_points.copy()
        for element in reversed(self.elements[1:]):
            child = element.number
            parent = element.parent.number
            for totals in (self.lines, self.chars, self.link_chars, self.links):
                totals[parent] += totals[child]
            self.most_points[parent] = max(
                self.most_points[parent], self.most_points[child]
            )

        headline_parent = (
            self.outline.headline and self._wrapped(self.outline.headline).parent
        )
        self.headed = (
            headline_parent
            if headline_parent and headline_parent.tag not in PAGE_TAGS
            else None
        )
        if self.headed:
            self.points[headline_parent.number] += direct_scores[headline_parent.number]

    def _score(self, text: str, link_texts: list[str], element: Element) -> None:
        self.blocks.append((text, element))
        self.lines[element.number] += 1
        self.chars[element.number] += len(text)
        self.link_chars[element.number] += min(sum(map(len, link_texts)), len(text))
        self.links[element.number] += len(link_texts)

        n_commas = sum(map(text.count, ",،、，"))
        score = (1 + n_commas + min(len(text) / 100, 3)) * min(
            len(text) / MIN_PARAGRAPH_LENGTH, 1
        )
        ancestor = element.parent if element.tag in PARAGRAPH_TAGS else element
        self.most_points[ancestor.number] += score
        for weight in ANCESTOR_WEIGHTS:
            self.points[ancestor.number] += score * weight
            if not (ancestor := ancestor.parent):
                break

    def _wrapped(self, element: Element) -> Element:
        """Return the outermost wrapper that adds no text to ``element``, or the element itself."""
        while (
            element.parent
            and self.chars[element.parent.number] == self.chars[element.number]
        ):
            element = element.parent
        return element

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element.number] / max(self.chars[element.number], 1)

    def _merit(self, element: Element) -> float:
        return self.points[element.number] * (1 - self._link_density(element))

    def _rank(self, element: Element) -> float:
        """Return the ranking score. Elements marked as content score double, plus a capped bonus."""
        score = self._merit(element)
        if not self.outline.content[element.number]:
            return score
        bonus = (
            CONTENT_BONUS
            * (1 + (element.tag == "article"))
            * (1 - self._link_density(element))
        )
        return 2 * score + min(bonus, 10 * score)

    def _introduces(self, sibling: Element) -> bool:
        """Return whether ``sibling`` is a heading or headline wrapper with low link density.

        A wrapper with several blocks qualifies only if the headline matches the page title.
        """
        is_confident = self.outline.is_titled or self.lines[sibling.number] == 1
        is_heading = (
            sibling.tag in HEADINGS
            or is_confident
            and sibling.holds(self.outline.headline)
        )
        return is_heading and self._link_density(sibling) < 0.5

    def _continues(self, sibling: Element, best: Element) -> bool:
        """Return whether ``sibling`` continues the article in ``best``.

        Standalone text qualifies, as do containers with the same tag and attributes as ``best``.
        Other containers need substantial text directly under one element. This excludes comment
        threads and teasers, where each paragraph has its own wrapper.
        """
        if "article" in (best.tag, sibling.tag) and best.tag != sibling.tag:
            return False
        same_markup = (sibling.tag, sibling.attributes) == (best.tag, best.attributes)
        matches_best = same_markup and (best.attributes or best.tag == "section")
        has_high_score = self.most_points[sibling.number] >= max(
            10, SIBLING_SCORE_RATIO * self._merit(best)
        )
        is_paragraph = sibling.parent is self.headed and self.lines[sibling.number] == 1
        is_standalone = is_paragraph or sibling.tag not in CONTAINER_TAGS
        return (matches_best or has_high_score or is_standalone) and self._link_density(
            sibling
        ) < 0.25

    def _is_menu(self, element: Element) -> bool:
        is_container = element.tag in BLOCK_TAGS and element.tag not in PARAGRAPH_TAGS
        return (
            is_container
            and self.links[element.number] > 1
            and self._link_density(element) > 0.7
        )

    def article(self) -> list[str]:
        """Return the text blocks of the best container and qualifying siblings, excluding menus."""
        scope = self.outline.scope
        if self.lines[scope.number] < 2:
            scope = self.elements[0]
        best = max(
            reversed(self.elements[scope.number : scope.last + 1]), key=self._rank
        )
        if not self._merit(best):
            return []

        wrapper, selected = self._wrapped(best), []
        for element in self.elements:
            if wrapper.holds(element) and element.holds(best):
                selected.append(True)
            elif element.parent is wrapper.parent:
                is_intro = element.number < best.number and self._introduces(element)
                selected.append(is_intro or self._continues(element, best))
            else:
                parent_selected = (
                    bool(element.parent) and selected[element.parent.number]
                )
                selected.append(parent_selected and not self._is_menu(element))
        return [
            text
            for text, block_element in self.blocks
            if selected[block_element.number]
        ]
