"""Identify the slots of a wrapper that contain the main article.

The article *body* is the element whose body text has the most prose that varies across pages.
Constant slots, link lists and repeated records, such as reader comments, are treated as template.
So is anything the markup itself marks as boilerplate, which is the only signal available for a
host with a single page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from crowdside.llm.page_tokens import CONTENT, FURNITURE, BODY_TEXT_TAGS, TEXT
from crowdside.llm.wrappers import SKETCH_SIZE, Wrapper

# Score multipliers for a candidate body that has several paragraphs, is marked up as content, or
# sits in a separate box, followed by the weight given to constant template text.
_PARAGRAPHS_ODDS = 2.0
_CONTENT_ODDS = 3.0
_BOX_ODDS = 0.25
_TEMPLATE_WEIGHT = 0.1

# Tags that are boilerplate regardless of their content.
_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "menu", "nav")

Path = Sequence[Wrapper]


class ArticleSlots:
    """The article bodies of a wrapper, ranked by score, with one per page layout of the host."""

    def __init__(self, wrapper: Wrapper):
        self._pages = wrapper.evidence.times
        self._page_prose = self._prose(wrapper) / self._pages
        candidates = [
            (self._score(path), path)
            for path in _iter_container_paths([self._pruned(wrapper, False)])
        ]
        self._bodies, covered_pages = [], set()
        for score, path in sorted(candidates, key=lambda candidate: -candidate[0]):
            text_slots = list(_iter_body_text_slots(path[-1]))
            pages = {page for slot in text_slots for page in slot.evidence.pages}
            # Reject candidates that mostly co-occur with a better body, even for pages without it.
            if score and 2 * len(pages - covered_pages) > len(pages):
                self._bodies.append(
                    (set(map(id, text_slots)), set(map(id, self._article(path))))
                )
                covered_pages |= pages

    def chosen_from(
        self, filled_slots: Sequence[tuple[Wrapper, list[int]]]
    ) -> list[int]:
        """Return the article's blocks, given all (slot, blocks) pairs of a page."""
        filled_ids = {id(slot) for slot, _ in filled_slots}
        article_ids = next(
            (slot_ids for body_ids, slot_ids in self._bodies if body_ids & filled_ids),
            (),
        )
        return [
            block
            for slot, blocks in filled_slots
            if id(slot) in article_ids
            for block in blocks
        ]

    def _pruned(self, element: Wrapper, in_content: bool) -> Wrapper:
        """Return ``element`` with boilerplate removed, preserving the identity of its slots."""
        in_content = in_content or element.key.hint == CONTENT
        content_parts = (
            part for part in element.parts if not self._is_furniture(part, in_content)
        )
        parts = (
            part if _is_slot(part) else self._pruned(part, in_content)
            for part in content_parts
        )
        return element._replace(parts=tuple(p for p in parts if _is_slot(p) or p.parts))

    def _is_furniture(self, element: Wrapper, in_content: bool) -> bool:
        """Check for boilerplate, excluding article headers and whole-page forms or containers."""
        if element.key.hint != FURNITURE or element.key.tag in _BOILERPLATE_TAGS:
            return element.key.hint == FURNITURE
        wraps_page = (
            2 * self._prose(element) / element.evidence.times > self._page_prose
        )
        if self._headlines(element):
            return not (in_content or wraps_page)
        return not (
            wraps_page
            and any(node.key.tag == "main" for node in _iter_descendants(element))
        )

    def _score(self, path: Path) -> float:
        body = path[-1]
        is_content = any(element.key.hint == CONTENT for element in path)
        text_slots = list(_iter_body_text_slots(body))
        template_score = (
            _TEMPLATE_WEIGHT
            * is_content
            * sum(slot.evidence.chars for slot in text_slots)
        )
        score = (
            max(sum(map(self._prose, text_slots)), template_score) / body.evidence.times
        )
        without_headline = [
            element for element in path[1:] if not self._headlines(element)
        ]
        if any(slot.evidence.times > body.evidence.times for slot in text_slots):
            score *= _PARAGRAPHS_ODDS
        if any(
            self._is_labelled(element) or _is_record(element)
            for element in without_headline
        ):
            score *= _BOX_ODDS
        headline_distance = len(without_headline) if self._headlines(path[0]) else 0
        return score * (_CONTENT_ODDS if is_content else 1) / (1 + headline_distance)

    def _article(self, path: Path) -> Iterator[Wrapper]:
        """Yield the slots of a body, its nearest headline and the siblings that continue it."""
        body = path[-1]
        main_slot = max(
            _iter_body_text_slots(body), key=lambda slot: slot.evidence.chars
        )
        yield from self._inside(body, main_slot)
        yield from next(filter(None, map(self._headlines, reversed(path))), ())
        if len(path) > 1:
            parent = path[-2]
            siblings = (
                p
                for p in parent.parts
                if p is not body and self._continues(p, body, parent)
            )
            yield from self._inside(parent._replace(parts=tuple(siblings)), main_slot)

    def _continues(self, sibling: Wrapper, body: Wrapper, parent: Wrapper) -> bool:
        has_headline = bool(self._headlines(body))
        parent_is_article = parent.key.tag == "article" or (
            self._headlines(parent) and not has_headline
        )
        if sibling.key.tag in (*BODY_TEXT_TAGS, "table"):
            return bool(parent_is_article)
        prose_ratio = self._prose(sibling) / max(self._prose(body), 1)
        if _is_mostly_records(sibling):
            return False
        if sibling.key[:2] == body.key[:2] and (body.key.name or not has_headline):
            is_section = body.key.tag == "section" or (
                body.key.name and self._pages < 3
            )
            return bool(sibling.loop or body.loop or is_section or prose_ratio > 0.3)
        return prose_ratio > (0.3 if parent.key.tag == "article" else 1.5)

    def _inside(self, element: Wrapper, main_slot: Wrapper) -> Iterator[Wrapper]:
        """Yield the slots of an element, skipping embedded template widgets and menus."""
        for part in element.parts:
            slots, tag = list(_iter_slots(part)), part.key.tag
            is_plain = tag == "table" or (tag in BODY_TEXT_TAGS and not part.key.name)
            is_widget = not is_plain and (
                self._is_labelled(part) or _is_mostly_records(part)
            )
            is_menu = all(map(_is_link_heavy, slots)) and not _is_heading(part)
            if (is_widget or is_menu) and not any(slot is main_slot for slot in slots):
                continue
            yield from (
                slots if is_plain or _is_slot(part) else self._inside(part, main_slot)
            )

    def _headlines(self, element: Wrapper) -> list[Wrapper]:
        titles = (node for node in _iter_descendants(element) if node.key.tag == "h1")
        return [
            slot
            for title in titles
            for slot in _iter_slots(title)
            if not self._is_template(slot)
        ]

    def _is_labelled(self, element: Wrapper) -> bool:
        return self._is_template(next(_iter_slots(element)))

    def _prose(self, element: Wrapper) -> int:
        prose_slots = (
            s
            for s in _iter_slots(element)
            if not self._is_template(s) and not _is_link_heavy(s)
        )
        return sum(slot.evidence.chars - slot.evidence.linked for slot in prose_slots)

    def _is_template(self, slot: Wrapper) -> bool:
        """Check whether a slot has only a few distinct texts, each recurring across pages."""
        occurrences, _, _, texts, pages = slot.evidence
        if len(texts) >= SKETCH_SIZE or 2 * len(set(texts) & set(pages)) > len(pages):
            return False
        return (
            2 * len(texts) <= len(pages) * max(1, occurrences / self._pages)
            and len(pages) > 1
        )


def _iter_container_paths(path: Path) -> Iterator[Path]:
    """Yield the path to every element that directly contains body text."""
    if not _is_body_text(path[-1]) and any(_iter_body_text_slots(path[-1])):
        yield path
    for part in path[-1].parts:
        yield from _iter_container_paths([*path, part])


def _iter_body_text_slots(element: Wrapper) -> Iterator[Wrapper]:
    for part in filter(_is_body_text, element.parts):
        yield from [part] if _is_slot(part) else _iter_body_text_slots(part)


def _is_body_text(part: Wrapper) -> bool:
    """Check whether a part is text, a body text tag, or a repeated element used as a paragraph."""
    if _is_slot(part) or part.key.tag in BODY_TEXT_TAGS:
        return not _is_record(part)
    return part.has_twins and all(
        _is_slot(child) and not child.loop for child in part.parts
    )


def _is_record(element: Wrapper) -> bool:
    """Check whether an element is a repeated multi-field record, like a comment, not a section."""
    if not element.has_twins or element.key.tag not in ("article", "div", "li"):
        return False
    fields = [part for part in element.parts if part.key.name or part.key.tag == "div"]
    return (
        bool(fields)
        and len(element.parts) > 1
        and not any(map(_is_heading, element.parts))
    )


def _is_mostly_records(element: Wrapper) -> bool:
    records = filter(_is_record, _iter_descendants(element))
    return 2 * max(map(_count_chars, records), default=0) > _count_chars(element)


def _is_heading(element: Wrapper) -> bool:
    return element.key.tag in ("h1", "h2", "h3")


def _is_link_heavy(slot: Wrapper) -> bool:
    return 2 * slot.evidence.linked > slot.evidence.chars


def _is_slot(part: Wrapper) -> bool:
    return part.key.tag == TEXT


def _count_chars(element: Wrapper) -> int:
    return sum(slot.evidence.chars for slot in _iter_slots(element))


def _iter_slots(element: Wrapper) -> Iterator[Wrapper]:
    return filter(_is_slot, _iter_descendants(element))


def _iter_descendants(element: Wrapper) -> Iterator[Wrapper]:
    stack = [element]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.parts)
