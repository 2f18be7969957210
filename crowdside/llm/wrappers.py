"""Wrapper induction: infer union-free regular expressions over the tokens of a host's pages.

A single page is the initial wrapper. Aligning two wrappers generalises them: tokens present on only
one side become optional, tokens whose count or order differs become a repeated group, and texts
become slots (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). The token streams are well nested,
so they are aligned element by element. Each slot keeps fixed-size statistics about its content.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

import xxhash
import zstandard

from crowdside.llm.page_tokens import BODY_TEXT_TAGS, TEXT, AlignmentKey, Page, Token

SKETCH_SIZE = 64

# Up to this many sibling containers with the same key are aligned by position, as long as all pages
# agree on their count. Any more are treated as a list.
_MAX_ALIGN_POSITIONS = 4

# Above this many distinct sibling keys, names are assumed to be generated per page and are ignored.
_MAX_NAMES = 64


class TokenStats(NamedTuple):
    """A token's occurrence count and, for a slot, statistics about its content.

    ``texts`` and ``pages`` are bottom-k sketches of the slot's distinct texts and of the distinct
    pages that filled it. A page is identified by its longest text, so duplicate pages count once.
    """

    times: int
    chars: int = 0
    linked: int = 0
    texts: Sequence[int] = ()
    pages: Sequence[int] = ()


class Wrapper(NamedTuple):
    """A node in a wrapper tree: a text slot, or an element with its children in ``parts``.

    Consecutive parts with the same non-zero ``loop`` form one repeated group. ``has_twins`` is true
    if the element occurred more than once among its siblings on some page.
    """

    key: AlignmentKey
    parts: tuple[Wrapper, ...]
    evidence: TokenStats
    optional: bool = False
    loop: int = 0
    has_twins: bool = False
    ignores_names: bool = False


def induce_page_wrapper(page: Page) -> Wrapper:
    """Build the wrapper for a single page, generalising only the repetitions within that page."""
    # Strip digits so that "12 comments" and "3 comments" hash to the same label.
    normalised_texts = (
        text.encode().translate(None, b"0123456789") for text in page.texts
    )
    hashes = [xxhash.xxh3_64_intdigest(text) >> 16 for text in normalised_texts]
    lengths = list(map(len, page.texts))
    page_sketch = [hashes[lengths.index(max(lengths))]] if lengths else []

    def build_node(token: Token, loop: int = 0, has_twins: bool = False) -> Wrapper:
        if blocks := token.blocks:
            char_counts = (
                sum(map(per_block.__getitem__, blocks))
                for per_block in (lengths, page.linked)
            )
            stats = TokenStats(
                len(blocks),
                *char_counts,
                _bottom_k_hashes(hashes[b] for b in blocks),
                page_sketch,
            )
            return Wrapper(token.key, (), stats, False, loop, has_twins)
        counts = Counter(part.key for part in token.parts)
        parts = [
            build_node(
                part, position * (part.times > 1), counts[part.key] + part.times > 2
            )
            for position, part in enumerate(token.parts, 1)
        ]
        if ignores_names := len(counts) > _MAX_NAMES:
            grouped_parts = _strip_names(parts)
        else:
            repeated_keys = {
                key for key, count in counts.items() if count > _max_positions_for(key)
            }
            grouped_parts = _build_repeated_groups(
                [(part, part.loop, 0) for part in parts], repeated_keys
            )
        return Wrapper(
            token.key,
            grouped_parts,
            TokenStats(token.times),
            False,
            loop,
            has_twins,
            ignores_names,
        )

    return build_node(page.root)


def generalise(one: Wrapper, other: Wrapper) -> Wrapper:
    """Merge two wrappers and their statistics into one that matches whatever either matches."""
    ignores_names = one.ignores_names or other.ignores_names
    if one.ignores_names == other.ignores_names:
        parts = _align_siblings(one.parts, other.parts)
    else:
        parts = _align_siblings(_strip_names(one.parts), _strip_names(other.parts))
    if not ignores_names and len({part.key for part in parts}) > _MAX_NAMES:
        parts, ignores_names = _strip_names(parts), True
    x, y = one.evidence, other.evidence
    sketches = _bottom_k_hashes((*x.texts, *y.texts)), _bottom_k_hashes(
        (*x.pages, *y.pages)
    )
    stats = TokenStats(
        x.times + y.times, x.chars + y.chars, x.linked + y.linked, *sketches
    )
    optional = one.optional or other.optional
    has_twins = one.has_twins or other.has_twins
    return Wrapper(one.key, parts, stats, optional, one.loop, has_twins, ignores_names)


def match(wrapper: Wrapper, token: Token) -> list[tuple[Wrapper, list[int]]] | None:
    """Return the ``(slot, blocks)`` pairs a page fills, in order, or None if it does not match."""
    if token.blocks:
        return [(wrapper, token.blocks)]
    matches, remaining = [], token.parts[::-1]
    for group in _group_parts(wrapper):
        members = {part.key: part for part in group}
        is_repeated = group[0].loop
        n_matched = 0
        while remaining and (is_repeated or n_matched + remaining[-1].times == 1):
            key = (
                _strip_key_name(remaining[-1].key)
                if wrapper.ignores_names
                else remaining[-1].key
            )
            if key not in members:
                break
            if (child_matches := match(members[key], remaining.pop())) is None:
                return None
            matches += child_matches
            n_matched += 1
        if not n_matched and not group[0].optional:
            return None
    return None if remaining else matches


def expression(wrapper: Wrapper) -> str:
    """Format a wrapper as a pattern, such as ``<body>(<h1>#text</h1>)?(<p>#text</p>)+</body>``."""
    if wrapper.key.tag == TEXT:
        return TEXT

    def format_group(group: Sequence[Wrapper]) -> str:
        inner = "".join(
            f"({expression(p)})?" if p.optional else expression(p) for p in group
        )
        return f"({inner})+" if group[0].loop else inner

    opening_tag = f"{wrapper.key.tag} {wrapper.key.name}".rstrip()
    return f"<{opening_tag}>{''.join(map(format_group, _group_parts(wrapper)))}</{wrapper.key.tag}>"


def shape_of(wrapper: Wrapper) -> tuple:
    """Return a wrapper's structure as a nested tuple, excluding its statistics."""
    return *wrapper.key, *wrapper[3:], *map(shape_of, wrapper.parts)


def serialize_wrapper(wrapper: Wrapper) -> bytes:
    """Serialize a wrapper to compressed JSON for storage."""
    return zstandard.compress(json.dumps(wrapper).encode())


def deserialize_wrapper(data: bytes) -> Wrapper:
    """Deserialize a wrapper written by ``serialize_wrapper``."""

    def build_node(key: list, parts: list, stats: list, *flags: object) -> Wrapper:
        return Wrapper(
            AlignmentKey(*key),
            tuple(build_node(*p) for p in parts),
            TokenStats(*stats),
            *flags,
        )

    return build_node(*json.loads(zstandard.decompress(data)))


def _align_siblings(
    left: Sequence[Wrapper], right: Sequence[Wrapper]
) -> tuple[Wrapper, ...]:
    """Align two sequences of siblings, resolving mismatches as optional or repeated parts."""
    if [(part.key, part.loop) for part in left] == [
        (part.key, part.loop) for part in right
    ]:
        return tuple(map(generalise, left, right))
    counts = (Counter(), Counter())
    numbered_keys = ([], [])
    for side, side_counts, side_keys in zip((left, right), counts, numbered_keys):
        for part in side:
            side_counts[part.key] += 1
            side_keys.append((part.key, side_counts[part.key]))
    aligned = []
    for opcode, *bounds in SequenceMatcher(
        None, *numbered_keys, autojunk=False
    ).get_opcodes():
        left_parts, right_parts = left[slice(*bounds[:2])], right[slice(*bounds[2:])]
        if opcode == "equal":
            aligned += [
                (generalise(x, y), x.loop, y.loop)
                for x, y in zip(left_parts, right_parts)
            ]
        else:
            aligned += [
                (part._replace(optional=True), part.loop, 0) for part in left_parts
            ]
            aligned += [
                (part._replace(optional=True), 0, part.loop) for part in right_parts
            ]
    totals = Counter(part.key for part, _, _ in aligned)
    return _build_repeated_groups(
        aligned,
        {
            key
            for side_counts in counts
            for key in side_counts
            if side_counts[key] != totals[key]
        },
    )


def _build_repeated_groups(
    aligned: list[tuple[Wrapper, int, int]], repeated_keys: Collection[AlignmentKey]
) -> tuple[Wrapper, ...]:
    """Build repeated groups from aligned ``(part, left_loop, right_loop)`` tuples.

    A group expands from a key in ``repeated_keys`` or an existing group until no key is both inside
    and outside it. Its parts are then merged by key, so matching is unambiguous.
    """
    pending = [
        index
        for index, (p, *loops) in enumerate(aligned)
        if any(loops) or p.key in repeated_keys
    ]
    if not pending:
        return tuple(part for part, _, _ in aligned)
    labels = [
        list(filter(None, (part.key, left_loop, -right_loop)))
        for part, left_loop, right_loop in aligned
    ]
    spans = {}
    for index, part_labels in enumerate(labels):
        spans.update(
            {
                label: range(spans.get(label, [index])[0], index + 1)
                for label in part_labels
            }
        )
    repeated_indices = set()
    continuation_indices = set()
    while pending:
        repeated_indices.add(index := pending.pop())
        for label in labels[index]:
            pending += (span := spans.pop(label, ()))
            continuation_indices.update(span[1:])

    groups: list[tuple[bool, dict[AlignmentKey, Wrapper]]] = []
    for index, (part, _, _) in enumerate(aligned):
        if index not in continuation_indices:
            groups.append((index in repeated_indices, {}))
        members = groups[-1][1]
        if existing := members.get(part.key):
            part = generalise(existing, part)._replace(
                optional=existing.optional and part.optional
            )
        members[part.key] = part
    return tuple(
        part._replace(
            optional=part.optional or len(members) > 1, loop=group_id * is_repeated
        )
        for group_id, (is_repeated, members) in enumerate(groups, 1)
        for part in members.values()
    )


def _strip_names(parts: Sequence[Wrapper]) -> tuple[Wrapper, ...]:
    stripped = [
        (part._replace(key=_strip_key_name(part.key)), part.loop, 0) for part in parts
    ]
    counts = Counter(part.key for part, _, _ in stripped)
    return _build_repeated_groups(
        stripped, {key for key, count in counts.items() if count > 1}
    )


def _group_parts(wrapper: Wrapper) -> list[list[Wrapper]]:
    """Split an element's parts into repeated groups, with a singleton for every other part."""
    runs = groupby(enumerate(wrapper.parts), lambda entry: entry[1].loop or -entry[0])
    return [[part for _, part in run] for _, run in runs]


def _max_positions_for(key: AlignmentKey) -> int:
    return 1 if key.tag == TEXT or key.tag in BODY_TEXT_TAGS else _MAX_ALIGN_POSITIONS


def _strip_key_name(key: AlignmentKey) -> AlignmentKey:
    return key._replace(name="")


def _bottom_k_hashes(hashes: Collection[int]) -> list[int]:
    return sorted(set(hashes))[:SKETCH_SIZE]
