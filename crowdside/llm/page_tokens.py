"""Parse a web page into a well-nested tree of tokens: block-level tags and the texts they contain.

Inline markup is flattened into the surrounding text, and omitted end tags are inferred. Content a
browser does not render as text (comments, scripts, styles, controls, hidden elements) is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT, FURNITURE, CONTENT = "#text", "furniture", "content"

# Body text tags, other tags that start a block, and tags that only end the current text.
BODY_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_BLOCK_TAGS = BODY_TEXT_TAGS | set(
    "address article aside caption center details dialog div fieldset footer form header hgroup "
    "main menu nav section summary table td th tr".split()
)
_BREAK_TAGS = {"body", "head", "hr", "html", "tbody", "tfoot", "thead"}

# Tags without content, tags whose content is not markup, and other tags whose text is skipped.
_VOID_TAGS = set(
    "area base br col embed img input link meta param source track wbr".split()
)
_RAW_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
_NON_TEXT_TAGS = set(
    "audio button canvas label object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr", "caption"},
}

# Keywords in a tag, class, id or role that mark an element as boilerplate or as main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog foot footer form "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply search share side sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())

# As in a browser, elements nested deeper than this keep their text but add no structure.
_MAX_DEPTH = 64

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({_RAW_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]{3,}")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class AlignmentKey(NamedTuple):
    """The fields that must match for two tokens to be aligned.

    An element without a ``name`` is distinguished from its siblings by ``opens_with``, the tag of
    its first child.
    """

    tag: str
    name: str = ""
    hint: str = ""
    opens_with: str = ""


@dataclass
class Token:
    """An element with its children in ``parts``, or a text with its text indices in ``blocks``.

    Consecutive paragraphs with the same key are merged into one token, with the count in ``times``.
    """

    key: AlignmentKey
    parts: list[Token] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    times: int = 1


class Page:
    """A parsed HTML page.

    Holds the ``root`` token, the ``texts`` in document order and, in ``linked``, the number of link
    characters in each text.
    """

    def __init__(self, html: str):
        self.root = Token(AlignmentKey("body"))
        self.texts: list[str] = []
        self.linked: list[int] = []
        # Stack of open elements, each with the token that receives its content, or None if hidden.
        self._open: list[tuple[str, Token | None]] = [("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

        offset = 0
        for match in _MARKUP.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._end_text()
        while len(self._open) > 1:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            key = _build_alignment_key(tag, attributes)
            parent = self._open[-1][1]
            is_too_deep = len(self._open) > _MAX_DEPTH
            self._push(tag, parent and key and (parent if is_too_deep else Token(key)))
        elif tag in _BREAK_TAGS or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._add_text(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (
                tag in _NON_TEXT_TAGS
                or self._open_tags[tag]
                or not _build_alignment_key(tag, attributes)
            ):
                self._push(tag, None)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_text()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _push(self, tag: str, token: Token | None) -> None:
        self._open.append((tag, token))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, token = self._open.pop()
        self._open_tags[tag] -= 1
        parent = self._open[-1][1]
        if token and token.parts and token is not parent:
            if not token.key.name and tag not in BODY_TEXT_TAGS:
                token.key = token.key._replace(opens_with=token.parts[0].key.tag)
            _append_token(parent, token)
        return tag

    def _add_text(self, text: str) -> None:
        if owner := self._open[-1][1]:
            if "&" in text:
                text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
            self._owner = owner
            self._pieces.append(text)
            self._link_chars += len(text) * self._in_link
            self._after_break = self._after_break and text.isspace()

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            _append_token(
                self._owner, Token(AlignmentKey(TEXT), blocks=[len(self.texts)])
            )
            self.texts.append(text)
            self.linked.append(min(self._link_chars, len(text)))
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _append_token(parent: Token, token: Token) -> None:
    previous = (
        parent.parts[-1] if parent.parts and parent.parts[-1].key == token.key else None
    )
    if (
        previous
        and (previous_text := _get_only_text_token(previous))
        and (new_text := _get_only_text_token(token))
    ):
        previous_text.blocks += new_text.blocks
        previous.times += 1
    else:
        parent.parts.append(token)


def _get_only_text_token(token: Token) -> Token | None:
    """Return the token itself if it is a text, the only text of a paragraph, or else None."""
    if token.blocks:
        return token
    child = token.parts[0]
    is_paragraph = token.key.tag in BODY_TEXT_TAGS
    return (
        child
        if is_paragraph and child.blocks and len(token.parts) == child.times == 1
        else None
    )


def _build_alignment_key(tag: str, attributes: str) -> AlignmentKey | None:
    """Return the alignment key of an element, or None if it is hidden."""
    name, words = "", {tag}
    if attributes:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            return None
        # Ignore the id of a heading or paragraph, since it is usually generated from its text.
        element_id = "" if tag in BODY_TEXT_TAGS else attrs.get("id", "")
        names = f"{attrs.get('class', '')} {element_id} {attrs.get('role', '')}"
        name = _SERIAL_NUMBER.sub("", "".join(names.split()[:1]))
        words.update(word.lower() for word in _NAME_WORD.findall(names))
    hint = (
        FURNITURE
        if words & _BOILERPLATE_WORDS
        else CONTENT if words & _CONTENT_WORDS else ""
    )
    return AlignmentKey(tag, name, hint)
