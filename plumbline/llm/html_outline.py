"""Parse an HTML page into text blocks and nested containers in a single pass that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div form header main section td".split())
LIST_TAGS = frozenset(("ol", "ul"))
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
HEADING_TAGS = SUBHEADING_TAGS | {"h1"}
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li p pre "
    "summary table tbody tfoot th thead tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
CONTROL_TAGS = frozenset("audio button canvas object select svg template video".split())
BLOCK_TAGS = CONTAINER_TAGS | LIST_TAGS | TEXT_BLOCK_TAGS | BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes when their end tags are omitted, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that identify boilerplate, comment sections and article content.
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo recommendations related share sharing sidebar sidenav signup social "
    "sponsor sponsored submenu subscribe toolbar topbar widget".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
EXCLUDED_WORDS = BOILERPLATE_WORDS | COMMENT_WORDS
# Keywords for the sections that a template may split an article into.
ARTICLE_PART_WORDS = frozenset(
    "abstract body continuation continued intro introduction lead lede rest standfirst".split()
)
# Modifier names describe an element's features, topic, styling or state rather than its role.
MODIFIER = re.compile(
    r"^(?:category|hljs|tag|tone|topic)-|(?<![a-z])(?:has|no|with|without)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
# Subheadings that introduce comment sections or related content.
BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+|reader|user) )?comments?(?: \(\d+\))?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|(?:more|related) (?:articles|posts|stories)|most (?:popular|read)|advertisement",
    re.IGNORECASE,
)

ELEMENT_BONUS, WORD_BONUS = 3.0, 1.3
# Minimum link count and link density for a container to be classified as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.7

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE = re.compile(
    r"(?:id|class|role|itemprop|style)\s*=|hidden", re.IGNORECASE
)
# A word may have trailing digits, but letters between digits belong to a generated identifier and are ignored.
NAME_WORD = re.compile(r"(?<![a-z\d])([a-z]+)\d*(?![a-z\d])")
HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Truncate to eight digits, which already exceeds the Unicode range, because int() rejects thousands of digits.
NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
WHITESPACE = re.compile(r"[^\S \x1c-\x1f][^\S\x1c-\x1f]*| [^\S\x1c-\x1f]+")


@dataclass
class Container:
    """An element that may hold the article, or boilerplate (``clutter``) that is excluded from its ancestors.

    ``name`` combines the tag, id and sorted classes. ``weight`` scores how strongly these suggest an article, and 0
    rules the container out. ``anchor`` holds the words of the id if they are the only boilerplate keywords. The counts
    exclude nested containers.
    """

    parent: int
    name: str
    weight: float = 1.0
    first_block: int = 0
    clutter: bool = False
    is_talk: bool = False
    is_part: bool = False
    is_menu: bool = False
    anchor: frozenset[str] = frozenset()
    plain_chars: int = 0
    link_chars: int = 0
    links: int = 0
    paragraphs: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, and its innermost enclosing container."""

    container: int
    text: str
    is_title: bool


class _ElementNames(NamedTuple):
    """An element's selector (id and sorted classes, e.g. ``#id.a.b``) and the words in its id and each other name."""

    marks: str = ""
    id_words: frozenset[str] = frozenset()
    class_words: tuple[frozenset[str], ...] = ()
    hidden: bool = False


_EMPTY_NAMES = _ElementNames()


class _OpenElement(NamedTuple):
    """An open element, the innermost container and block enclosing its content, and whether that content is skipped."""

    tag: str
    container: int
    block: str
    muted: bool


class Outline:
    """A page's ``containers``, with parents before children, and its ``blocks`` in document order."""

    def __init__(self, page: str) -> None:
        self.containers = [Container(0, "body")]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", 0, "", muted=False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        for text, is_end_tag, tag, attributes in _iter_tags(page):
            if text:
                self._add_text(text)
            if tag in BLOCK_TAGS or not tag:
                self._end_block()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._close(tag)
            elif (
                tag not in VOID_TAGS
                and tag not in ("", "html", "head", "body")
                and not _is_self_closing(tag, attributes)
            ):
                self._start(tag, attributes)
        self._review_clutter()

    def _review_clutter(self) -> None:
        """Flag menus as boilerplate, and unflag wrappers that contain every titled article and most of the text."""
        totals = [
            [
                c.plain_chars,
                c.paragraphs,
                c.has_title,
                bool(c.has_title and c.paragraphs),
            ]
            for c in self.containers
        ]
        page_chars, _, _, page_articles = map(sum, zip(*totals))
        for container, subtree_totals in zip(self.containers[:0:-1], totals[:0:-1]):
            chars, paragraphs, titles, articles = subtree_totals
            if (
                titles
                and paragraphs
                and articles == page_articles
                and 2 * chars > page_chars
            ):
                container.clutter = container.is_talk = False
            mostly_links = container.link_chars >= MENU_LINK_SHARE * (
                container.link_chars + chars
            )
            container.is_menu = container.links >= MENU_LINKS and mostly_links
            container.clutter |= container.is_menu
            totals[container.parent][:] = map(
                sum, zip(totals[container.parent], subtree_totals)
            )

    def _add_text(self, text: str) -> None:
        if not self._open[-1].muted:
            self._pending.append(
                text := html.unescape(NUMERIC_CHAR_REF.sub(r"&#\1", text))
            )
            container = self.containers[self._open[-1].container]
            if self._open_tags["a"]:
                container.link_chars += len(text.strip())
            else:
                container.plain_chars += len(text.strip())

    def _end_block(self) -> None:
        if text := WHITESPACE.sub(" ", "".join(self._pending)).strip(" "):
            _, container, block_tag, _ = self._open[-1]
            if (
                block_tag in SUBHEADING_TAGS
                and container
                and self.containers[container].first_block == len(self.blocks)
            ):
                _classify_by_heading(self.containers[container], text)
            self.blocks.append(Block(container, text, block_tag == "h1"))
        self._pending.clear()

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. A misnested inline end tag does not end a visible block."""
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and not self._open[-1].muted:
                    self._open_tags[tag] = 0
                    return
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] = max(self._open_tags[closed_tag] - 1, 0)
            if closed_tag == tag:
                return

    def _start(self, tag: str, attribute_text: str) -> None:
        for implied_tag in (
            ("p", *IMPLIED_END_TAGS.get(tag, ())) if tag in BLOCK_TAGS else ()
        ):
            if self._open[-1].block == implied_tag:
                self._close(implied_tag)
        _, container, block_tag, is_skipped = self._open[-1]
        if not is_skipped:
            names = _parse_attributes(attribute_text)
            words = self._telling_words(tag, block_tag, names)
            in_article = (
                self._open_tags["article"] or self.containers[container].weight > 1
            )
            is_page_header = "header" in {tag, *words} and not (
                in_article or words & CONTENT_WORDS - {"main"}
            )
            is_boilerplate = (
                tag == "form" or is_page_header or not words.isdisjoint(EXCLUDED_WORDS)
            )
            is_skipped = (
                names.hidden
                or tag in BOILERPLATE_TAGS
                or tag in CONTROL_TAGS
                or (is_boilerplate and tag not in BLOCK_TAGS)
            )
            if not is_skipped and (
                is_boilerplate or tag in CONTAINER_TAGS or tag in LIST_TAGS
            ):
                container = self._add_container(
                    container, tag, names, words, is_boilerplate
                )
            if not is_skipped:
                self._count(tag, self.containers[container])
        self._open.append(
            _OpenElement(
                tag, container, tag if tag in BLOCK_TAGS else block_tag, is_skipped
            )
        )
        self._open_tags[tag] += 1

    def _telling_words(
        self, tag: str, block_tag: str, names: _ElementNames
    ) -> frozenset[str]:
        """Return the keywords that identify an element's role.

        Ignore names inside code (syntax highlighting), heading ids (which repeat the heading text) and ``discussion``
        in a section id (common in papers). Alongside an explicit content class, also ignore compound names such as
        ``section-social``, which describe the topic.
        """
        if names is _EMPTY_NAMES or self._open_tags["code"] or self._open_tags["pre"]:
            return frozenset()
        words = names.id_words - {"discussion"} if tag == "section" else names.id_words
        words = frozenset() if HEADING_TAGS & {tag, block_tag} else words
        is_content = any(
            len(tokens) == 1 and tokens & CONTENT_WORDS for tokens in names.class_words
        )
        words = words.union(
            *(
                tokens
                for tokens in names.class_words
                if not is_content or _has_role_prefix(tokens)
            )
        )
        return words & CONTENT_WORDS if tag == "main" else words

    def _count(self, tag: str, container: Container) -> None:
        """Update the link and paragraph counts and the title flag, propagating the flag to a parent marked as content."""
        container.links += tag == "a"
        container.paragraphs += tag == "p"
        if tag == "h1":
            container.has_title = True
            parent = self.containers[container.parent]
            should_propagate = parent.weight > container.weight and not (
                container.clutter or parent.name.startswith("main")
            )
            parent.has_title |= should_propagate

    def _add_container(
        self,
        parent: int,
        tag: str,
        names: _ElementNames,
        words: frozenset[str],
        is_boilerplate: bool,
    ) -> int:
        bonus = (
            ELEMENT_BONUS
            if tag in ("article", "main")
            else WORD_BONUS if words & CONTENT_WORDS else 1.0
        )
        container = Container(
            parent,
            tag + names.marks,
            bonus * (tag not in LIST_TAGS),
            len(self.blocks),
            is_boilerplate,
        )
        container.is_talk, container.is_part = bool(words & COMMENT_WORDS), bool(
            words & ARTICLE_PART_WORDS
        )
        if words & EXCLUDED_WORDS and not any(
            tokens & EXCLUDED_WORDS for tokens in names.class_words
        ):
            container.anchor = names.id_words
        self.containers.append(container)
        return len(self.containers) - 1


def _has_role_prefix(words: frozenset[str]) -> bool:
    """Return whether a name tokenized by :func:`_split_name` starts with a content or boilerplate keyword."""
    return max(words, key=len).startswith(
        tuple(words & (CONTENT_WORDS | EXCLUDED_WORDS))
    )


def _classify_by_heading(container: Container, heading: str) -> None:
    """Reclassify a container based on its leading heading.

    A comments or related-content heading flags it as boilerplate unless it is marked as content. If its id was derived
    from any other heading, the flag is cleared.
    """
    if BOILERPLATE_HEADING.fullmatch(heading):
        container.clutter |= container.weight <= 1
    elif len(container.anchor) > 1 and container.anchor == _split_name(
        "-".join(NAME_WORD.findall(heading.lower()))
    ):
        container.clutter = container.is_talk = False


def _parse_attributes(text: str) -> _ElementNames:
    if not RELEVANT_ATTRIBUTE.search(text):
        return _EMPTY_NAMES
    attributes = {
        name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(text)
    }
    ids, classes, *others = (
        _normalize_names(attributes.get(attr, ""))
        for attr in ("id", "class", "role", "itemprop")
    )
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    selector = ".".join(["#".join(["", *ids]), *classes])
    return _ElementNames(
        selector,
        _split_name(" ".join(ids)),
        tuple(map(_split_name, chain(classes, *others))),
        is_hidden,
    )


def _split_name(name: str) -> frozenset[str]:
    """Return the words in a name plus its unhyphenated form, so that ``side-bar`` matches ``sidebar``."""
    return frozenset([*NAME_WORD.findall(name), name.replace("-", "")])


def _normalize_names(value: str) -> list[str]:
    """Return an attribute's names in sorted order, dropping modifiers and converting ``cookieBar`` to ``cookie-bar``."""
    return sorted(
        name
        for name in CAMEL_CASE_BOUNDARY.sub("-", value).lower().split()
        if not MODIFIER.search(name)
    )


def _iter_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag. An empty name marks the end of the page."""
    position, text_parts = 0, []
    while match := MARKUP.search(page, position):
        text_parts.append(page[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW_TEXT_TAGS and not match[1]:
            end_match = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(
                page, position
            )
            position = end_match.end() if end_match else len(page)
        elif tag:
            yield "".join(text_parts), bool(match[1]), tag, match[3]
            text_parts.clear()
    yield "".join(text_parts) + page[position:], False, "", ""


def _is_self_closing(tag: str, attribute_text: str) -> bool:
    return attribute_text.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
