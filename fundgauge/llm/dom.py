"""Parse a batch of HTML pages into a flat, array-backed forest of block elements and text nodes."""

import re
from collections import defaultdict
from collections.abc import Iterable
from enum import IntFlag, auto
from html import unescape
from typing import NamedTuple

import numpy as np


class NodeFlag(IntFlag):
    """Bit flags derived from a node's tag and the keywords in its attributes."""

    TEXT = auto()
    PARAGRAPH = auto()
    TITLE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    QUOTE = auto()
    SECTION = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FOOTER = auto()
    NAV = auto()
    ASIDE = auto()
    FORM = auto()
    CONTENT_WORD = auto()
    HEADER_WORD = auto()
    FOOTER_WORD = auto()
    MENU_WORD = auto()
    SIDEBAR_WORD = auto()
    ADVERT_WORD = auto()
    NOTICE_WORD = auto()
    COMMENT_WORD = auto()
    # Set when a boilerplate keyword is outside the id (BEYOND_ID) or not in COMMON_WORDS (JARGON).
    BEYOND_ID = auto()
    JARGON = auto()


TAGS_BY_FLAG = {
    NodeFlag.PARAGRAPH: "p",
    NodeFlag.TITLE: "h1",
    NodeFlag.HEADING: "h2 h3 h4 h5 h6 summary",
    NodeFlag.LIST: "dd dl dt li ol ul",
    NodeFlag.TABLE: "caption table tbody td tfoot th thead tr",
    NodeFlag.QUOTE: "blockquote figcaption figure pre",
    NodeFlag.SECTION: "details section",
    NodeFlag.ARTICLE: "article",
    NodeFlag.MAIN: "main",
    NodeFlag.HEADER: "header",
    NodeFlag.FOOTER: "footer",
    NodeFlag.NAV: "menu nav",
    NodeFlag.ASIDE: "aside dialog",
    NodeFlag.FORM: "button fieldset form label legend option select",
}

# Keywords that sites commonly use in class, id and role attributes.
WORDS_BY_FLAG = {
    NodeFlag.CONTENT_WORD: "article articlebody body content entry main post prose story text",
    NodeFlag.HEADER_WORD: "hd head header logo masthead tagline top topbar",
    NodeFlag.FOOTER_WORD: "bottom colophon contentinfo copyright foot footer ft legal",
    NodeFlag.MENU_WORD: "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager "
    "pagination search share sharing skip social tags toolbar",
    NodeFlag.SIDEBAR_WORD: "aside complementary more popular rail recommended related side sidebar "
    "teaser teasers trending widget widgets",
    NodeFlag.ADVERT_WORD: "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts "
    "banner promo promoted promotion sponsor sponsored",
    NodeFlag.NOTICE_WORD: "alert consent cookie cookies dialog disclaimer gdpr login modal newsletter "
    "notice notification overlay paywall popup signup subscribe",
    NodeFlag.COMMENT_WORD: "comment commentlist comments discussion disqus feedback replies reply "
    "respond responses thread",
}

# Ambiguous keywords: these also occur in headings, from which section ids are often generated.
COMMON_WORDS = (
    "advertising alert bottom complementary consent cookies copyright dialog discussion feedback "
    "head legal links more notice popular promotion rail recommended related respond responses "
    "search share sharing side skip social thread top"
).split()

# Neutral words that carry no content signal but often appear in boilerplate element names.
LAYOUT_WORDS = (
    "area articles bar block box btn button buttons card col column container div form global grid "
    "inner item items left list module note outer page panel posts primary reader reading right "
    "row secondary section site slot stories this unit us user wrap wrapper"
).split()

# Block tags end a text run, void tags have no content, non-rendered tags hold fallback content, and
# raw text tags are not parsed as markup. Any other tag continues the current run, as in a browser.
BLOCK_TAGS = frozenset(
    " ".join([*TAGS_BY_FLAG.values(), "address center div hgroup search"]).split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "annotation annotation-xml audio canvas datalist object video".split()
)
RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# In labelled pages, this attribute marks the elements whose direct text is main content.
LABEL_ATTRIBUTE = "data-main-text"

_FLAG_BY_TAG = {
    tag: flag.value for flag, tags in TAGS_BY_FLAG.items() for tag in tags.split()
}
_FLAG_BY_WORD = {
    word: flag.value for flag, words in WORDS_BY_FLAG.items() for word in words.split()
}
_KNOWN_WORDS = frozenset([*_FLAG_BY_WORD, *LAYOUT_WORDS])
_TEXT = NodeFlag.TEXT.value
_CONTENT_WORD = NodeFlag.CONTENT_WORD.value
_BEYOND_ID = NodeFlag.BEYOND_ID.value
_JARGON = NodeFlag.JARGON.value
_CONTROL_TAGS = ("button", "label", "select")
_SENTENCE_TAGS = frozenset("dd dt h1 h2 h3 h4 h5 h6 li p".split())
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest(NamedTuple):
    """DOM nodes in document order. Node i's subtree is ``[i, end[i])``; a root is its own parent.

    ``name_share`` is the fraction of known words in the name that flags a node as boilerplate:
    1 for ``related-posts`` and 0.5 for ``related-work``.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    marks: np.ndarray
    name_share: np.ndarray
    link_chars: np.ndarray
    labelled: np.ndarray
    texts: list[str]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def closest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse each page into a tree of any depth in linear time, tolerating unbalanced tags."""
    builder = _ForestBuilder()
    for html in pages:
        builder.add_page(html)
    *numeric_columns, texts = zip(*builder.nodes)
    return Forest(*map(np.array, numeric_columns), list(texts))


class _AttributeInfo(NamedTuple):
    """Properties parsed from an element's attributes."""

    marks: int = 0
    name_share: float = 0.0
    hidden: bool = False
    labelled: bool = False


def _parse_attributes(attributes: str) -> _AttributeInfo:
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    flags, name_share = 0, 0.0
    # An aria-label names the whole element, so treat it as an additional id.
    values["id"] = (
        f"{values.get('id', '')} {'-'.join(values.get('aria-label', '').split())}"
    )
    for attribute in ("class", "id", "is", "itemprop", "role"):
        for name in values.get(attribute, "").split():
            words = [word.lower() for word in _WORD_PATTERN.findall(name)]
            for word in _FLAG_BY_WORD.keys() & words:
                flags |= _FLAG_BY_WORD[word]
                if _FLAG_BY_WORD[word] != _CONTENT_WORD:
                    flags |= _BEYOND_ID * (attribute != "id")
                    flags |= _JARGON * (word not in COMMON_WORDS)
                    name_share = max(
                        name_share,
                        sum(map(_KNOWN_WORDS.__contains__, words)) / len(words),
                    )
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return _AttributeInfo(flags, name_share, hidden, LABEL_ATTRIBUTE in values)


class _OpenElement(NamedTuple):
    """An open element: its block's stack index, node and depth, and the state children inherit."""

    tag: str
    block: int
    node: int
    depth: int
    marks: int
    name_share: float
    hidden: bool
    labelled: bool


class _ForestBuilder:
    """Accumulate one row per node, in the field order of :class:`Forest`.

    Inline elements do not become nodes, so they never split a sentence. Their flags propagate to
    nested blocks and to any text run that they cover completely.
    """

    def __init__(self):
        self.nodes: list[list] = []
        self._traits = {"": _AttributeInfo()}
        self._open: list[_OpenElement] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._run_marks, self._run_share = -1, 1.0
        self._link_chars = 0
        self._link_depth = 0

    def add_page(self, html: str) -> None:
        root = len(self.nodes)
        self.nodes.append([root, None, 0, 0, 0.0, 0, False, ""])
        self._push(_OpenElement("#page", 0, root, 0, *_AttributeInfo()))
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                if not attributes.endswith("/"):
                    position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag in VOID_TAGS:
                self._run.append(" " if tag in ("br", "hr") else "")
            elif tag not in ("", "html", "head", "body"):
                self._start_tag(tag, attributes)
        self._text(html[position:])
        self._close_to(0)

    def _text(self, raw_text: str) -> None:
        try:
            text = unescape(raw_text)
        except ValueError:
            # Raised for a numeric character reference with thousands of digits.
            text = raw_text
        parent = self._open[-1]
        if parent.hidden:
            return
        self._run.append(text)
        if self._link_depth:
            self._link_chars += len(text)
        if text and not text.isspace():
            self._run_marks &= parent.marks
            self._run_share = min(self._run_share, parent.name_share)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = (
                self._open[-1].block + 1 if "href" in attributes.lower() else 0
            )
        is_block = tag in BLOCK_TAGS
        if attributes.endswith("/") and not is_block:
            return
        if "-" in tag:
            # Use a custom element's tag as its name. It is a block unless it is inside a sentence.
            attributes = f"is={tag} {attributes}"
            is_block = self._run_marks == -1 and self._block_tag() not in _SENTENCE_TAGS
        if attributes not in self._traits:
            self._traits[attributes] = _parse_attributes(attributes)
        flags, name_share, hidden, labelled = self._traits[attributes]
        hidden = hidden or tag in NON_RENDERED_TAGS
        if is_block:
            tags_to_close = (
                () if tag in _CONTROL_TAGS else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._block_tag() in tags_to_close:
                self._close_to(self._open[-1].block)
            self._end_run()
        elif not (flags or hidden or self._places.get(tag)):
            return

        parent = self._open[-1]
        flags = flags | parent.marks
        name_share = max(name_share, parent.name_share)
        hidden = hidden or parent.hidden
        if is_block:
            node = len(self.nodes)
            depth = parent.depth + 1
            flags = flags | _FLAG_BY_TAG.get(tag, 0)
            self.nodes.append(
                [parent.node, None, depth, flags, name_share, 0, False, ""]
            )
            self._push(
                _OpenElement(
                    tag, len(self._open), node, depth, 0, 0.0, hidden, labelled
                )
            )
        else:
            self._push(
                parent._replace(
                    tag=tag, marks=flags, name_share=name_share, hidden=hidden
                )
            )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if not (stack_indices := self._places.get(tag)):
            self._run.append(" " if tag in BLOCK_TAGS or tag == "br" else "")
        elif self._open[stack_indices[-1]].block == stack_indices[-1]:
            self._close_to(stack_indices[-1])
        elif (
            stack_indices[-1] > self._open[-1].block
            or self._open[stack_indices[-1]].hidden
        ):
            self._pop_to(stack_indices[-1])

    def _block_tag(self) -> str:
        return self._open[self._open[-1].block].tag

    def _push(self, element: _OpenElement) -> None:
        self._places[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            element = self._open.pop()
            self._places[element.tag].pop()
            self.nodes[element.node][1] = len(self.nodes)

    def _close_to(self, stack_index: int) -> None:
        """Flush the current text run, then close the block at ``stack_index`` and its contents."""
        self._end_run()
        self._pop_to(stack_index)
        if self._link_depth > stack_index:
            self._link_depth = 0

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            tree_fields = [parent.node, len(self.nodes) + 1, parent.depth + 1]
            flag_fields = [_TEXT | self._run_marks, self._run_share]
            self.nodes.append(
                [*tree_fields, *flag_fields, link_chars, parent.labelled, text]
            )
        self._run, self._run_marks, self._run_share, self._link_chars = [], -1, 1.0, 0
