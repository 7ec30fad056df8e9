"""A lenient HTML parser that builds a tree of block elements and records the text directly inside each."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Block-level elements, which start a new line.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
# Void elements, and elements whose tags can be omitted without changing the page.
_IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noframes",
    )
}
# Form controls and media, whose text is a label or fallback content.
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords commonly found in class, id and role attributes.
CONTENT_KEYWORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle adslot advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    colophon comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice notices
    notification overlay pager pagination paywall popular popup promo promotion rail recommended related replies reply
    respond responses search share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar
    trending widget widgets""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_KEYWORD_ATTRIBUTES = ("class", "id", "role", "itemprop")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _OpenElement(NamedTuple):
    """An unclosed element, with the node that receives its text and the stack index of its nearest block element."""

    tag: str
    node: int
    block: int
    in_link: bool
    hidden: bool


class Page:
    """A parsed page, stored as parallel lists with one entry per node. Node 0 is the root; parents precede children.

    Nodes are block elements, plus inline elements with a boilerplate keyword. ``pieces`` holds the (node, text) runs
    in document order, with a space at every block boundary.
    """

    def __init__(self, html: str | None):
        self.tags = ["page"]
        self.parents = [0]
        self.depths = [0]
        self.words = [frozenset()]
        self.chars = [0]
        self.link_chars = [0]
        self.inline_tags = [0]
        self.attributes = [""]
        self.pieces: list[tuple[int | None, str]] = []
        self._stack = [_OpenElement("page", 0, 0, False, False)]
        self._places = defaultdict(list)
        self._read((html or "").removeprefix("\ufeff"))

    def text(self, keep_mask: list[bool]) -> str:
        """Return the text of the nodes selected by ``keep_mask``, collapsing each whitespace run to one space."""
        return " ".join(
            "".join(
                [text for node, text in self.pieces if node is None or keep_mask[node]]
            ).split()
        )

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in BLOCK_TAGS or tag in ("br", "hr"):
                self.pieces.append((None, " "))
            if is_end_tag:
                self._end(tag)
            elif tag in _IGNORED_TAGS or (
                tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
            ):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])

    def _add_text(self, raw_text: str) -> None:
        parent = self._stack[-1]
        if not parent.hidden:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            length = len(text.strip())
            self.pieces.append((parent.node, text))
            self.chars[parent.node] += length
            self.link_chars[parent.node] += length * parent.in_link

    def _start(self, tag: str, attributes: str) -> None:
        stack, is_block = self._stack, tag in BLOCK_TAGS
        if is_block:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while stack[stack[-1].block].tag in tags_to_close:
                self._close_from(stack[-1].block)
        parent, node = stack[-1], stack[-1].node
        keywords, hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        hidden = hidden or parent.hidden or tag in _NON_PROSE_TAGS
        # Ignore keywords inside <pre> and <code>, where a "comment" span is syntax highlighting, not a user comment.
        is_boilerplate = keywords & BOILERPLATE_KEYWORDS and not (
            self._places["pre"] or self._places["code"]
        )
        if not hidden and (is_block or is_boilerplate):
            node = len(self.tags)
            self.tags.append(tag)
            self.parents.append(parent.node)
            self.depths.append(self.depths[parent.node] + 1)
            self.words.append(keywords)
            self.attributes.append(attributes)
            for counts in (self.chars, self.link_chars, self.inline_tags):
                counts.append(0)
        else:
            self.inline_tags[node] += 1
        self._places[tag].append(len(stack))
        stack.append(
            _OpenElement(
                tag,
                node,
                len(stack) if is_block else parent.block,
                parent.in_link or tag == "a",
                hidden,
            )
        )

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``. Unmatched end tags are ignored, and inline formatting cannot close a block."""
        if stack_indices := self._places[tag]:
            element = self._stack[stack_indices[-1]]
            is_formatting = element[1:] == self._stack[stack_indices[-1] - 1][1:]
            if not is_formatting or stack_indices[-1] > self._stack[-1].block:
                self._close_from(stack_indices[-1])

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    keyword_text = " ".join(
        [values[name] for name in _KEYWORD_ATTRIBUTES if name in values]
    )
    hidden = "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    return frozenset(map(str.lower, _WORD_PATTERN.findall(keyword_text))), hidden
