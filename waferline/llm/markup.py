"""Parse possibly malformed HTML into a balanced stream of block tags and text."""

import html
import re
import zlib
from collections import defaultdict
from itertools import groupby
from operator import attrgetter
from string import digits

from waferline.llm.wrappers import TEXT, Term, repeat

# Element categories, based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd tr td th pre blockquote option".split()
)
_PHRASING_TAGS = INLINE_TAGS | frozenset(
    "audio button canvas label object select svg video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Tags and class, id or role keywords that usually indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header label menu nav object select svg "
    "video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies dialog "
    "discussion disqus foot footer gdpr header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z][A-Z0-9]*(?![a-z])")


def parse_page(markup: str, keep_blocks: bool) -> tuple[Term, list[str]]:
    """Return a page's term tree and text blocks, with entities decoded and whitespace normalized.

    Inline tags, comments, scripts and styles are stripped. Missing end tags are inferred and
    unmatched ones are ignored. Nesting depth is unlimited. With ``keep_blocks``, terms store the
    indices of their text blocks; otherwise they store text checksums as samples.
    """
    builder, position = _TreeBuilder(keep_blocks), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > position:
            builder.text(markup[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.text(markup[position:])
    return builder.finish(), builder.blocks


def is_boilerplate(label: str) -> bool:
    """Return whether an element's own tag or attribute keywords mark it as boilerplate."""
    tag, *names = label.split(" ")
    words = [name.rstrip(digits) for name in names]
    return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)


def _build_label(tag: str, attributes: str) -> str:
    """Join a tag with its class, id and role keywords, stripping page-specific digits from ids."""
    # Heading ids are derived from the heading text and carry no layout information.
    if not attributes or tag in HEADING_TAGS:
        return tag
    names = []
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "role"):
            names += _NAME_PATTERN.findall(value)
        elif attribute == "id":
            names += (name.rstrip(digits) for name in _NAME_PATTERN.findall(value))
        elif attribute == "hidden" or "display:none" in value.replace(" ", ""):
            names.append("hidden")
    return " ".join([tag, *dict.fromkeys(name.lower() for name in names)])


class _TreeBuilder:
    """Builds a tree from a page's tokens, tracking open elements on three parallel stacks."""

    def __init__(self, keep_blocks: bool) -> None:
        self.blocks: list[str] = []
        self._keep_blocks = keep_blocks
        self._tags, self._labels = [""], ["html"]
        self._children: list[list[Term]] = [[]]
        self._open: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def text(self, raw: str) -> None:
        text = html.unescape(raw)
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in VOID_TAGS:
            self._pieces.append(" ")
        elif tag in ("html", "body"):
            self.close("head")
        elif tag not in INLINE_TAGS:
            self._begin(tag, _build_label(tag, attributes))
            if attributes.endswith("/"):
                self.close(tag)
        elif tag == "span" and (
            self._open[tag] or is_boilerplate(_build_label(tag, attributes))
        ):
            self._begin(tag, _build_label(tag, attributes))

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._end_block()
            while self._end_element() != tag:
                pass
        elif tag not in INLINE_TAGS:
            self._pieces.append(" ")

    def finish(self) -> Term:
        self._end_block()
        while len(self._tags) > 1:
            self._end_element()
        return self._element(self._labels[0], self._children[0])

    def _begin(self, tag: str, label: str) -> None:
        self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(current_tag := self._tags[-1], ()) or (
            current_tag in ("p", "head") and tag not in _PHRASING_TAGS
        ):
            self._end_element()
        self._open[tag] += 1
        self._tags.append(tag)
        self._labels.append(label)
        self._children.append([])

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            sample = () if self._keep_blocks else (zlib.crc32(text.encode()),)
            blocks = (len(self.blocks),) if self._keep_blocks else None
            text_term = Term(
                TEXT,
                (),
                False,
                1,
                len(text) - link_chars,
                link_chars,
                sample,
                1.0,
                blocks,
            )
            self._children[-1].append(text_term)
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0

    def _end_element(self) -> str:
        element = self._element(self._labels.pop(), self._children.pop())
        self._children[-1].append(element)
        self._in_link = False
        self._open[self._tags[-1]] -= 1
        return self._tags.pop()

    def _element(self, label: str, children: list[Term]) -> Term:
        chars = link_chars = checksum = 0
        for child in children:
            chars = chars + child.chars
            link_chars = link_chars + child.link_chars
            checksum = (checksum * 1_000_003 + sum(child.sample)) & 0xFFFFFFFF
        sample = (checksum,) if checksum else ()
        blocks = () if self._keep_blocks else None
        return Term(
            label,
            _group_repeated_siblings(children),
            False,
            1,
            chars,
            link_chars,
            sample,
            1.0,
            blocks,
        )


def _group_repeated_siblings(children: list[Term]) -> tuple[Term, ...]:
    """Collapse consecutive siblings with the same label into a repeated term.

    Only unambiguous lists are collapsed: paragraph tags and elements with attribute keywords.
    """
    if len(children) < 2:
        return tuple(children)
    grouped: list[Term] = []
    for label, siblings in groupby(children, attrgetter("label")):
        run = list(siblings)
        if len(run) > 1 and (label in PARAGRAPH_TAGS or " " in label):
            run = [repeat([[term] for term in run])]
        grouped += run
    return tuple(grouped)
