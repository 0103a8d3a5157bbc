"""Main content extraction: identify the slots of a site wrapper that contain the article.

Slots are classified using site-wide statistics. Articles are long, vary between pages and have few
links. Menus consist of links, notices and adverts reuse a small set of texts, and reader comments
are lists of records. Tags and class names are also used where they are informative.
"""

import math

from waferline.llm.markup import HEADING_TAGS, PARAGRAPH_TAGS, is_boilerplate
from waferline.llm.wrappers import REPEAT, TEXT, RecursiveCall, Term, run_trampoline

_PROSE_TAGS = PARAGRAPH_TAGS | {TEXT, "ul", "ol", "dl", "figure"}
_BODY_TEXT_TAGS = _PROSE_TAGS - {"tr", "td"}
_CONTENT_MARKER_TAGS = ("main", "h1", "p")
_HEADLINE = "headline"
# Fractions of a parent's weight or variety, and the minimum matches for variety to be reliable.
_OWN_TEXT_RATIO = 0.2
_BOILERPLATE_VARIETY_RATIO = 0.35
_MIN_MATCHES = 3


def find_article_blocks(page: Term) -> list[int]:
    """Return the sorted article block indices for a page generalised with its site's wrapper."""
    return sorted(run_trampoline(_ArticleFinder(page).descend(page)))


class _ArticleFinder:
    def __init__(self, page: Term) -> None:
        self._page_chars = page.chars / page.count
        self._weights: dict[int, float] = {}
        self._marks: dict[int, set[str]] = {}
        self._record_chars: dict[int, int] = {}
        self._furniture: set[int] = set()
        for term in reversed(list(page.walk())):
            self._measure(term)

    def descend(self, term: Term) -> RecursiveCall[list[int]]:
        """Recurse into the highest-weighted children to collect the body text and its headline."""
        candidates = [child for child in term.children if self._wanted(child)]
        if not candidates:
            return list(term.blocks)
        best = max(candidates, key=self._weight)
        text_weight = sum(
            self._weight(node) for node in candidates if _is_body_text(node)
        )
        threshold = sum(map(self._weight, candidates)) * (
            0.5 if term.label == "html" else _OWN_TEXT_RATIO
        )
        is_named = " " in best.label
        # Text containers with missing end tags are parsed as nested, but belong to the same body.
        is_continuation = text_weight > 0 and is_named and best.label == term.label
        if (
            term.tag == "article"
            or _is_body_text(best)
            or text_weight > threshold
            or is_continuation
        ):
            return self._collect(term, term)
        bodies = [
            node
            for node in candidates
            if node is best or (is_named and node.label == best.label)
        ]
        blocks = []
        for body in bodies:
            blocks += yield self.descend(body)
        if _HEADLINE not in self._marks[id(best)]:
            preceding = term.children[
                : next(i for i, c in enumerate(term.children) if c is best)
            ]
            titles = [title for node in preceding for title in _find_headlines(node)]
            titles = [
                title for title in titles if self._is_title(title, candidates, best)
            ]
            blocks += self._collect(titles[-1], best) if titles else []
        return blocks

    def _collect(self, root: Term, article: Term) -> list[int]:
        """Collect the blocks under ``root``, skipping embedded boilerplate and comment threads."""
        blocks, stack = [], [root]
        while stack:
            term = stack.pop()
            blocks += term.blocks
            for child in term.children:
                is_short = 2 * child.chars / child.count < article.chars / article.count
                if not self._wanted(child):
                    stack += (
                        _find_headlines(child)
                        if "header" in child.label.split(" ")
                        else []
                    )
                elif not (
                    is_short
                    and _is_embedded_boilerplate(child, article)
                    or self._is_thread(child, term)
                ):
                    stack.append(child)
        return blocks

    def _is_title(self, title: Term, candidates: list[Term], article: Term) -> bool:
        """Check if a heading before the article is its headline rather than the site name."""
        if title.count >= _MIN_MATCHES:
            return not _is_template_text(title, article)
        return any(
            title is headline
            for node in candidates
            for headline in _find_headlines(node)
        )

    def _is_thread(self, term: Term, parent: Term) -> bool:
        """Check if a term looks like a comment thread: mostly a record list following body text."""
        if 2 * self._record_chars[id(term)] <= term.chars:
            return False
        preceding = parent.children[
            : next(i for i, c in enumerate(parent.children) if c is term)
        ]
        return any("p" in self._marks[id(sibling)] for sibling in preceding)

    def _wanted(self, term: Term) -> bool:
        return term.blocks is not None and id(term) not in self._furniture

    def _is_furniture(self, term: Term) -> bool:
        """Detect boilerplate by tag and names, exempting containers that wrap the article."""
        if not is_boilerplate(term.label):
            return False
        has_most_text = 2 * term.chars / term.count > self._page_chars
        markers = self._marks[id(term)] if has_most_text else set()
        return not ("main" in markers or {"h1", "p"} <= markers)

    def _weight(self, term: Term) -> float:
        """Return the estimated number of characters of unique prose per match of the term."""
        return self._weights[id(term)]

    def _measure(self, term: Term) -> None:
        """Record a term's weight, content markers, largest record list size and boilerplate status.

        The term's children must be measured first.
        """
        key, tag = id(term), term.tag
        markers = {tag} if tag in _CONTENT_MARKER_TAGS else set()
        record_chars = 0
        weights = []
        if tag == "h1" and term.blocks is not None:
            markers.add(_HEADLINE)
        for child in term.children:
            markers |= self._marks[id(child)]
            record_chars = max(record_chars, self._record_chars[id(child)])
            if id(child) not in self._furniture:
                weights.append(self._weight(child) * child.count)
        if tag == TEXT:
            weight = term.chars / term.count * math.sqrt(term.variety)
        else:
            weight = sum(weights) / term.count
        if _is_record_list(term):
            weight = weight / 10
            record_chars = max(record_chars, term.chars)
        elif tag in ("article", "main"):
            weight = 4 * weight + 1
        self._weights[key], self._marks[key], self._record_chars[key] = (
            weight,
            markers,
            record_chars,
        )
        if tag != TEXT and self._is_furniture(term):
            self._furniture.add(key)


def _find_headlines(term: Term) -> list[Term]:
    return [
        node for node in term.walk() if node.tag == "h1" and node.blocks is not None
    ]


def _is_body_text(term: Term) -> bool:
    if term.label != REPEAT:
        return term.tag in _BODY_TEXT_TAGS
    is_text_only = all(
        node.label == TEXT for child in term.children for node in child.children
    )
    return is_text_only or any(map(_is_body_text, term.children))


def _is_record_list(term: Term) -> bool:
    """Check if a term repeats records that pair a short field, such as a name, with longer text."""
    if term.label != REPEAT or len(term.children) != 1 or term.children[0].tag == "tr":
        return False
    (record,) = term.children
    fields = [
        field
        for field in record.children
        if not field.optional and field.chars + field.link_chars
    ]
    if len(fields) < 2 or any(node.tag in ("h1", "h2", "h3") for node in record.walk()):
        return False
    lengths = [(field.chars + field.link_chars) / field.count for field in fields]
    return 3 * min(lengths) < max(lengths) and not any(
        field.tag in ("ul", "ol") for field in fields
    )


def _is_template_text(term: Term, article: Term) -> bool:
    return (
        term.count >= _MIN_MATCHES
        and term.variety <= _BOILERPLATE_VARIETY_RATIO * article.variety
    )


def _is_embedded_boilerplate(term: Term, article: Term) -> bool:
    """Check if an element within an article has high link density or recurs in many articles."""
    if term.label in (TEXT, REPEAT) or term.tag in HEADING_TAGS:
        return False
    if term.tag not in PARAGRAPH_TAGS and term.link_chars > 2 * term.chars:
        return True
    is_candidate = term.label not in _PROSE_TAGS or 2 * term.count >= article.count
    return is_candidate and _is_template_text(term, article)
