"""Wrapper induction: infer a union-free regular expression for a site's page template.

Each page starts as an expression that matches only itself. Two expressions are generalised by
aligning their tokens. Text mismatches become slots. Tag mismatches become repeated groups if the
extra tokens repeat the adjacent ones, and optional terms otherwise. Alternation is not supported.
Based on RoadRunner (Crescenzi, Mecca and Merialdo 2001). Terms also accumulate match statistics,
which are later used to identify the main content.
"""

import json
from collections.abc import Generator, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain
from typing import Any, NamedTuple, TypeVar

TEXT, REPEAT = "#text", "+"

_MAX_REPEAT_LENGTH = 4
_SAMPLE_SIZE = 32

Result = TypeVar("Result")
RecursiveCall = Generator[Generator, Any, Result]


class Term(NamedTuple):
    """A wrapper node: an element with ``children``, a ``TEXT`` slot, or a ``REPEAT`` group.

    ``count`` is the number of matches; ``chars`` and ``link_chars`` count their characters outside
    and inside links. ``sample`` is a k-minimum-values (KMV) sketch of the matched texts' checksums,
    used to estimate the distinct ratio ``variety``. ``blocks`` holds the indices of the matched
    text blocks on the current page, or None if the term does not occur on that page.
    """

    label: str
    children: tuple["Term", ...] = ()
    optional: bool = False
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    sample: tuple[int, ...] = ()
    variety: float = 1.0
    blocks: tuple[int, ...] | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def token(self) -> str:
        """Return the alignment key. Only terms with equal tokens can be aligned."""
        if self.label != REPEAT:
            return self.label
        return f"({','.join(child.token() for child in self.children)})+"

    def expression(self) -> str:
        """Render the term as a regular expression string."""
        parts: list[str] = []
        stack: list[Term | str] = [self]
        while stack:
            term = stack.pop()
            if isinstance(term, str):
                parts.append(term)
                continue
            if term.label == TEXT:
                start, end = TEXT, ""
            elif term.label == REPEAT:
                start, end = "(", ")+"
            else:
                start, end = f"<{term.label}>", f"</{term.tag}>"
            parts.append(f"({start}" if term.optional else start)
            stack.append(f"{end})?" if term.optional else end)
            stack += term.children[::-1]
        return "".join(parts)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order, visiting children right to left."""
        stack = [self]
        while stack:
            term = stack.pop()
            stack += term.children
            yield term


def run_trampoline(call: RecursiveCall[Result]) -> Result:
    """Run a generator that yields its recursive calls and receives their results.

    Uses an explicit stack because page nesting can exceed Python's recursion limit.
    """
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def generalise(*terms: Term) -> Term:
    """Merge terms with the same token into one that matches everything any of them matches."""
    return terms[0] if len(terms) == 1 else run_trampoline(_generalise(terms))


def _generalise(terms: Sequence[Term]) -> RecursiveCall[Term]:
    if len(terms) == 1:
        return terms[0]
    (
        labels,
        children,
        optional,
        counts,
        chars,
        link_chars,
        samples,
        varieties,
        blocks,
    ) = zip(*terms)
    return Term(
        labels[0],
        (yield _align_all(children)) if any(children) else (),
        any(optional),
        sum(counts),
        sum(chars),
        sum(link_chars),
        tuple(sorted(set().union(*samples))[:_SAMPLE_SIZE]) if any(samples) else (),
        min(varieties),
        (
            None
            if blocks.count(None) == len(terms)
            else tuple(chain(*filter(None, blocks)))
        ),
    )


def repeat(rounds: Sequence[Sequence[Term]]) -> Term:
    """Build a single match of a ``REPEAT`` group from repetitions with identical tokens."""
    body = tuple(map(generalise, *rounds))
    optional = body[0].optional and all(
        term.optional for terms in rounds for term in terms
    )
    if len(body) == 1 and body[0].optional:
        body = (body[0]._replace(optional=False),)
    return Term(
        REPEAT,
        body,
        optional,
        count=max([terms[0].count for terms in rounds]),
        chars=sum([term.chars for term in body]),
        link_chars=sum([term.link_chars for term in body]),
        blocks=None if body[0].blocks is None else (),
    )


def finalize_wrapper(wrapper: Term) -> Term:
    """Set each term's ``variety`` to its estimated distinct ratio and clear its ``sample``."""
    return _unflatten(
        [
            term._replace(sample=(), variety=_estimate_distinct_ratio(term))
            for term in _flatten(wrapper)
        ]
    )


def to_json(term: Term) -> str:
    return json.dumps(_flatten(term), separators=(",", ":"))


def from_json(text: str) -> Term:
    return _unflatten(json.loads(text))


def _estimate_distinct_ratio(term: Term) -> float:
    is_full = len(term.sample) == _SAMPLE_SIZE
    num_distinct = (
        (_SAMPLE_SIZE - 1) * 2**32 / term.sample[-1] if is_full else len(term.sample)
    )
    return float(f"{min(1.0, num_distinct / term.count):.2g}") if num_distinct else 1.0


def _flatten(wrapper: Term) -> list[Term]:
    """List all terms in ``walk`` order, with ``children`` replaced by the child count."""
    return [Term(term.label, len(term.children), *term[2:]) for term in wrapper.walk()]


def _unflatten(flat_terms: Sequence[Sequence]) -> Term:
    stack: list[Term] = []
    for label, num_children, *match_stats, sample, variety, blocks in reversed(
        flat_terms
    ):
        start = len(stack) - num_children
        children = tuple(stack[start:])
        stack[start:] = [
            Term(label, children, *match_stats, tuple(sample), variety, blocks)
        ]
    return stack[0]


def _zip_terms(*sequences: Sequence[Term]) -> RecursiveCall[tuple[Term, ...]]:
    """Generalise sequences with identical tokens element-wise."""
    merged = []
    for terms in zip(*sequences):
        merged.append((yield from _generalise(terms)))
    return tuple(merged)


def _align_all(sequences: Sequence[Sequence[Term]]) -> RecursiveCall[tuple[Term, ...]]:
    if len(set(map(_tokens, sequences))) == 1:
        return (yield from _zip_terms(*sequences))
    mid = len(sequences) // 2
    left = yield _align_all(sequences[:mid])
    right = yield _align_all(sequences[mid:])
    return (yield from _align(left, right))


def _align(
    left: Sequence[Term], right: Sequence[Term]
) -> RecursiveCall[tuple[Term, ...]]:
    """Generalise two sequences, preferring repeated groups to optional terms for mismatches."""
    known_bodies = dict.fromkeys(
        _tokens(term.children) for term in (*left, *right) if term.label == REPEAT
    )
    bodies = sorted(filter(None, known_bodies), key=lambda body: len(str(body)))
    tried = set()
    while True:
        for body in bodies:
            left, right = (yield from _collapse_repeats(left, body)), (
                yield from _collapse_repeats(right, body)
            )
        tried.update(bodies)
        token_seqs = _tokens(left), _tokens(right)
        if token_seqs[0] == token_seqs[1]:
            return (yield from _zip_terms(left, right))
        opcodes = SequenceMatcher(None, *token_seqs).get_opcodes()
        bodies = [
            body
            for body in dict.fromkeys(_find_tandem_repeats(*token_seqs, opcodes))
            if body not in tried
        ]
        if not bodies:
            break
    merged: list[Term] = []
    for op, left_start, left_end, right_start, right_end in opcodes:
        left_terms, right_terms = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if op == "equal":
            merged += yield from _zip_terms(left_terms, right_terms)
        else:
            merged += (
                term._replace(optional=True) for term in (*left_terms, *right_terms)
            )
    return tuple(merged)


def _tokens(terms: Sequence[Term]) -> tuple[str, ...]:
    return tuple(
        [term.token() if term.label == REPEAT else term.label for term in terms]
    )


def _find_tandem_repeats(
    left: tuple, right: tuple, opcodes: list[tuple]
) -> Iterator[tuple[str, ...]]:
    """Yield unmatched token spans that repeat the tokens immediately before or after them."""
    for op, *bounds in opcodes:
        if op == "equal":
            continue
        for tokens, start, end in ((left, *bounds[:2]), (right, *bounds[2:])):
            for size in range(1, min(_MAX_REPEAT_LENGTH, end - start) + 1):
                for pos in (start, end):
                    if (
                        pos >= size
                        and tokens[pos - size : pos] == tokens[pos : pos + size]
                    ):
                        yield tokens[pos : pos + size]


def _collapse_repeats(
    terms: Sequence[Term], body: tuple[str, ...]
) -> RecursiveCall[list[Term]]:
    """Collapse consecutive occurrences of ``body``, including existing groups, into one group."""
    tokens, collapsed, run, pos = _tokens(terms), [], [], 0
    while pos < len(terms) or run:
        if tokens[pos : pos + len(body)] == body:
            run.append(repeat([terms[pos : pos + len(body)]]))
            pos += len(body)
        elif (
            pos < len(terms)
            and terms[pos].label == REPEAT
            and _tokens(terms[pos].children) == body
        ):
            run.append(terms[pos])
            pos += 1
        elif len(run) == 1:
            collapsed.append(run.pop())
        elif run:
            optional = all(term.optional for term in run)
            count = max(term.count for term in run)
            group = yield from _generalise(run)
            collapsed.append(group._replace(optional=optional, count=count))
            run = []
        else:
            collapsed.append(terms[pos])
            pos += 1
    return collapsed
