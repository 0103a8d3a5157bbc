"""Small test corpora. All text is synthetic."""

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and a to in is it as on".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words interleaved with English function words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        word = rng.choice(_FUNCTION_WORDS) if i % 3 == 1 else word
        words.append(word + "." if i % 12 == 11 else word)
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blanks, duplicates, unusual characters, and very long text and words."""
    duplicate_row = (900, generate_text(900, 40))
    return [
        duplicate_row,
        duplicate_row,
        (900, generate_text(901, 40)),
        (None, duplicate_row[1]),
        (None, generate_text(902, 30)),
        (None, None),
        (903, None),
        (904, ""),
        (905, ""),
        (906, " \t\r\n\x0b\x0c "),
        (-7, "ÉTÉ été Σ 漢字 🙂\x00\x1c\u0085é "),
        (907, generate_text(907, 30_000)),
        (908, "x" * 20_000),
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def canonicalize_rows(rows) -> list[str]:
    """Convert rows to sorted strings for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def add_conflicting_columns(docs, *names):
    """Add columns whose names collide with internal columns, plus one whose name needs quoting."""
    extra_exprs = [
        f"'own {name}' as `{name}`" for name in (*names, "carried_0", "a.b c")
    ]
    return docs.selectExpr("map('k', doc_id) as tags", "*", *extra_exprs)
