"""Quality filtering with weak supervision, using only column expressions.

Each rule votes good, votes bad or abstains. A label model learns the rules' accuracies from the
votes over the whole corpus, and a document is kept if it is probably good, even if a rule votes
bad. The driver collects only one count per vote pattern, so at most ``3 ** n_rules`` rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from waferline.functions.arrays import bind
from waferline.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    checkpoint_and_cleanup,
    split_words,
    select_id_and_text,
)
from waferline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Must be a power of two, because windows are built by doubling.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A labeling rule that votes on ``value``, a SQL expression over the text metrics.

    Votes good within ``good`` and bad outside ``tolerable``. Abstains in between and on nulls.
    """

    name: str
    value: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.value)
        return (
            when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


_UNBOUNDED = float("inf")
_UNUSUAL_CHARS_PATTERN = f"[^{ascii_lowercase}{whitespace}]+\\s?"

# These thresholds describe typical prose in languages that separate words with spaces.
RULES = (
    QualityRule("length", "n_words", (50, _UNBOUNDED), (MIN_WORDS, _UNBOUNDED)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 7.5), (3, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    QualityRule(
        "letters", "try_divide(n_non_letters, word_chars)", (0, 0.12), (0, 0.25)
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.15), (0, 0.4)),
    QualityRule(
        "word_endings", "try_divide(n_odd_endings, n_words)", (0, 0.15), (0, 0.3)
    ),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", (0.15, 0.7), (0.06, 0.9)
    ),
    QualityRule(
        "sentences", "try_divide(n_sentence_ends, n_words)", (0.02, 0.25), (0.002, 0.5)
    ),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
    QualityRule(
        "repetition", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)
    ),
)


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's metrics, rule ``votes``, ``quality`` probability and ``kept`` flag.

    A document is ``base_failed``, and never kept, if it has fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEATED_PERCENT`` of them in repeated windows. Otherwise it is kept if its
    probability is at least ``min_probability``. Null and empty texts fail, as all their metrics are
    0. Texts are not truncated. Every row is used to fit the model and is scored, including
    duplicates and rows with a null id. Empty input produces an empty result.
    """
    return _score_documents(
        apply_quality_rules(select_id_and_text(docs), rules).drop("text"),
        len(rules),
        min_probability,
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, unchanged."""
    scored_df = _score_documents(
        apply_quality_rules(alias_passthrough_columns(docs), rules),
        len(rules),
        min_probability,
    )
    return restore_passthrough_columns(scored_df.filter("kept"), docs)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add metric columns for ``text`` and a ``votes`` array with one entry per rule."""
    text = coalesce("text", lit(""))
    words, lines, marks = map(col, ("words", "lines", "marks"))
    # Searching is much faster with lowercase ASCII letters removed. The remaining runs keep their
    # trailing whitespace to mark word endings.
    unusual_chars = regexp_extract_all(
        concat(text, lit(" ")), lit(_UNUSUAL_CHARS_PATTERN), 0
    )
    temp_cols = {
        "words": split_words(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        "marks": concat_ws("", unusual_chars),
    }
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_matches(marks, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_non_letters": _count_matches(marks, r"[^\s\p{L}\p{M}]"),
        "n_capitals": _count_matches(marks, r"\p{Lu}"),
        "n_odd_endings": _count_matches(
            marks, r"(?:[^\s\p{L}\p{M}.,;:!?)\"'”»]|[!?]{2})\s"
        ),
        "n_short_words": size(F.filter(words, lambda word: length(word).isin(2, 3))),
        "n_sentence_ends": _count_matches(marks, r"[.!?]\s"),
    }
    return (
        docs.withColumns(temp_cols)
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .withColumn("votes", array(*(rule.vote() for rule in rules)))
        .drop(*temp_cols)
    )


def fit_quality_model(votes_df: DataFrame, n_rules: int = len(RULES)) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows."""
    pattern_counts = votes_df.groupBy("votes").count().collect()
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, n_rules
    )


def _score_documents(
    votes_df: DataFrame, n_rules: int, min_probability: float
) -> DataFrame:
    votes_df = checkpoint_and_cleanup(votes_df)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (
        votes_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn(
            "quality",
            fit_quality_model(votes_df, n_rules).probability_column(col("votes")),
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    A cheap hash check rules out most texts. The rest are counted by exact string comparison.
    """
    hashes = _sliding_windows(words, xxhash64)
    ngrams = _sliding_windows(words, lambda left, right: concat_ws(" ", left, right))
    indexed_ngrams = transform(
        ngrams, lambda text, i: struct(text.alias("text"), i.alias("at"))
    )
    starts = bind(sort_array(indexed_ngrams), _find_duplicate_window_starts)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(bind(starts, _count_covered_words))
    )


def _sliding_windows(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute one value per sliding window by combining adjacent words, then pairs, and so on."""

    def double_width(windows: Column, width: int) -> Column:
        def combine_adjacent(items: Column) -> Column:
            count = size(items) - width
            lefts = F.slice(items, 1, count)
            rights = F.slice(items, width + 1, count)
            return zip_with(lefts, rights, lambda left, right: combine(left, right))

        return bind(windows, combine_adjacent)

    for level in range(REPEAT_WINDOW.bit_length() - 1):
        words = double_width(words, 1 << level)
    return words


def _find_duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(ordered, index - 1)
        next_window = get(ordered, index + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_until_next_window(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_until_next_window), lit(0), lambda acc, x: acc + x
    )
