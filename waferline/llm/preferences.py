"""Convert conversation pairs into prompts with a chosen and a rejected completion.

Uses only column expressions. A conversation is an array of ``(role, text)`` turns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    exists,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from waferline.functions.arrays import bind

_TURNS_TYPE = "array<struct<role:string,text:string>>"
_MASK_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversations as text. Defaults to ChatML.

    A turn renders as ``before_role``, the role, ``after_role``, the text, ``end`` and
    ``separator``. The loss mask covers the text and ``end`` of turns in ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.end))

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return concat(self.header(turn), self.body(turn), lit(self.separator))

        return concat_ws("", transform(turns, render_turn))

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as half-open code point ranges over the rendered turns."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"), array().cast(_MASK_TYPE).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]


def collect_turns(turns: DataFrame, key: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into one ``turns`` array per key.

    Identical rows are deduplicated before the shuffle. Distinct rows with the same turn number are
    all kept, ordered by role and text, and null turn numbers sort first. Rows with a null in any
    key column are dropped. Each conversation must fit in a single row.
    """
    sorted_rows = sort_array(collect_set(struct("turn", "role", "text")))
    conversation = transform(sorted_rows, lambda row: row.dropFields("turn"))
    return turns.dropna(subset=list(key)).groupBy(*key).agg(conversation.alias("turns"))


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split the ``chosen`` and ``rejected`` conversations after their longest common turn prefix.

    The ``n_prompt_turns`` common turns are rendered once as ``prompt``. ``chosen`` and ``rejected``
    become the rendered completions, so prompt plus completion is the full conversation.
    ``chosen_mask`` and ``rejected_mask`` are their loss masks. ``status`` is ``ok``, ``identical``
    if the conversations match, or ``nothing_to_train`` if either completion has no trainable turn.

    Null conversations and texts are treated as empty, and null roles become the template's
    ``unknown_role``. Nothing is truncated, and each input row produces one output row. Other
    columns pass through unless their names collide with an output column. Masks are computed from
    lengths, so template markers inside a text cannot shift them.
    """

    def fill_nulls(col_name: str) -> Column:
        def fill_turn_nulls(turn: Column) -> Column:
            role = coalesce(turn["role"], lit(template.unknown_role))
            return struct(
                role.alias("role"), coalesce(turn["text"], lit("")).alias("text")
            )

        turns = coalesce(
            transform(col_name, fill_turn_nulls), array().cast(_TURNS_TYPE)
        )
        return turns.alias(col_name)

    parts = bind(
        struct(fill_nulls("chosen"), fill_nulls("rejected")), _split_at_divergence
    )
    example = inline(transform(array(parts), lambda x: _build_example(x, template)))
    output_cols = pairs.select(example).columns
    passthrough_indices = [
        i for i, name in enumerate(pairs.columns) if name.lower() not in output_cols
    ]
    quoted_cols = [
        "`" + pairs.columns[i].replace("`", "``") + "`" for i in passthrough_indices
    ]
    return pairs.select(*quoted_cols, example)


def _split_at_divergence(pair: Column) -> Column:
    chosen = pair["chosen"]
    rejected = pair["rejected"]
    matches = zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    n_common = (array_position(array_append(matches, False), False) - 1).cast("int")

    def split(prefix_length: Column) -> Column:
        return struct(
            F.slice(chosen, 1, prefix_length).alias("prompt"),
            F.slice(chosen, prefix_length + 1, size(chosen)).alias("chosen"),
            F.slice(rejected, prefix_length + 1, size(rejected)).alias("rejected"),
        )

    return bind(n_common, split)


def _build_example(parts: Column, template: ChatTemplate) -> Column:
    def has_trainable_turn(side: str) -> Column:
        return exists(
            parts[side], lambda turn: turn["role"].isin(*template.trained_roles)
        )

    status = (
        when(has_trainable_turn("chosen") & has_trainable_turn("rejected"), "ok")
        .when(size(parts["chosen"]) + size(parts["rejected"]) == 0, "identical")
        .otherwise("nothing_to_train")
    )
    return struct(
        size(parts["prompt"]).alias("n_prompt_turns"),
        *(
            template.render(parts[name]).alias(name)
            for name in ("prompt", "chosen", "rejected")
        ),
        *(
            template.mask(parts[name]).alias(f"{name}_mask")
            for name in ("chosen", "rejected")
        ),
        status.alias("status"),
    )
