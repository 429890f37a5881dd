"""Format preference pairs as one prompt and two masked completions, without Python UDFs.

The chosen and rejected conversations of a pair usually start with the same turns. Their longest
common prefix is rendered once, as the prompt. The remaining turns on each side form its completion,
with a loss mask marking the characters to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shopcensus.llm.frames import make_struct, with_fields

UNKNOWN_ROLE = "unknown"
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    A turn is rendered as `opening`, role, `after_role`, text, `closing`, `after_turn`. The loss
    applies to the text and closing marker of `trained_role` turns.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            header = lit(self.opening), turn["role"], lit(self.after_role)
            return concat(*header, turn["text"], lit(self.closing + self.after_turn))

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss spans of the rendered turns as zero-based [start, end) code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"] + len(self.opening + self.after_role) + length(turn["role"])
            )
            end = start + length(turn["text"]) + len(self.closing)
            appended = array_append(acc["spans"], make_struct(start=start, end=end))
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return make_struct(at=end + len(self.after_turn), spans=spans)

        initial = make_struct(
            at=lit(0), spans=array().cast("array<struct<start: int, end: int>>")
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def forged_in(self, turns: Column) -> Column:
        """Check whether any role or text contains a marker that would tokenize as a real one."""

        def contains_marker(turn: Column) -> Column:
            content = concat_ws(" ", turn["role"], turn["text"])
            markers = array_remove(array(lit(self.opening), lit(self.closing)), "")
            return exists(markers, lambda marker: content.contains(marker))

        return exists(turns, contains_marker)


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Return one row per `pair_id` with the ordered turns of each side."""

    def collect_side(side: str) -> Column:
        turn = when(col("side") == side, struct("turn", "role", "text"))
        ordered = sort_array(collect_set(turn))
        return transform(ordered, lambda x: x.dropFields("turn")).alias(side)

    return turns.groupBy("pair_id").agg(*map(collect_side, _SIDES))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the `prompt`, `chosen` and `rejected` completions and loss masks for each `pair_id`.

    `turns` has one row per `pair_id`, `side` ('chosen' or 'rejected') and `turn` (used only for
    ordering), with a `role` and a `text`. Other columns and sides are ignored. Turns match if role
    and text are equal. `status` is the first that applies of 'identical', 'no_reply' (a side has
    nothing to train on), 'no_prompt' and 'forged_marker', or 'ok' otherwise.

    Each pair produces one row regardless of length, so its distinct turns must fit in a single row.
    Duplicate rows count once and are deduplicated before the shuffle.

    Null texts become empty, null roles become 'unknown', a null `turn` sorts first, and null ids
    form one pair. Ties on `turn` are broken by role, then by text. Empty input returns no rows.
    """
    cleaned = turns.filter(col("side").isin(*_SIDES)).select(
        *("pair_id", "side", "turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_matches = array_append(
        zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = (array_position(turn_matches, False) - 1).cast("int")
    split_pairs = with_fields(
        _collect_turns(cleaned), make_struct(prompt_turns=prefix_length)
    ).select(
        *("pair_id", "prompt_turns"),
        F.slice("chosen", 1, "prompt_turns").alias("prompt"),
        *(
            F.slice(side, col("prompt_turns") + 1, size(side)).alias(side)
            for side in _SIDES
        ),
    )
    has_reply = [
        array_contains(col(side)["role"], template.trained_role) for side in _SIDES
    ]
    status = (
        when(col("chosen") == col("rejected"), "identical")
        .when(~(has_reply[0] & has_reply[1]), "no_reply")
        .when(col("prompt_turns") == 0, "no_prompt")
        .when(template.forged_in(concat("prompt", *_SIDES)), "forged_marker")
        .otherwise("ok")
    )
    return split_pairs.select(
        *("pair_id", "prompt_turns"),
        *(template.render(col(name)).alias(name) for name in ("prompt", *_SIDES)),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in _SIDES),
        status.alias("status"),
    )
