"""Formats pairs of a chosen and a rejected conversation for preference training, with built-in functions only.

Turns are numbered and compared by their digests. Their text is shuffled once, to be put together.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tollmark.llm.support.joins import lookup_join
from tollmark.operators.joins import union_by_name
from tollmark.operators.running import RunningAggregate, with_running_aggregates
from tollmark.workspace import materialize

_SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``after_role``, text, ``closing`` and ``separator``. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """An array of turns as one string."""
        marks = [
            lit(mark)
            for mark in (self.opening, self.after_role, self.closing + self.separator)
        ]
        return array_join(
            transform(
                turns, lambda t: concat(marks[0], t.role, marks[1], t.text, marks[2])
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """The spans of the rendered turns that are trained on: the text and closing of the trained role's turns."""

        def add(so_far: Column, turn: Column) -> Column:
            start = (
                so_far["length"]
                + length(turn.role)
                + len(self.opening + self.after_role)
            )
            end = start + length(turn.text) + len(self.closing)
            extended = array_append(
                so_far["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, extended).otherwise(
                so_far["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        nothing = struct(lit(0), array()).cast(
            f"struct<length: long, spans: {_SPANS_TYPE}>"
        )
        return aggregate(turns, nothing, add)["spans"]


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    turns_per_row: int = 1_024,
) -> DataFrame:
    """Render the longest common run of first turns of each pair once, as ``prompt``, and the rest of each side.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; a pair shares its ``conv_id``. Turns are equal if
    role and text are, and ``turn`` only orders them. Each row has ``conv_id``, ``prompt``, the completions ``chosen``
    and ``rejected``, and ``chosen_mask`` and ``rejected_mask``, the spans in code points that a loss applies to. Prompt
    and completion add up to the whole conversation. ``status`` is ``ok`` or says why the pair teaches nothing:
    ``unpaired``, ``identical``, or ``no_answer`` if a completion has no turn of the trained role.

    No row holds more than ``turns_per_row`` turns of a side. A longer pair comes as ``n_parts`` rows, whose strings
    are to be joined in the order of ``part``; ``status`` and ``n_prompt_turns`` describe the whole pair.

    Repeated rows count once. A null text is empty and a null role is ``missing_role``. Turns without a number come
    last, and turns with the same number are ordered by their digests. Rows without a ``conv_id`` form one pair.
    Empty tables give an empty result. Other columns play no part.
    """
    turns = union_by_name(
        *[
            _with_null_safe_keys(table, side, template)
            for table, side in zip((chosen, rejected), _SIDES, strict=True)
        ]
    )
    outline = turns.select(
        "pair",
        "side",
        "order",
        (col("role") == template.trained_role).alias("is_trained"),
    )
    numbering = {"position": RunningAggregate(F.sum, lit(1))}
    numbered = materialize(
        with_running_aggregates(
            outline.distinct(), ["pair", "side"], ["order"], numbering
        )
    )

    later = numbered.filter(col("position") > turns_per_row)
    later = later.select(
        "pair",
        "side",
        "order",
        expr(f"(position - 1) div {turns_per_row}").alias("part"),
    )
    placed = lookup_join(turns, later, ["pair", "side", "order"], "left").fillna(
        {"part": 0}
    )
    turn = struct("order", "role", "text")
    parts = placed.groupBy("pair", "part").agg(
        *[
            sort_array(collect_set(when(col("side") == side, turn))).alias(side)
            for side in _SIDES
        ]
    )

    forks = _find_divergence_points(numbered).withColumn(
        "n_parts", ceil(col("n_turns") / turns_per_row)
    )
    forks = forks.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    in_prompt = least(
        greatest(col("n_prompt_turns") - col("part") * turns_per_row, lit(0)),
        size("chosen"),
    )
    rests = {
        side: F.slice(side, in_prompt.cast("int") + 1, turns_per_row) for side in _SIDES
    }
    return parts.join(forks, ["pair", "part"]).select(
        "pair.conv_id",
        "part",
        "n_parts",
        "status",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, in_prompt.cast("int"))).alias("prompt"),
        *[template.render(rest).alias(side) for side, rest in rests.items()],
        *[template.mask(rest).alias(f"{side}_mask") for side, rest in rests.items()],
    )


def _with_null_safe_keys(
    turns: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    """The turns with ``pair`` and ``order`` as structs, in which form null joins with null."""
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    return turns.select(
        struct("conv_id").alias("pair"),
        lit(side).alias("side"),
        struct(
            isnull("turn").alias("is_unnumbered"), "turn", digest.alias("digest")
        ).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )


def _find_divergence_points(numbered: DataFrame) -> DataFrame:
    """For each pair, the turns of its longer side, the turns before the sides part, and its status."""
    side, position = col("side"), col("position")
    aligned = numbered.groupBy("pair", "position").agg(
        *[
            F.max(when(side == name, struct("order.digest", "is_trained"))).alias(name)
            for name in _SIDES
        ]
    )
    fork = F.min(when(~col("chosen").eqNullSafe(col("rejected")), position))
    last_answers = [
        F.max(when(col(name).is_trained, position).otherwise(0)) for name in _SIDES
    ]
    status = (
        when(least(*map(count, _SIDES)) == 0, "unpaired")
        .when(fork.isNull(), "identical")
        .when(least(*last_answers) < fork, "no_answer")
        .otherwise("ok")
    )
    return aligned.groupBy("pair").agg(
        F.max(position).alias("n_turns"),
        coalesce(fork - 1, F.max(position)).alias("n_prompt_turns"),
        status.alias("status"),
    )
