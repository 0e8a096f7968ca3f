"""All chat turns in this module are synthetic test data."""

from itertools import groupby
from random import Random

import pytest

from tests.llm.corpus import table, create_df_with_conflicting_columns
from tests.support.compare import get_physical_plan
from tollmark.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing="$", separator="|")


def render(turns):
    return "".join(f"[{role or 'unknown'}]{text or ''}$|" for role, text in turns)


def test_formats_pair_with_default_template(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    input_dfs = [
        table(spark, [*prompt_turns, (1, 3, "assistant", response)], TURNS_SCHEMA)
        for response in ("4", "five")
    ]
    formatted_df = format_preferences(*input_dfs)
    (row,) = formatted_df.collect()
    assert row.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert (row.chosen, row.chosen_mask) == (
        "<|im_start|>assistant\n4<|im_end|>\n",
        [(22, 33)],
    )
    assert (row.rejected, row.rejected_mask) == (
        "<|im_start|>assistant\nfive<|im_end|>\n",
        [(22, 36)],
    )
    assert (row.status, row.n_prompt_turns, row.part, row.n_parts) == ("ok", 3, 0, 1)
    assert not any(
        keyword in get_physical_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("turns_per_row", [1_024, 3])
def test_formatted_pairs_match_reference(spark, turns_per_row):
    rng = Random(12)

    def generate_turns(upper_bound):
        roles = ["user", "assistant", "assistant", None]
        texts = ["a", "b 😀", None, "$|[user]"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(upper_bound))
        ]

    shared_prefixes = {
        conv_id: generate_turns(6) for conv_id in [None, *range(120)]
    } | {500: [("user", "x" * 9_000)] * 100}
    pairs = {
        conv_id: [turns + generate_turns(4), turns + generate_turns(4)]
        for conv_id, turns in shared_prefixes.items()
    }
    pairs[600] = [[("user", "alone")], []]
    input_dfs = []
    for side, step in enumerate((1, 10)):
        rows = [
            (conv_id, None if position == len(pair[side]) else position * step, *turn)
            for conv_id, pair in pairs.items()
            for position, turn in enumerate(pair[side], 1)
        ]
        input_dfs.append(
            create_df_with_conflicting_columns(
                spark, rng.sample(rows, len(rows)) + rows[:40], TURNS_SCHEMA
            )
        )
    actual = (
        format_preferences(*input_dfs, SIMPLE_TEMPLATE, turns_per_row=turns_per_row)
        .orderBy("conv_id", "part")
        .collect()
    )

    assert {row.conv_id for row in actual} == {
        conv_id for conv_id, pair in pairs.items() if any(pair)
    }
    assert {row.status for row in actual} == {
        "ok",
        "unpaired",
        "identical",
        "no_answer",
    }
    for conv_id, parts in (
        (conv_id, list(parts))
        for conv_id, parts in groupby(actual, lambda row: row.conv_id)
    ):
        chosen, rejected = pairs[conv_id]
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert (
            len(parts)
            == parts[0].n_parts
            == -(-max(len(chosen), len(rejected)) // turns_per_row)
        )
        assert ("".join(part.prompt for part in parts), parts[0].n_prompt_turns) == (
            render(chosen[:prefix_len]),
            prefix_len,
        )
        responses = []
        for column, turns in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            responses.append(
                [f"{text or ''}$" for role, text in turns if role == "assistant"]
            )
            assert "".join(part[column] for part in parts) == render(turns)
            assert [
                part[column][start:end]
                for part in parts
                for start, end in part[f"{column}_mask"]
            ] == responses[-1]
        assert (parts[0].status == "ok") == all(responses)


def test_tied_turns_sort_consistently_in_chosen_and_rejected(spark):
    rows = [(1, 0, "user", text) for text in "abcd"]
    (row,) = format_preferences(
        table(spark, rows, TURNS_SCHEMA), table(spark, rows[::-1], TURNS_SCHEMA)
    ).collect()
    assert (row.status, row.n_prompt_turns, row.chosen, row.rejected_mask) == (
        "identical",
        4,
        "",
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            table(spark, [], TURNS_SCHEMA), table(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )
