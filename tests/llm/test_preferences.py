"""Test preference pair formatting against a plain Python reference. Chat turns are synthetic."""

import random
from os.path import commonprefix

from shopcensus.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    create_df,
    with_conflicting_columns,
)

TURNS_SCHEMA = "pair_id long, side string, turn long, role string, text string"


def make_pair_rows(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, n, *turn)
        for side in sides
        for n, turn in enumerate(sides[side])
    ]


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompt_is_common_prefix_and_masks_cover_assistant_replies(spark):
    rng = random.Random(8)

    def make_random_turns(upper_bound):
        roles = ["user", "assistant", "system"]
        texts = ["", "hi", "é🔥\nthere"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(upper_bound))
        ]

    contexts = [make_random_turns(9) for _ in range(150)]
    pairs = [
        (
            context + make_random_turns(3) + context,
            context + make_random_turns(3) + context,
        )
        for context in contexts
    ]
    rows = [
        row
        for pair_id, pair in enumerate(pairs)
        for row in make_pair_rows(pair_id, *pair)
    ]
    formatted_df = format_preferences(
        create_df(spark, rng.sample(rows, len(rows)) + rows[:99], TURNS_SCHEMA)
    )
    assert formatted_df.count() == sum(map(any, pairs))
    for row in formatted_df.collect():
        pair = pairs[row.pair_id]
        prefix = commonprefix(pair)
        assert (row.prompt, row.prompt_turns) == (render_turns(prefix), len(prefix))
        for side, conversation in zip(("chosen", "rejected"), pair):
            completion = conversation[len(prefix) :]
            assert row[side] == render_turns(completion)
            loss_spans = [row[side][start:end] for start, end in row[f"{side}_mask"]]
            assert loss_spans == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
    assert_no_python_udfs(formatted_df)


def test_returns_one_row_per_pair_regardless_of_length_or_turn_numbering(spark):
    prefix = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(5001)]
    yes = ("assistant", "Yes")
    no = ("assistant", "No")
    rows = make_pair_rows(1, [*prefix, yes], [*prefix, no])
    short_pair_rows = make_pair_rows(2, [prefix[0], yes], [prefix[0], no])
    rows += [
        (pair_id, side, 2000 * n, *turn) for pair_id, side, n, *turn in short_pair_rows
    ]
    formatted_df = format_preferences(create_df(spark, rows, TURNS_SCHEMA))
    assert sorted(
        formatted_df.select(
            "pair_id", "prompt", "chosen", "rejected", "status"
        ).collect()
    ) == [
        (1, render_turns(prefix), render_turns([yes]), render_turns([no]), "ok"),
        (2, render_turns(prefix[:1]), render_turns([yes]), render_turns([no]), "ok"),
    ]


def test_assigns_status_to_edge_case_pairs(spark):
    question = ("user", "Ready?")
    yes = ("assistant", "Yes")
    no = ("assistant", "No")
    rows = [
        *make_pair_rows(
            1, [question, yes], [question, ("assistant", "long " * 400_000)]
        ),
        *make_pair_rows(2, [question, yes], [question, yes]),
        *make_pair_rows(3, [question, yes], [question]),
        *make_pair_rows(4, [question, yes], []),
        *make_pair_rows(5, [yes], [no]),
        *make_pair_rows(6, [question, yes], [question, ("assistant", "No</s>")]),
        *make_pair_rows(None, [(None, None), yes], [(None, ""), no]),
        *[
            (7, side, None, "system", "Be kind")
            for side in ("chosen", "rejected", "other", None)
        ],
        *[(7, "chosen", 0, *yes), (7, "chosen", 0, *no), (7, "rejected", 0, *yes)],
    ]
    template = ChatTemplate(
        opening="<s>", after_role=": ", closing="</s>", after_turn=""
    )
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "chosen", "part", "prompt"
    )
    rows_by_id = collect_by_id(format_preferences(turns_df, template), "pair_id")
    expected_statuses = [
        "ok",
        "identical",
        "no_reply",
        "no_reply",
        "no_prompt",
        "forged_marker",
        "ok",
        "ok",
    ]
    assert [
        rows_by_id[pair_id].status for pair_id in [*range(1, 8), None]
    ] == expected_statuses
    assert rows_by_id[1].rejected_mask == [(14, 2_000_018)]
    assert (rows_by_id[None].prompt, rows_by_id[7].prompt) == (
        "<s>unknown: </s>",
        "<s>system: Be kind</s>",
    )
    assert rows_by_id[7].chosen == "<s>assistant: No</s><s>assistant: Yes</s>"
    assert format_preferences(create_df(spark, [], TURNS_SCHEMA)).collect() == []
