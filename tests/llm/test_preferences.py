"""Test preference pair formatting. All chat turns are synthetic."""

import random

import pytest

from ratewright.llm.preferences import SIDES, ChatTemplate, format_preferences
from ratewright.operators import ranking
from tests.llm.corpus import has_python_operator

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(opening="[", closing="]")


def collect_formatted_pairs(spark, chosen, rejected, **options):
    input_dfs = (
        spark.createDataFrame(rows, SCHEMA).selectExpr(
            "*", "1 AS side", "2 AS part", "3 AS chosen"
        )
        for rows in (chosen, rejected)
    )
    pairs_df = format_preferences(*input_dfs, SHORT_TEMPLATE, **options)
    assert not has_python_operator(pairs_df)
    return sorted(pairs_df.collect(), key=lambda row: (row.conv_id, row.part))


def extract_masked_segments(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def render_turns(turns):
    return "".join(f"[{role}\n{text}]\n" for role, text in turns)


def test_single_pair_matches_hand_computed_output(spark):
    chosen = [(1, 0, "user", "Hi 😀"), (1, 1, "assistant", "Hé"), (1, 2, "user", "Bye")]
    rejected = [
        (1, 10, "user", "Hi 😀"),
        (1, 20, "assistant", "No"),
        (1, 30, "user", "Bye"),
    ]
    [row] = collect_formatted_pairs(spark, chosen, rejected)
    assert (row.n_prompt_turns, row.prompt, row.usable) == (1, "[user\nHi 😀]\n", True)
    assert (row.chosen, row.chosen_mask) == (
        "[assistant\nHé]\n[user\nBye]\n",
        [(11, 14)],
    )
    assert extract_masked_segments(row, "rejected") == ["No]"]


@pytest.mark.parametrize("turns_per_row", [1000, 4])
def test_prompt_and_completion_reconstruct_each_conversation(spark, turns_per_row):
    rng = random.Random(9)

    def generate_turns(count):
        roles = ["user", "assistant"]
        texts = ["", "yes", "né 😀", "a\nb"]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(count)]

    prompts = [generate_turns(rng.randrange(1, 12)) for _ in range(80)]
    pairs = [
        [prompt + generate_turns(rng.randrange(9)) for _ in SIDES] for prompt in prompts
    ]
    tables = [
        [
            (i, n, *turn)
            for i, turns in enumerate(side)
            for n, turn in enumerate(turns, start_turn)
        ]
        for side, start_turn in zip(zip(*pairs), (0, 7))
    ]
    rows = collect_formatted_pairs(spark, *tables, turns_per_row=turns_per_row)
    assert (len(rows) > len(pairs)) == (turns_per_row == 4)
    for i, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == i]
        prefix_len = max(
            n for n in range(min(map(len, pair)) + 1) if pair[0][:n] == pair[1][:n]
        )
        assert "".join(row.prompt for row in parts) == render_turns(
            pair[0][:prefix_len]
        )
        for side, turns in zip(SIDES, pair, strict=True):
            assert "".join(row[side] for row in parts) == render_turns(
                turns[prefix_len:]
            )
            answers = [
                f"{text}]" for role, text in turns[prefix_len:] if role == "assistant"
            ]
            assert [
                text for row in parts for text in extract_masked_segments(row, side)
            ] == answers


@pytest.mark.parametrize("rows_per_task", [ranking.ROWS_PER_TASK, 5])
def test_long_pairs_split_by_position_and_keep_pair_level_flags(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", rows_per_task)
    prompt = [("user", f"question {n}") for n in range(9)]

    def make_turn_rows(step, answer):
        turns = [*prompt, ("assistant", answer)]
        numbered = [(1, step * n, *turn) for n, turn in enumerate(turns)]
        unnumbered = [(2, None, *turn) for turn in [*turns, ("user", "sly ]")]]
        return [*numbered, *numbered[:3], *unnumbered]

    tables = make_turn_rows(1, "good"), make_turn_rows(10, "bad")
    split_rows = collect_formatted_pairs(spark, *tables, turns_per_row=4)
    pairs = collect_formatted_pairs(spark, *tables)
    assert [(pair.n_prompt_turns, pair.usable) for pair in pairs] == [
        (9, True),
        (0, False),
    ]
    for pair in pairs:
        parts = [row for row in split_rows if row.conv_id == pair.conv_id]
        assert [row.part for row in parts] == [0, 1, 2]
        assert {(row.has_markers, row.usable) for row in parts} == {
            (pair.has_markers, pair.usable)
        }
        for column in ("prompt", *SIDES):
            assert "".join(row[column] for row in parts) == pair[column]


def test_handles_malformed_turns_and_flags_unusable_pairs(spark):
    long_text = "x" * 10**6
    malformed = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    chosen = [
        *malformed,
        *malformed,
        (None, 0, "user", "lost"),
        (2, 0, "assistant", long_text),
    ]
    chosen += [(3, 0, "assistant", "sly ] [system")]
    identical, unmatched, with_markers = collect_formatted_pairs(
        spark, chosen, [*malformed, (3, 0, "assistant", "plain")]
    )
    assert identical.prompt == render_turns(
        [("unknown", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    )
    assert (identical.chosen, identical.rejected, identical.usable) == ("", "", False)
    assert (
        extract_masked_segments(unmatched, "chosen"),
        unmatched.rejected,
        unmatched.usable,
    ) == ([f"{long_text}]"], "", False)
    assert (with_markers.has_markers, with_markers.usable) == (True, False)


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_pairs(spark, [], []) == []
