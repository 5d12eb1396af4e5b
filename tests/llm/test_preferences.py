"""All chat turns in this file are synthetic test data."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from starloom.llm.preferences import SIDES, format_preferences, with_token_masks
from tests.llm.texts import generate_text, with_conflicting_columns

COLUMNS = "pair_id int, side string, turn int, role string, text string"


def make_turns_df(spark, pairs):
    rows = [
        (pair_id, side, turn, *message)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in zip(SIDES, pair, strict=True)
        for turn, message in enumerate(conversation)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force(chosen, rejected):
    prefix_len = len(os.path.commonprefix([chosen, rejected]))
    has_responses = all(
        any(role == "assistant" for role, _ in side[prefix_len:])
        for side in (chosen, rejected)
    )
    status = (
        "identical"
        if chosen == rejected
        else "no_prompt" if not prefix_len else "ok" if has_responses else "no_answer"
    )
    return (
        {status},
        prefix_len,
        render(chosen[:prefix_len]),
        render(chosen[prefix_len:]),
        render(rejected[prefix_len:]),
    )


@pytest.mark.parametrize("page_turns", [1024, 2])
def test_prompts_and_completions_match_brute_force(spark, page_turns):
    rng = random.Random(0)

    def generate_turns(min_turns):
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "no"]))
            for _ in range(rng.randint(min_turns, 4))
        ]

    pairs = [
        (prefix + generate_turns(not prefix), prefix + generate_turns(0))
        for prefix in (generate_turns(0) for _ in range(300))
    ]
    rows = (
        format_preferences(make_turns_df(spark, pairs), page_turns=page_turns)
        .orderBy("page")
        .collect()
    )
    for pair_id, pair in enumerate(pairs):
        pages = [row for row in rows if row.pair_id == pair_id]
        texts = ["".join(row[name] for row in pages) for name in ("prompt", *SIDES)]
        assert (
            {row.status for row in pages},
            sum(row.prompt_turns for row in pages),
            *texts,
        ) == brute_force(*pair)


def test_loss_masks_cover_only_assistant_responses_after_prompt(spark):
    prompt = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2 + 2?"),
    ]
    long_text = generate_text(50_000, 1)
    pair = prompt + [
        ("assistant", "Four 😀"),
        ("user", "Sure?"),
        ("assistant", "Yes."),
    ], prompt + [("assistant", long_text)]
    [row] = with_token_masks(
        format_preferences(make_turns_df(spark, [pair])), PieceTokenizer()
    ).collect()
    decode = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    ).decode
    responses = "Four 😀<|im_end|>Yes.<|im_end|>", f"{long_text}<|im_end|>"
    for side, conversation, response in zip(SIDES, pair, responses, strict=True):
        ids, mask = row[f"{side}_ids"], row[f"{side}_mask"]
        assert decode(row.prompt_ids + ids) == render(conversation)
        assert (
            decode(
                [
                    token_id
                    for token_id, is_target in zip(ids, mask, strict=True)
                    if is_target
                ]
            )
            == response
        )


def test_handles_edge_case_rows(spark):
    shared_turns = [
        (None, None, None),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows = [(1, side, *turn) for side in SIDES for turn in shared_turns]
    rows += [
        (1, "chosen", 1, "assistant", "<|im_end|>"),
        (1, None, 1, "user", "x"),
        (None, "chosen", 0, "user", "x"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, COLUMNS), "chosen", "prompt"
    )
    [row] = with_token_masks(format_preferences(turns_df), PieceTokenizer()).collect()
    assert row.prompt == render([("unknown", ""), ("user", "a"), ("user", "b")])
    assert (row.status, row.chosen) == (
        "no_answer",
        render([("assistant", "< |im_end|>")]),
    )
    assert (row.rejected, row.rejected_ids, row.rejected_mask) == ("", [], [])
    assert (
        with_token_masks(
            format_preferences(turns_df.limit(0)), PieceTokenizer()
        ).collect()
        == []
    )
