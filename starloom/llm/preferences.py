"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of each form its
completion, with a loss mask that covers only the assistant's text and its end-of-turn markers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import text_as_utf8, with_struct_fields
from starloom.llm.pieces import PieceCodec, PieceTokenizer
from starloom.operators.joins import skew_join

SIDES = ("chosen", "rejected")
_TOKEN_COLUMN_TYPES = {
    "prompt_ids": pa.int32(),
    "chosen_ids": pa.int32(),
    "chosen_mask": pa.bool_(),
    "rejected_ids": pa.int32(),
    "rejected_mask": pa.bool_(),
}
_PAIR_BATCH_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, line feed, text, ``closing``, line feed. Defaults to ChatML.

    Markers inside a role or text are escaped with a space after their first character, to prevent turn injection.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned_role: str = "assistant"

    def _harmless(self, text: Column) -> Column:
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def segments(self, turns: Column) -> Column:
        """Render the turns as an array of structs with ``text`` and the loss mask flag ``learned``."""

        def make_segment(text: Column, in_loss: Column) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("learned"))

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.opening), self._harmless(turn["role"]), F.lit("\n")
            )
            body = F.concat(self._harmless(turn["text"]), F.lit(self.closing))
            in_loss = turn["role"] == self.learned_role
            no_loss = F.lit(False)
            return F.array(
                make_segment(header, no_loss),
                make_segment(body, in_loss),
                make_segment(F.lit("\n"), no_loss),
            )

        return F.flatten(F.transform(turns, render_turn))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1024
) -> DataFrame:
    """Build prompts and paired completions from ``pair_id, side, turn, role, text``; ``side`` is chosen or rejected.

    The result has ``pair_id, page, status, prompt_turns, prompt`` and, for each side, the completion (``chosen``), its
    turn count (``chosen_turns``) and its loss mask, as segments of ``text`` and ``learned`` (``chosen_segments``).
    ``status`` is the first that applies: ``identical`` if the sides are equal, ``no_prompt`` if their first turns
    differ, ``no_answer`` if a completion has no assistant turn, otherwise ``ok``.

    Each pair produces one row, with page 0, unless its turn numbers reach ``page_turns``. It is then paginated across
    rows, so no task collects an unbounded conversation; concatenate the texts in page order to reassemble it. Both
    sides of a paginated pair must use the same turn numbers for their shared turns.

    Turns are compared by role and text. A null text is treated as empty, a null role as ``unknown``, and a null turn
    number sorts first. Ties on turn number are broken by role and text, and duplicate rows count once. Rows with a null
    ``pair_id`` or an invalid side are dropped, and other columns are ignored.
    """
    role = F.make_valid_utf8(F.coalesce("role", F.lit("unknown")))
    turn = F.struct(F.col("turn"), role.alias("role"), text_as_utf8().alias("text"))
    page = F.expr(f"greatest(BIGINT(turn), 0) DIV {page_turns} AS page")
    aggs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in SIDES
    ]
    pages = (
        turns.filter(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES))
        .groupBy("pair_id", page)
        .agg(*aggs)
    )

    matches = F.zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    prefix_df = pages.withColumn(
        "common",
        (F.array_position(F.array_append(matches, False), False) - 1).cast("int"),
    )
    split_df = skew_join(
        prefix_df, _find_divergence_points(prefix_df, template), "pair_id"
    ).withColumn("prompt_turns", F.expr("IF(page > fork.page, 0, common)"))
    prompt = template.segments(F.slice("chosen", 1, F.col("prompt_turns")))
    columns = [
        "pair_id",
        "page",
        "status",
        "prompt_turns",
        F.array_join(prompt["text"], "").alias("prompt"),
    ]
    for side in SIDES:
        n_turns = F.size(side) - F.col("prompt_turns")
        segments = template.segments(F.slice(side, F.col("prompt_turns") + 1, n_turns))
        text = F.array_join(segments["text"], "")
        columns += [
            text.alias(side),
            n_turns.alias(f"{side}_turns"),
            segments.alias(f"{side}_segments"),
        ]
    return split_df.select(*columns)


def _find_divergence_points(pages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each ``pair_id`` with its ``status`` and ``fork``: the page and in-page index of the first differing turn."""

    def position_if(condition: Column, index: Column) -> Column:
        return F.when(condition, F.struct("page", index.cast("int").alias("index")))

    def find_last_response(side: str) -> Column:
        reverse_position = F.array_position(
            F.reverse(F.col(side)["role"]), template.learned_role
        )
        return F.max(position_if(reverse_position > 0, F.size(side) - reverse_position))

    prefix_length = F.col("common")
    divergence = F.min(
        position_if(prefix_length < F.greatest(*map(F.size, SIDES)), prefix_length)
    )
    status = (
        F.when(divergence.isNull(), "identical")
        .when(
            (divergence["page"] == F.min("page")) & (divergence["index"] == 0),
            "no_prompt",
        )
        .when(
            (find_last_response("chosen") >= divergence)
            & (find_last_response("rejected") >= divergence),
            "ok",
        )
        .otherwise("no_answer")
    )
    return pages.groupBy("pair_id").agg(
        divergence.alias("fork"), status.alias("status")
    )


def with_token_masks(pairs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Add ``prompt_ids`` and, for each side, its token ids (``chosen_ids``) and loss mask (``chosen_mask``).

    The prompt is encoded separately, so both completions follow exactly the same tokens. A token contributes to the
    loss if it starts in a ``learned`` segment.
    """
    codec = tokenizer.codec
    schema = ", ".join(
        f"{name} array<{'int' if dtype == pa.int32() else 'boolean'}>"
        for name, dtype in _TOKEN_COLUMN_TYPES.items()
    )
    arrow_type = pa.struct(
        [(name, pa.list_(dtype)) for name, dtype in _TOKEN_COLUMN_TYPES.items()]
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                rows = batch[start : start + _PAIR_BATCH_SIZE].to_pylist()
                yield pa.array([_encode_pair(codec, row) for row in rows], arrow_type)

    input_struct = F.struct("page", "prompt", "chosen_segments", "rejected_segments")
    return with_struct_fields(pairs, F.arrow_udf(encode_batches, schema)(input_struct))


def _encode_pair(codec: PieceCodec, pair: dict) -> dict[str, np.ndarray]:
    encoded = {
        "prompt_ids": codec.encode(pair["prompt"].encode(), continued=pair["page"] > 0)[
            0
        ]
    }
    for side in SIDES:
        segments = pair[f"{side}_segments"]
        segment_bytes = [segment["text"].encode() for segment in segments]
        ids, offsets = codec.encode(
            b"".join(segment_bytes), continued=pair["page"] > 0 or pair["prompt"] != ""
        )
        segment_mask = np.array([*(segment["learned"] for segment in segments), False])
        segment_indices = np.searchsorted(
            np.cumsum([len(part) for part in segment_bytes]), offsets[:-1], "right"
        )
        encoded |= {f"{side}_ids": ids, f"{side}_mask": segment_mask[segment_indices]}
    return encoded
