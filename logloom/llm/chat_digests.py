"""Digests of formatted conversations, to compare corpora turn by turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from logloom.llm.chat_formatting import parse, unescape


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted pieces: number of
    turns, digest of all (role, newline, text, newline), length and digest of
    the text under the loss mask, and length of the formatted text.

    A digest follows the order of the turns, so a conversation's pieces are
    sorted and pass through one task; they are read as a stream and only the
    running digests are held.  Turns that repeat a position are ordered by
    their formatted text.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def closed() -> tuple:
            n_turns, turns, loss_chars, loss, chars = state
            return (current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

        for batch in batches:
            rows = []
            for conv_id, piece, start, length in zip(batch["conv_id"].astype("Int64"), batch["formatted"], batch["loss_start"], batch["loss_length"]):
                conv_id = None if conv_id is pd.NA else conv_id
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append(closed())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(piece)
                learned = unescape(piece[start : start + length])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "replace"))
                state[4] += len(piece)
            yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
        if state is not None:
            yield pd.DataFrame([closed()], columns=columns).astype({"conv_id": "Int64"})

    ordered = (
        formatted.where("formatted IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "item", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_length")
    )
    return ordered.mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
