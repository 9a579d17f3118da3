"""Packing documents into fixed-length training sequences of balanced cost.

A piece of ``n`` tokens costs ``n + n * n / QUADRATIC`` (linear layers plus
attention within the piece).  Documents longer than a sequence fill whole
sequences; what remains is taken in descending length, each piece going to the
cheapest sequence that still has room for it.  A piece that fits nowhere whole
is cut to fill the roomiest sequence.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Piece length at which attention costs as much as everything linear.
QUADRATIC = 4096
#: Tokens packed together by a task; each such batch leaves at most one
#: sequence unfilled.
BATCH_TOKENS = 4_000_000
#: How byte-level BPE vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE JSON file whose ids are in merge
    order.  Its strings show visible bytes as themselves and the others as
    the characters from 256 on."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    to_byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, t)): k for t, k in saved["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Ids of the whole text as little-endian unsigned 32-bit numbers.  A
    special token's string in a text gets that token's id."""
    return np.array(encoding.encode(text or "", allowed_special="all"), "<u4").tobytes()


def cost(length: int) -> float:
    return length + length * length / QUADRATIC


def pack(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; sequences
    count from 0, and all but one are full."""
    pieces, sequence, rest = [], 0, []
    for document, length in enumerate(lengths):
        whole = length // size
        for k in range(whole):
            pieces.append((document, k * size, size, sequence, 0))
            sequence += 1
        if length % size:
            rest.append((whole * size - length, document, whole * size))
    heapq.heapify(rest)
    left = -sum(r[0] for r in rest)
    room = {sequence + k: size for k in range(-(-left // size))}
    if room:
        room[sequence + len(room) - 1] = left - size * (len(room) - 1)
    full = dict(room)
    cheapest = [(0.0, s) for s in room]  # sequences that may have room for the current piece
    roomiest: list[tuple[int, int, float]] = []  # those too full for it
    while rest:
        minus, document, start = heapq.heappop(rest)
        length = -minus
        while roomiest and -roomiest[0][0] >= length:
            _, s, spent = heapq.heappop(roomiest)
            heapq.heappush(cheapest, (spent, s))
        while cheapest and room[cheapest[0][1]] < length:
            spent, s = heapq.heappop(cheapest)
            if room[s]:
                heapq.heappush(roomiest, (-room[s], s, spent))
        if cheapest:
            spent, s = heapq.heappop(cheapest)
            heapq.heappush(cheapest, (spent + cost(length), s))
        else:
            _, s, spent = heapq.heappop(roomiest)
            heapq.heappush(rest, (room[s] - length, document, start + room[s]))
            length = room[s]
        pieces.append((document, start, length, s, full[s] - room[s]))
        room[s] -= length
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all rows of ``docs``, packed into sequences of ``size`` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset,
    sequence_cost).  A document's tokens are those of its text (null: none)
    plus ``end_id``; ``ids`` holds the piece's as little-endian unsigned
    32-bit numbers.  ``tokenizer`` is the path of a byte-level BPE file that
    every executor can read.

    Every task packs its own rows in bounded batches, so nothing is shuffled
    and memory stays level; a lost task repeats the same pieces.  Rows that
    repeat a doc_id are documents of their own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encoded(encoding: tiktoken.Encoding, text: str | None) -> bytes:
        try:
            return token_ids(encoding, text)
        except ValueError:  # its pattern gives up on about a million blanks in a row
            ids = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, first = byte_level_encoding(tokenizer), TaskContext.get().partitionId() << 36

        def flush(doc_ids: list, tokens: list[bytes]) -> pd.DataFrame:
            nonlocal first
            pieces = pack([len(t) // 4 for t in tokens], size)
            out = pd.DataFrame(pieces, columns=["document", "start", "length", "sequence_id", "offset"])
            out["ids"] = [tokens[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            out["doc_id"] = pd.array([doc_ids[d] for d in out["document"]], dtype="Int64")
            out["doc_tokens"] = [len(tokens[d]) // 4 for d in out["document"]]
            out["sequence_cost"] = out["length"].map(cost).groupby(out["sequence_id"]).transform("sum")
            out["sequence_id"] += first
            first = int(out["sequence_id"].max()) + 1
            return out[["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_cost"]]

        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(doc_id)
                tokens.append(encoded(encoding, text) + end)
                held += len(tokens[-1]) // 4
                if held >= BATCH_TOKENS:
                    yield flush(doc_ids, tokens)
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield flush(doc_ids, tokens)

    columns = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_cost double"
    return docs.select("doc_id", "text").mapInPandas(packed, columns)
