"""How many tokens every prefix of a text has.

A text's tokens are not those of its longer self cut off: ``hel`` may be one
token where ``hello`` is another.  So the count is worked out for each prefix
anew, by dynamic programming: the last token of a prefix is the one that stays
apart from the last token of what precedes it, and the count is one more than
there.  Stored once, the counts tell how long a text may be for a budget, or
what is left of one after a cut, without encoding anything again.
"""

from __future__ import annotations

import operator
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.packing import PATTERN, byte_level_encoding

#: How ``PATTERN`` splits texts that are ASCII throughout.
ASCII_PATTERN = r""" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
#: Counts of words that a task remembers; it starts afresh beyond.
REMEMBERED = 1 << 23
#: Characters whose counts are worked out and handed over together.
CHARACTERS = 2_000_000


def piece_counts(encoding: tiktoken.Encoding) -> Callable[[bytes], list[int]]:
    """A function that counts the tokens of every prefix (in bytes, the empty
    one first) of a piece that merges never cross.  What a piece has in common
    with the one before it is not worked out again."""
    ranks = {t: encoding.encode_single_token(t) for t in encoding.token_byte_values()}
    never = len(ranks) + 1
    #: Tokens that each opening of a token ends in, the longest first, with
    #: their lengths and the tokens known to stay apart from them or not.
    endings: dict[bytes, list[tuple[int, bytes, dict[bytes, bool]]]] = {t[:n]: [] for t in ranks for n in range(1, len(t) + 1)}

    def apart(left: bytes, right: bytes, before: int = never) -> bool:
        """Whether no merge of a rank below ``before`` joins the end of one
        token with the start of the next.  What stands on either side grows
        merge by merge; a merge across must come while both its parts stand,
        and of equal merges the leftmost comes first."""
        for a, a_until in side(left, -1):
            for b, b_until in side(right, 0):
                rank = ranks.get(a + b)
                if rank is not None and rank < before and rank < a_until and rank <= b_until:
                    return False
        return True

    @cache
    def side(token: bytes, end: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is merged (the last part
        for -1, the first for 0), and the rank of the merge that takes it."""
        stood = [(token, never)]
        for k in range(1, len(token)):
            parts, rank = (token[:k], token[k:]), ranks[token]
            if all(ranks.get(p, never) < rank or len(p) == 1 for p in parts) and apart(*parts, before=rank):
                return stood + [(p, min(until, rank)) for p, until in side(parts[end], end)]
        return stood

    known: dict[bytes, dict[bytes, bool]] = {t: {} for t in ranks}
    #: For every prefix of the latest piece its tokens, the last of them, and
    #: where the opening of a token that it ends in starts.
    latest, found, last, starts = b"", [0], [b""], [0]

    def counts(piece: bytes) -> list[int]:
        nonlocal latest
        common = 0
        for a, b in zip(latest, piece):
            if a != b:
                break
            common += 1
        del found[common + 1 :], last[common + 1 :], starts[common + 1 :]
        latest, start = piece, starts[-1]
        for end in range(common + 1, len(piece) + 1):
            while (opening := piece[start:end]) not in endings:
                start += 1
            tokens = endings[opening]
            if not tokens:
                tokens += [(len(t), t, known[t]) for k in range(len(opening)) if (t := opening[k:]) in ranks]
            for length, token, fitting in tokens:
                before = end - length
                if not before:
                    break
                left = last[before]
                fits = fitting.get(left)
                if fits is None:
                    fits = fitting[left] = apart(left, token)
                if fits:
                    break
            found.append(found[before] + 1)
            last.append(token)
            starts.append(start)
        return found[:]

    return counts


class PrefixCounter:
    """Token counts of all prefixes of texts under one tokenizer.  Counts of
    pieces met before are remembered, up to a bound."""

    def __init__(self, tokenizer: str) -> None:
        encoding = byte_level_encoding(tokenizer)
        self.ascii_split = re.compile(ASCII_PATTERN, re.ASCII).findall
        self.fast_split = regex.compile(PATTERN).findall
        self.own_split = Tokenizer.from_file(tokenizer).pre_tokenizer.pre_tokenize_str
        self.blanks = regex.compile(r"\s{2,}").finditer
        self.of_bytes = piece_counts(encoding)
        self.special = regex.compile("|".join(map(regex.escape, sorted(encoding.special_tokens_set, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.steps: dict[str, bytes] = {}
        self.used = 0

    def split(self, text: str) -> list[str]:
        """Pieces of a text.  Which characters are letters differs between
        versions of Unicode, so texts with newer ones are left to the
        tokenizer's own code."""
        if text.isascii():
            return self.ascii_split(text)
        if not any(unicodedata.ucd_3_2_0.category(c) == "Cn" for c in set(text)):
            return self.fast_split(text)
        return [text[a:b] for _, (a, b) in self.own_split(text)]

    def steps_of(self, piece: str) -> bytes:
        """By how much the count changes with each character of a piece, as
        16-bit numbers.  (No step is larger than a token is long.)"""
        steps = self.steps.get(piece)
        if steps is None:
            data = piece.encode("utf-8", "replace")
            found = self.of_bytes(data)
            if piece[0] == "'" and piece[1:].isalpha():
                # Cut off, a contraction is an apostrophe and a word.
                found[1:-1] = [1 + n for n in self.of_bytes(data[1:-1])]
            if len(data) > len(piece):
                found = [0, *(found[k] for k in range(1, len(data)) if data[k] & 0xC0 != 0x80), found[-1]]
            steps = self.steps[piece] = array("h", map(operator.sub, found[1:], found)).tobytes()
            self.used += len(piece)
        return steps

    def learn(self, pieces: Iterable[list[str]]) -> None:
        """Work out the pieces not met before, in order, so that each starts
        like the one before it."""
        if self.used > REMEMBERED:
            self.forget()
        for piece in sorted(set().union(*pieces).difference(self.steps)):
            self.steps_of(piece)

    def of_plain(self, text: str, pieces: list[str]) -> np.ndarray:
        """Counts of all prefixes of a text in which no string is special."""
        steps = b"".join(map(self.steps.__getitem__, pieces))
        found = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(steps, np.int16), dtype=np.int32, out=found[1:])
        for run in self.blanks(text):
            # A cut within or after white space leaves it as one piece.
            within = np.frombuffer(self.steps_of(run.group()), np.int16)
            found[run.start() + 1 : run.end() + 1] = found[run.start()] + np.cumsum(within, dtype=np.int32)
        return found

    def stretches(self, text: str) -> list[tuple[str, int]]:
        """What stands between special tokens, and how long it is.  Each stretch
        goes on into the special token after it, up to its last character."""
        found, done = [], 0
        for special in self.special.finditer(text):
            found.append((text[done : special.end() - 1], special.start() - done))
            done = special.end()
        return [*found, (text[done:], len(text) - done)]

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of ``text[:k]`` for every text and every k from 0 to its
        length.  A special token's string counts as that token once it is
        whole."""
        cut = [[(stretch, length, self.split(stretch)) for stretch, length in self.stretches(text)] for text in texts]
        self.learn(pieces for stretches in cut for _, _, pieces in stretches)
        counts = []
        for stretches in cut:
            parts, before = [], 0
            for stretch, length, pieces in stretches:
                parts.append(self.of_plain(stretch, pieces) + before)
                before = parts[-1][length] + 1
            counts.append(np.concatenate(parts))
        return counts

    def of_text(self, text: str) -> np.ndarray:
        return self.of_texts([text])[0]


def prefix_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, prefix_tokens) of every row: its text's bytes in UTF-8
    and an array of the token counts of its prefixes, by their characters: the
    first is 0, for the empty prefix, and the last is that of the whole text.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  A null text counts as empty, which has no tokens; rows that repeat a
    doc_id (or have none) give a row each; an empty table gives no rows, and
    further columns are not read.  Nothing is shuffled, and a task holds the
    counts of one batch of texts at a time.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(tokenizer)
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(text or "")
                held += len(texts[-1])
                if held >= CHARACTERS:
                    yield table(counter, doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield table(counter, doc_ids, texts)

    def table(counter: PrefixCounter, doc_ids: list, texts: list[str]) -> pd.DataFrame:
        n_bytes = [len(text.encode("utf-8", "replace")) for text in texts]
        return pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "n_bytes": n_bytes, "prefix_tokens": counter.of_texts(texts)})

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_bytes long, prefix_tokens array<int>")


def tokens_of(prefix_tokens: str | Column, characters: int | Column | None = None) -> Column:
    """Tokens of a text cut to so many characters; of the whole text without
    ``characters``, or where it is no longer than that."""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    last = F.size(counts) - 1
    return F.get(counts, last if characters is None else F.least(F.lit(characters), last)).cast("long")


def characters_within(prefix_tokens: str | Column, budget: int | Column) -> Column:
    """The most characters that a text can be cut to with at most ``budget``
    tokens left.  (A longer prefix can have fewer tokens than a shorter one.)"""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return F.array_max(F.transform(counts, lambda n, k: F.when(n <= F.lit(budget), k))).cast("long")
