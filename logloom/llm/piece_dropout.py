"""SentencePiece encoding with seeded merge-dropout, and its decoding.

Words are merged bottom-up like a merge-type (BPE) model does: the best-scored
pair of neighbours first.  Whenever a word's agenda offers a merge, a keyed hash
of the document, the word's place and the offer's number decides whether it is
skipped, so the same text gets varied segmentations that all decode to it.
Words of similar length are merged side by side, an offer each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: How SentencePiece writes a space.
SPACE = "▁"
#: Words up to these lengths are merged side by side; longer ones one by one.
WIDTHS = (4, 6, 8, 12, 16, 24, 40)
#: Rank of a merge that no piece allows, and the symbol beside a word's ends.
NEVER = NOTHING = 2**31 - 1
#: Characters encoded together, and texts handed over together.
CHARACTERS, ROWS = 300_000, 500


def skipped(keys: np.ndarray, offer: int | np.ndarray, dropout: float) -> np.ndarray:
    """Whether words with these keys skip the merge that is offered to them
    after ``offer`` others."""
    x = keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(offer + 1, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(11) < np.uint64(dropout * 2**53)


def word_keys(doc_keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys of the words at these places (in characters) of their documents."""
    x = (doc_keys ^ places.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class PieceModel:
    """Pieces and merges of a SentencePiece BPE model with byte fallback.

    Texts are handled as symbols: a piece's symbol is its id, and characters
    that are no piece get further ones, spelled as the ids of their bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        plain = [k for k in range(len(self.pieces)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
        self.ids = {self.pieces[k]: k for k in plain}
        self.bytes = {int(self.pieces[k][3:5], 16): k for k in range(len(self.pieces)) if model.is_byte(k)}
        self.values = {k: bytes([b]) for b, k in self.bytes.items()} | {
            k: self.pieces[k].replace(SPACE, " ").encode() for k in plain
        }
        self.spelled = [[k] for k in range(len(self.pieces))]
        self.symbols = np.full(0x110000, -1, np.int32)
        # A text's own U+2581 must not come back as a space: it goes as bytes.
        self.symbols[ord(SPACE)] = self.further(SPACE)
        self.symbols[ord(" ")] = self.ids[SPACE] if SPACE in self.ids else self.further(" ")

        _, ranks = np.unique([-model.get_score(k) for k in plain], return_inverse=True)
        #: Rank and result of every merge, by its two symbols in one number.
        self.merges = {}
        for piece, rank in zip(plain, ranks.tolist()):
            text = self.pieces[piece]
            for cut in range(1, len(text)):
                left, right = self.part(text[:cut]), self.part(text[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = rank, piece
        self.lay_out()

    def lay_out(self) -> None:
        """Puts the merges into a table, where the left symbol's shift plus the
        right symbol give the place: no two merges share one."""
        self.known = len(self.spelled)
        size = 1 << (max(16 * len(self.merges), self.known)).bit_length()
        self.mask, self.shifts = size - 1, np.zeros(self.known + 1, np.int32)
        self.lefts, self.ranks, self.results = np.full(size, -1, np.int32), np.full(size, NEVER, np.int32), np.zeros(size, np.int32)
        pairs = np.array(sorted(self.merges), np.int64)
        ranks, results = np.array([self.merges[p] for p in pairs.tolist()], np.int32).reshape(-1, 2).T
        lefts, starts, counts = np.unique(pairs >> 32, return_index=True, return_counts=True)
        draws = np.random.default_rng(0)
        for k in np.argsort(-counts, kind="stable"):
            group = slice(starts[k], starts[k] + counts[k])
            rights, shift = pairs[group] & 0xFFFFFFFF, 0
            while (self.lefts[at := (rights + shift) & self.mask] >= 0).any():
                shift = int(draws.integers(size))
            self.shifts[lefts[k]] = shift
            self.lefts[at], self.ranks[at], self.results[at] = lefts[k], ranks[group], results[group]

    def further(self, character: str) -> int:
        self.spelled.append([self.bytes[b] for b in character.encode()])
        return len(self.spelled) - 1

    def part(self, text: str) -> int | None:
        """Symbol of a part of a piece, if merging can lead to it."""
        if len(text) > 1 or text in self.ids:
            return self.ids.get(text)
        return int(self.of_text(np.array([ord(" " if text == SPACE else text)]))[0])

    def of_text(self, characters: np.ndarray) -> np.ndarray:
        """Symbols of characters, given by their numbers."""
        found = self.symbols[characters]
        if (found < 0).any():
            for c in np.unique(characters[found < 0]).tolist():
                self.symbols[c] = self.ids[chr(c)] if chr(c) in self.ids else self.further(chr(c))
            found = self.symbols[characters]
        return found

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each two symbols, and its place in ``results``."""
        left = np.minimum(left, self.known)
        at = (self.shifts[left] + np.minimum(right, self.known)) & self.mask
        return np.where(self.lefts[at] == left, self.ranks[at], NEVER), at

    def spell(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols in a row, and how many each has."""
        if not (symbols >= len(self.pieces)).any():
            return symbols, np.ones(len(symbols), np.int64)
        different, which = np.unique(symbols, return_inverse=True)
        spelled = [self.spelled[s] for s in different.tolist()]
        sizes = np.array([len(s) for s in spelled])
        starts, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.concatenate(spelled).astype(np.int32)[np.repeat(starts, sizes) + within], sizes

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(self.values[k] for k in ids).decode("utf-8", "replace")


def merge_words(model: PieceModel, words: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Merges words of symbols, one a row, filled up with ``NOTHING``.  Returns
    the symbols, each where its first character was, and where they are."""
    n, width = words.shape[0], words.shape[1] + 2
    symbols = np.pad(words, ((0, 0), (1, 1)), constant_values=NOTHING).ravel()
    after, before = np.arange(1, n * width + 1), np.arange(-1, n * width - 1)
    ranks, places = np.full(n * width, NEVER, np.int32), np.zeros(n * width, np.int32)
    ranks[:-1], places[:-1] = model.merge(symbols[:-1], symbols[1:])
    left_over, rows, offer = symbols != NOTHING, np.arange(n), 0
    by_word = ranks.reshape(n, width)
    while len(rows):
        at = rows * width + (by_word if len(rows) == n else by_word[rows]).argmin(axis=1)
        offered = ranks[at] != NEVER
        rows, at = rows[offered], at[offered]
        skip = skipped(keys[rows], offer, dropout)
        ranks[at[skip]] = NEVER
        left = at[~skip]
        right, merged = after[left], model.results[places[left]]
        first, last = before[left], after[right]
        symbols[left], left_over[right], ranks[right] = merged, False, NEVER
        after[left], before[last] = last, left
        ranks[left], places[left] = model.merge(merged, symbols[last])
        ranks[first], places[first] = model.merge(symbols[first], merged)
        offer += 1
    return symbols.reshape(n, width)[:, 1:-1], left_over.reshape(n, width)[:, 1:-1]


def merge_long_word(model: PieceModel, word: np.ndarray, key: np.uint64, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """The same for one word, by a heap of candidate merges, whose work hardly
    grows faster than the word."""
    symbols, known = word.tolist(), model.merges.get
    before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
    # Every merge brings at most two new candidates.
    skip = skipped(np.array([key]), np.arange(3 * len(symbols)), dropout).tolist()
    left_over, offer = np.ones(len(symbols), bool), 0

    def candidate(left: int, right: int) -> tuple[int, int, int, int, int, int] | None:
        found = known(symbols[left] << 32 | symbols[right]) if left >= 0 <= right else None
        return found and (found[0], left, right, found[1], symbols[left], symbols[right])

    agenda = [c for k in range(len(symbols) - 1) if (c := candidate(k, k + 1))]
    heapify(agenda)
    while agenda:
        _, left, right, merged, *parts = heappop(agenda)
        if after[left] != right or [symbols[left], symbols[right]] != parts:
            continue
        offer += 1
        if skip[offer - 1]:
            continue
        last = after[right]
        symbols[left], symbols[right], left_over[right], after[left] = merged, -1, False, last
        if last >= 0:
            before[last] = left
        for c in (candidate(left, last), candidate(before[left], left)):
            if c:
                heappush(agenda, c)
    return np.array(symbols, np.int32), left_over


def in_parts(text: str) -> Iterator[tuple[int, str]]:
    """A text in parts of about ``CHARACTERS``, cut where words begin."""
    start = 0
    while len(text) - start > CHARACTERS:
        space = text.find(" ", start + CHARACTERS)
        cut = start + len(text[start:space].rstrip(" ")) if space >= 0 else start
        if cut == start:
            break
        yield start, text[start:cut]
        start = cut
    yield start, text[start:]


class DropoutEncoder:
    """Encodes texts.  The seed and a document's key determine its skips."""

    def __init__(self, path: str, dropout: float, seed: int):
        self.model, self.dropout, self.seed = PieceModel(path), dropout, seed

    def encode_parts(self, parts: list[tuple[int, int, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts of texts (hash of the document's key, place in the
        text, characters) in a row, and how many each part has."""
        characters = np.frombuffer("".join([p for _, _, p in parts]).encode("utf-32-le", "replace"), np.uint32)
        sizes = np.array([len(p) for _, _, p in parts])
        ends = np.cumsum(sizes)
        begins = np.zeros(len(characters) + 1, bool)
        begins[ends - sizes] = begins[-1] = True
        space, mark = characters == ord(" "), characters == ord(SPACE)
        begins[:-1] |= mark
        begins[1:] |= mark
        begins[1:-1] |= space[1:] & ~space[:-1]
        starts = np.flatnonzero(begins)
        starts, lengths = starts[:-1], np.diff(starts)

        part = np.searchsorted(ends, starts, "right")
        doc_keys, places = (np.array(x, np.uint64) for x in list(zip(*parts))[:2])
        keys = word_keys(doc_keys[part], places[part] + (starts - (ends - sizes)[part]).astype(np.uint64))
        symbols, left_over = self.model.of_text(characters), np.ones(len(characters), bool)
        shortest = 2
        for width in WIDTHS:
            some = np.flatnonzero((lengths >= shortest) & (lengths <= width))
            shortest = width + 1
            if len(some):
                at = starts[some, None] + np.arange(width)
                inside = np.arange(width) < lengths[some, None]
                words = np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], NOTHING).astype(np.int32)
                merged, kept = merge_words(self.model, words, keys[some], self.dropout)
                symbols[at[inside]], left_over[at[inside]] = merged[inside], kept[inside]
        for k in np.flatnonzero(lengths >= shortest):
            word = slice(starts[k], starts[k] + lengths[k])
            symbols[word], left_over[word] = merge_long_word(self.model, symbols[word], keys[k], self.dropout)

        ids, spelled = self.model.spell(symbols[left_over])
        per_place = np.zeros(len(characters) + 1, np.int64)
        per_place[1:][left_over] = spelled
        until = np.cumsum(per_place)
        return ids, until[ends] - until[ends - sizes]

    def encode_all(self, texts: list[str | None], doc_keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts in a row, and how many each text has."""
        ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        parts, rows, held = [], [], 0

        def encode_held() -> None:
            found, counts = self.encode_parts(parts)
            ids.append(found)
            np.add.at(sizes, rows, counts)

        for row, (text, doc_key) in enumerate(zip(texts, doc_keys)):
            hashed = xxhash.xxh64_intdigest(doc_key, self.seed)
            for place, part in in_parts(text) if text else ():
                parts.append((hashed, place, part))
                rows.append(row)
                held += len(part)
                if held >= CHARACTERS:
                    encode_held()
                    parts, rows, held = [], [], 0
        if parts:
            encode_held()
        return np.concatenate(ids), sizes

    def encode(self, text: str | None, doc_key: str) -> np.ndarray:
        return self.encode_all([text], [doc_key])[0]


def encode_documents(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, ids, n_pieces) for every row of ``docs``: the whole text's ids
    under the SentencePiece model file ``model``, which every executor must be
    able to read.

    Each candidate merge is skipped with probability ``dropout``, at every
    occurrence of a word anew, so copies of a text under other ids are encoded
    otherwise.  Another ``seed`` (say, per epoch) gives other segmentations,
    the same seed the same ones on any partitioning.  Null and empty texts
    have no ids, rows that repeat are encoded alike, an empty table gives no
    rows, and other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DropoutEncoder(model, dropout, seed)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                doc_ids = rows.column("doc_id")
                ids, sizes = encoder.encode_all(rows.column("text").to_pylist(), [str(d) for d in doc_ids.to_pylist()])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                yield pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(sizes)], ["doc_id", "ids", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>, n_pieces long")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) for every row of ``encoded`` (doc_id, ids)."""

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = PieceModel(model)
        for batch in batches:
            texts = [pieces.decode(ids) if ids is not None else "" for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": texts})

    return encoded.select("doc_id", "ids").mapInPandas(decoded, "doc_id long, text string")
