"""Token counts of prefixes equal what the tokenizer gives for each prefix."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.packing import byte_level_encoding
from logloom.llm.prefix_tokens import PrefixCounter, characters_within, piece_counts, prefix_tokens, tokens_of
from logloom.llm.queries import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, odd_documents

FILE = tokenizer_file("byte_bpe_50k.json")
#: Bits of text whose tokens change as they are cut or joined.
BITS = ["a", "the", "'s", "'ll", "'re", "'", "l", "v", " ", "  ", "\n", "\t", "é", "漢字", "1", "23", "!", "--", "...", "<|endoftext|>", "<|end"]
BITS += [" hello", "ing", "　", " ", "😀", "\x1c", "\x85", "é", "꟒", "₏"]


def in_full(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_counts_as_if_encoded_alone():
    tokenizer, counter, rnd = Tokenizer.from_file(FILE), PrefixCounter(FILE), random.Random(3)
    for _ in range(1500):
        text = "".join(rnd.choice(BITS) for _ in range(rnd.randint(0, 12)))
        assert counter.of_text(text).tolist() == [in_full(tokenizer, text[:k]) for k in range(len(text) + 1)], repr(text)


def test_very_long_pieces():
    tokenizer, counter = Tokenizer.from_file(FILE), PrefixCounter(FILE)
    for text in (" " * 1_000_000, "\n " * 50_000 + "x", "ab" * 50_000, "é" * 50_000):
        assert counter.of_text(text)[-1] == in_full(tokenizer, text)


def test_a_common_opening_is_worked_out_once():
    class Watched(bytes):
        read = 0

        def __getitem__(self, part):
            Watched.read += 1
            return super().__getitem__(part)

    tokenizer, counts = Tokenizer.from_file(FILE), piece_counts(byte_level_encoding(FILE))
    opening = "unbelievable" * 50
    for ending, most in (("s", 10_000), ("ness", 20), ("", 20), ("ly", 20)):
        Watched.read = 0
        found = counts(Watched((opening + ending).encode()))
        assert Watched.read <= most
        assert found == [in_full(tokenizer, (opening + ending)[:k]) for k in range(len(opening + ending) + 1)]


def test_texts_counted_together_count_as_alone():
    tokenizer, rnd = Tokenizer.from_file(FILE), random.Random(4)
    texts = ["".join(rnd.choice(BITS) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    found = PrefixCounter(FILE).of_texts(texts)
    assert [f.tolist() for f in found] == [[in_full(tokenizer, t[:k]) for k in range(len(t) + 1)] for t in texts]


def test_a_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr("logloom.llm.prefix_tokens.REMEMBERED", 3)
    counter = PrefixCounter(FILE)
    assert [counter.of_text("some words, more words")[-1] for _ in range(3)] == [5, 5, 5]


def test_odd_rows(spark):
    tokenizer = Tokenizer.from_file(FILE)
    found = prefix_tokens(odd_documents(spark), FILE).select("doc_id", "n_bytes", tokens_of("prefix_tokens")).collect()
    texts = [(k + 1, t or "") for k, t in enumerate(ODD_TEXTS)] + [(5, "Word"), (None, "no id")]
    want = [(k, len(t.encode()), in_full(tokenizer, t)) for k, t in texts]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert prefix_tokens(documents(spark, []), FILE).count() == 0


def test_cuts_and_budgets_need_no_encoding(spark):
    tokenizer, text = Tokenizer.from_file(FILE), "Those who'll re-read the unbelievable  story, may."
    row = prefix_tokens(documents(spark, [text]), FILE)
    cuts = row.select(*[tokens_of("prefix_tokens", k).alias(str(k)) for k in (0, 7, 20, 999)]).first()
    assert list(cuts) == [in_full(tokenizer, text[:k]) for k in (0, 7, 20, 999)]
    for budget in range(6):
        most = row.select(characters_within("prefix_tokens", budget)).first()[0]
        assert most == max(k for k in range(len(text) + 1) if in_full(tokenizer, text[:k]) <= budget)
    assert row.select(characters_within("prefix_tokens", F.lit(999))).first()[0] == len(text)
