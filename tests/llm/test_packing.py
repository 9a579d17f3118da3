import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from logloom.llm import packing
from tests.llm.rows import documents, odd_documents


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizers_library():
    draws = random.Random(1)
    texts = ["it's  a\n b", "<|endoftext|> a", "\u3000x \u3000y", "é 漢字 ", *("".join(draws.choices("ab \n\t.'s7é|<>", k=30)) for _ in range(500))]
    encoding, reference = packing.byte_level_encoding(path()), Tokenizer.from_file(path())
    for text in texts:
        ids = np.frombuffer(packing.token_ids(encoding, text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids


def check(lengths, pieces, size):
    documents, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces:
        documents[document].append((start, length))
        sequences[sequence].append((offset, length))
    for parts, want in [(documents[k], n) for k, n in enumerate(lengths)] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == want if want is not None else end <= size
    assert len(sequences) == -(-sum(lengths) // size)


def test_every_token_lies_in_one_piece_and_one_sequence_is_padded():
    draws = random.Random(2)
    for _ in range(200):
        lengths = draws.choices([1, 2, 3, 7, 8, 9, 16, 17, 40], k=draws.randint(0, 30))
        check(lengths, packing.pack(lengths, 8), 8)


def test_costs_are_balanced():
    draws = random.Random(3)
    spent = defaultdict(float)
    for _, _, length, sequence, _ in packing.pack([draws.randint(1, 900) for _ in range(4000)], 1024):
        spent[sequence] += packing.cost(length)
    assert np.std(list(spent.values())) < 0.1 * np.mean(list(spent.values()))


def test_odd_rows(spark):
    rows = packing.pack_documents(odd_documents(spark).coalesce(1), path()).collect()
    texts = [r.text for r in odd_documents(spark).select("text").collect()]
    encoding = packing.byte_level_encoding(path())
    assert sum(r.length for r in rows) == sum(len(packing.token_ids(encoding, t)) // 4 + 1 for t in texts)
    empty = [r for r in rows if r.doc_id in (1, 2)]
    assert [(r.length, r.doc_tokens, bytes(r.ids)) for r in empty] == [(1, 1, bytes(4))] * 2


def test_a_million_blanks(spark):
    text = "a" + " " * 1_000_000 + "b"
    rows = packing.pack_documents(documents(spark, [text]), path()).collect()
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start)), "<u4")
    assert ids.tolist() == Tokenizer.from_file(path()).encode(text, add_special_tokens=False).ids + [0]


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, []), path()).collect() == []
