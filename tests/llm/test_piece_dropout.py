import os
import re
from collections import Counter

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor

from logloom.llm import piece_dropout
from tests.llm.rows import documents, odd_documents


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = ["", "a b", "  two  spaces\n\tand lines ", "▁ stays ▁", "漢字 🙂 é", "international misunderstandings happen", "x" * 3000]


def test_segmentations_vary_and_decode_to_the_text():
    seen = set()
    for seed in range(6):
        encoder = piece_dropout.DropoutEncoder(path(), 0.3, seed)
        for text in TEXTS:
            ids = encoder.encode(text, "1").tolist()
            assert encoder.model.decode(ids) == text
            assert ids == piece_dropout.DropoutEncoder(path(), 0.3, seed).encode(text, "1").tolist()
        seen.add(tuple(encoder.encode(TEXTS[5], "1")))
    assert len(seen) > 3


def test_without_dropout_texts_are_segmented_like_the_library_does():
    encoder, library = piece_dropout.DropoutEncoder(path(), 0, 0), SentencePieceProcessor(model_file=path())
    for word in "the international misunderstandings überraschend español xyzzy don't 2024".split():
        assert encoder.encode(" " + word, "1").tolist() == library.encode(word)


def brute(model, scores, text, doc_key, seed, dropout):
    """Ids of ``text``, word by word, from a list of all pairs at every step."""
    ids, doc_key = [], np.array([xxhash.xxh64_intdigest(doc_key, seed)], np.uint64)
    for word in re.finditer("▁| *[^ ▁]+| +", text):
        key = piece_dropout.word_keys(doc_key, np.array([word.start()]))
        if word[0] == "▁":
            ids += [model.bytes[b] for b in "▁".encode()]
            continue
        parts = list(word[0].replace(" ", "▁"))
        offers, open_pairs = 0, [True] * len(parts)
        while found := [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if open_pairs[k] and a + b in scores]:
            _, k = min(found)
            if piece_dropout.skipped(key, offers, dropout)[0]:
                open_pairs[k] = False
            else:
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
                del open_pairs[k + 1]
                open_pairs[k] = True
                if k:
                    open_pairs[k - 1] = True
            offers += 1
        for part in parts:
            ids += [model.ids[part]] if part in model.ids else [model.bytes[b] for b in part.encode()]
    return ids


def test_skipped_merges_match_brute_force():
    library = SentencePieceProcessor(model_file=path())
    long_word = "Donaudampfschifffahrtsgesellschaftskapitänsmützenabzeichen"
    texts = [*TEXTS[:-1], "a▁▁ b  ▁ ", f"{long_word} and {long_word}s, 漢字漢字 again", " ".join(TEXTS[5:6] * 20), "   " * 30, "\n\n x\ty"]
    for dropout in (0, 0.1, 0.5, 1):
        encoder = piece_dropout.DropoutEncoder(path(), dropout, 7)
        scores = {piece: library.get_score(k) for piece, k in encoder.model.ids.items()}
        ids, sizes = encoder.encode_all(texts, [str(k) for k in range(len(texts))])
        for k, found in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
            assert found.tolist() == brute(encoder.model, scores, texts[k], str(k), 7, dropout)


def test_every_copy_and_every_occurrence_is_varied_anew(spark):
    copies = piece_dropout.encode_documents(documents(spark, ["international misunderstandings happen " * 3] * 200), path())
    assert len({tuple(r.ids) for r in copies.collect()}) > 190
    encoder = piece_dropout.DropoutEncoder(path(), 0.3, 0)
    pieces = " ".join(encoder.model.pieces[k] for k in encoder.encode("misunderstandings " * 300, "1"))
    assert len(set(pieces.split(piece_dropout.SPACE))) > 20


def test_texts_encoded_in_parts_give_the_same_ids(monkeypatch):
    text = "international   misunderstandings happen ▁ " * 30 + "  "
    whole = piece_dropout.DropoutEncoder(path(), 0.2, 1).encode(text, "1").tolist()
    monkeypatch.setattr(piece_dropout, "CHARACTERS", 50)
    assert piece_dropout.DropoutEncoder(path(), 0.2, 1).encode(text, "1").tolist() == whole


def test_merges_are_skipped_as_often_as_asked():
    keys = piece_dropout.word_keys(np.arange(1000, dtype=np.uint64), np.zeros(1000))
    for dropout in (0.1, 0.5):
        share = np.mean([piece_dropout.skipped(keys, offer, dropout).mean() for offer in range(50)])
        assert abs(share - dropout) < 0.01


def test_words_are_merged_alike_side_by_side_and_one_by_one():
    model = piece_dropout.PieceModel(path())
    for word in " misunderstandings|   aaaaaaa|überraschend|漢字é🙂|x| Donaudampfschifffahrt".split("|"):
        symbols = model.of_text(np.array([ord(c) for c in word]))
        for key in np.arange(50, dtype=np.uint64):
            rows, kept = piece_dropout.merge_words(model, symbols[None], np.array([key]), 0.3)
            alone, kept_alone = piece_dropout.merge_long_word(model, symbols, key, 0.3)
            assert rows[0][kept[0]].tolist() == alone[kept_alone].tolist()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    encoded = piece_dropout.encode_documents(docs, path())
    texts = sorted((str(r.doc_id), r.text or "") for r in docs.select("doc_id", "text").collect())
    assert sorted((str(r.doc_id), r.text) for r in piece_dropout.decode_documents(encoded, path()).collect()) == texts
    assert piece_dropout.encode_documents(documents(spark, []), path()).collect() == []
