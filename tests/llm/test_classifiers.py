"""Quality, toxicity and language models on made-up texts."""

import random

import numpy as np
import pytest

from logloom.llm import language_id, quality, toxicity
from logloom.llm.sampling import labelled_sample
from tests.llm.rows import documents, odd_documents

SYLLABLES = {"aa": "ka to ri mu se no ha", "bb": "sch ung ein ver lich keit ber", "cc": "eau oux ille ment que ais"}


def text(draws, lang="aa", words=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draws.choices(parts, k=draws.randint(1, 3))) for _ in range(words))


def labelled(spark, make, n=240):
    """Texts by label and who has which label; a fourth is kept for testing."""
    draws = random.Random(4)
    labels = [k % 2 for k in range(n)]
    texts = [make(draws, label) for label in labels]
    rows = spark.createDataFrame([(k + 1, v) for k, v in enumerate(labels)][: n * 3 // 4], "doc_id long, label int")
    return documents(spark, texts), rows, np.array(labels[n * 3 // 4 :]), texts[n * 3 // 4 :]


def noisy(draws, label):
    return text(draws) if label else " ".join(w.upper() + "!!" for w in text(draws).split())


def insulting(draws, label):
    words = text(draws).split()
    return " ".join(words[:20] + ["blockhead", "nitwit", "blockheads"] * label + words[20:])


def namesake(draws, label):
    """The harmless word begins like the insult."""
    words = text(draws).split()
    return " ".join(words[:20] + ["blockhead" if label else "blockade"] * 3 + words[20:])


def clauses(draws, extra):
    """Made-up clauses without spaces, each with ``extra`` near its end."""
    return "。".join("".join(draws.choices("天地人山水火木金土日月星", k=12)) + extra + "也" for _ in range(8))


def insulting_clauses(draws, label):
    return clauses(draws, "笨蛋" if label else "好友")


@pytest.mark.parametrize(
    "module, make",
    [(quality, noisy), (quality, insulting_clauses), (toxicity, insulting), (toxicity, namesake), (toxicity, insulting_clauses)],
)
def test_held_out_texts_are_told_apart(spark, module, make):
    docs, labels, want, texts = labelled(spark, make)
    model = module.train(docs, labels)
    assert ((model.probabilities(texts) >= 0.5) == want).mean() > 0.95
    scored = module.score(odd_documents(spark), model, into="score").select("score").collect()
    assert len(scored) == 13 and all(0 <= r.score <= 1 for r in scored)


@pytest.mark.parametrize("module", [quality, toxicity])
def test_without_both_labels_scores_are_undecided(spark, module):
    labels = spark.createDataFrame([(5, 1), (6, None)], "doc_id long, label int")
    for docs in (odd_documents(spark), documents(spark, [])):
        model = module.train(docs, labels)
        assert model.probabilities(["Word", None]).tolist() == [0.5, 0.5]


def test_languages(spark):
    draws = random.Random(5)
    langs = [draws.choice("aa bb cc".split()) for _ in range(150)]
    docs = spark.createDataFrame([(k, text(draws, v), v) for k, v in enumerate(langs)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    fresh = [(text(draws, v, 12), v) for v in langs]
    found = model.predict([t for t, _ in fresh])
    assert (found["lang_pred"] == [v for _, v in fresh]).mean() > 0.98
    assert not found["ambiguous"].any() and found["score"].between(0, 1).all()
    odd = language_id.identify(odd_documents(spark), model).select("doc_id", "language.*").collect()
    assert len(odd) == 13 and {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, 4}


def test_languages_when_little_is_known(spark):
    schema = "doc_id long, text string, lang string"
    none = language_id.train(spark.createDataFrame([(1, "abc", None)], schema))
    assert none.predict(["abc"])["lang_pred"].tolist() == ["und"]
    one = language_id.train(spark.createDataFrame([(1, "abc", "aa")], schema))
    assert one.predict(["xyz", "1"])["lang_pred"].tolist() == ["aa", "und"]


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 9, 30])
def test_codewords_differ(languages):
    codes = language_id.codewords(languages)
    assert min((a != b).sum() for k, a in enumerate(codes) for b in codes[:k]) >= 1


def test_sample_is_bounded_and_takes_repeated_rows_once(spark):
    # Made-up documents: one label is common, one rare, and one id repeats.
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 100 = 0) AS label")
    labels = labels.unionByName(labels.where("doc_id = 100")).unionByName(labels.where("doc_id = 100"))
    sample = labelled_sample(docs.unionByName(docs.where("doc_id = 100")), labels, 50).collect()
    by_label = {v: [r.text for r in sample if r.label == v] for v in (0, 1)}
    assert len(by_label[0]) == 50 and len(by_label[1]) == 30 and len(set(by_label[1])) == 30


def test_score_does_not_depend_on_how_often_a_text_repeats():
    draws = random.Random(6)
    texts = [insulting(draws, k % 2) for k in range(240)]
    model = toxicity.fit(texts, [k % 2 for k in range(240)])
    # Made-up long text with hardly an insult.
    once = text(draws, words=2000) + " blockhead nitwit blockheads"
    few, many = model.probabilities([once, " ".join([once] * 400)])
    assert few < 0.5 and abs(few - many) < 0.01


def test_sample_passes_over_empty_texts_and_takes_passages_of_long_ones(spark):
    # Made-up documents: most are empty, and one label has only long texts.
    docs = spark.range(400).selectExpr("id AS doc_id", "IF(id % 20 = 0, repeat(concat('text ', id, ' '), IF(id < 100, 20000, 1)), '') AS text")
    sample = labelled_sample(docs, docs.selectExpr("doc_id", "int(doc_id < 100) AS label"), 5).collect()
    assert sorted(r.label for r in sample) == [0] * 5 + [1] * 5
    assert all(50_000 <= len(r.text) < 50_100 for r in sample if r.label)


def test_number_signs_are_not_letters():
    model = language_id.LanguageModel(["x"], np.zeros((1, 0)), np.zeros((language_id.FEATURES, 0)), np.zeros(0), np.zeros(0))
    assert model.predict(["½ ² Ⅷ 12", "é"])["lang_pred"].tolist() == ["und", "x"]
