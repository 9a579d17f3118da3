import random

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, odd_documents
from tests.llm.test_classifiers import text


def test_stages_drop_what_they_should(spark, scratch_dir):
    draws = random.Random(8)
    clean = [text(draws, words=200) for _ in range(60)]
    junk = [" ".join(w.upper() + "!!" for w in text(draws).split()) for _ in range(60)]
    extra = ["12 34", None, clean[0].upper(), clean[1] + " ka"]
    documents(spark, clean + junk + extra).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(k + 1, int(k < 60)) for k in range(120)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), SCHEMA)
        kept.append({r.doc_id for r in docs.collect()})
    language, good, exact, near = kept
    assert language == set(range(1, 125)) - {121, 122}
    assert set(range(1, 61)) <= good and not good & set(range(61, 121))
    assert near == set(range(2, 61)) | {123}  # of exact copies the largest id stays, of near ones the smallest
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert packed == near


def test_stages_take_odd_and_empty_tables(spark, scratch_dir):
    spark.createDataFrame([(5, 1), (9, 0)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for docs in (odd_documents(spark), documents(spark, [])):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch_dir)
            rows = out.collect()
            assert name == "packing" or out.columns == corpus_pipeline.COLUMNS
            if name == "exact copies" and rows:
                assert {r.doc_id for r in rows} == {2, 3, 4, 6, 7, 8, 10, 11, None} and len(rows) == 9


def test_no_copy_stays_where_ids_repeat(spark):
    x, y = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(5, x), (5, y), (9, y), (9, y.upper()), (7, x + " seven"), (None, x), (4, "z"), (4, "z")]
    docs = spark.createDataFrame([(k, t, "en", "made-up", len(t)) for k, t in rows], SCHEMA)
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text.lower()) for r in left.collect()) == [(4, "z"), (5, x), (7, x + " seven"), (9, y)]
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text.lower()) for r in left) == [(4, "z"), (5, x), (5, y), (7, x + " seven")]


@pytest.mark.parametrize("lang, length", [(None, 10), ("und", 10), ("en", 60_000)])
def test_texts_with_letters_stay_without_texts_to_learn_languages_from(spark, lang, length):
    texts = ["clean text ", "é ", "漢字", "12 34 ", "½ ", None]
    docs = spark.createDataFrame([(k, t and t * length, lang, "made-up", 1) for k, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS and {r.doc_id for r in kept.collect()} == {0, 1, 2}
