import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from logloom.llm import exact_dedup
from tests.llm.rows import documents, odd_documents


def folded(text):
    return (text or "").encode().lower()


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[folded(r.text)].append(r.doc_id)
    want = sorted(
        (
            str(r.doc_id),
            max((i for i in groups[folded(r.text)] if i is not None), default=None),
            len(groups[folded(r.text)]),
            hashlib.sha256(folded(r.text)).hexdigest(),
        )
        for r in rows
    )
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_odd_rows_match_brute_force(spark):
    check(odd_documents(spark))


def test_texts_that_differ_in_one_block_only(spark):
    block = "a" * exact_dedup.BLOCK
    texts = [block * 3, block * 2 + "b" + block[1:], "b" + block[1:] + block * 2, block * 3 + "a", block * 4, block * 2, block.upper() * 3]
    check(documents(spark, texts))


def test_blocks_that_share_a_digest_are_told_apart(spark):
    def weak(block, attempt):
        return F.octet_length(block).cast("long") if attempt == 0 else exact_dedup.block_digest(block, attempt)

    docs = documents(spark, ["ab", "cd", "AB", "abc"])
    names = {r.doc_id: (r.level, r.name) for r in exact_dedup.text_names(docs, digest=weak).collect()}
    assert names[1] == names[3] and len(set(names.values())) == 3


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).collect() == []
