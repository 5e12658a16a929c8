"""Rearranged texts against cuts made code point by code point. The texts are made up."""

import hashlib

import numpy as np
import pyarrow as pa

from noctua.llm.middle_fill import cut_texts, fill_in_middle, rearranged_documents, restored_text
from plain_text import odd_texts

MIXED = ["a", "é", "中文 text\n", "𝄞𝄞 clef", "x" * 7, "x" * 8, "é" * 4, "𝄞" * 300, "has <S> inside", "a\x00b", "<", "P>", "<P"]


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_cut_of_every_text():
    for text in [*MIXED, "", "mixed é中𝄞 " * 9]:
        cuts = [(a, b) for a in range(len(text) + 1) for b in range(0, len(text) + 1, 3)]
        texts = pa.array(["é", *[text] * len(cuts)])[1:]
        for (a, b), (n, x, y, *parts) in zip(cuts, cut_texts(texts, *np.array(cuts).T), strict=True):
            a, b = sorted((a, b))
            assert (n, x, y) == (len(text), a, b - a)
            assert [p.decode() for p in parts] == [text[:a], text[a:b], text[b:]]


def test_equals_cutting_by_code_points(spark, text_table):
    texts = (odd_texts() + MIXED) * 3
    df = fill_in_middle(text_table(texts).withColumnRenamed("n_words", "form"))
    rows = df.withColumn("restored", restored_text()).collect()
    assert df.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_empty_table_and_null_key(spark, text_table):
    assert fill_in_middle(text_table([])).count() == 0
    assert fill_in_middle(text_table(["some text"]).selectExpr("text", "CAST(NULL AS long) AS doc_id")).first().n == 9


def test_digests_of_all_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = rearranged_documents(spark, sf0001).collect()
    sha = lambda s: hashlib.sha256((s or "").encode()).hexdigest()
    assert len(rows) == len(docs)
    assert all((r.output_sha256, r.restored_sha256) == (sha(expected(r.doc_id, docs[r.doc_id])[4]), sha(docs[r.doc_id])) for r in rows)
