"""A handful of made-up documents that each stage must treat in its own way."""

import random

from corpus_pipeline import STAGES, drop_benchmark_texts, keep_one_of_each_group, run


def test_stages_act_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    clean, copied, quoted = sentence(80), sentence(80), sentence(40)
    secret = sentence(30) + ' password = "made-up-for-this-test" ' + sentence(30)
    texts = [clean, copied, copied + " end", copied, quoted + " " + sentence(60), secret, "too short", "", None,
             "# $ % " * 30]
    rows = [(i, t, "en", "s", len(t or ""), None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, failed string") \
        .write.parquet(str(tmp_path / "in/documents.parquet"))
    spark.createDataFrame([("q1", quoted), ("q2", None)], "item_id string, text string") \
        .write.parquet(str(tmp_path / "in/benchmark.parquet"))
    result = run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r.doc_id for r in result.collect()} == {0, 1, 5}
    stages = [spark.read.parquet(str(tmp_path / f"out/{i}-{name}")) for i, (name, _) in enumerate(STAGES, 1)]
    assert [s.count() for s in stages] == [6, 4, 3, 3, 3]
    assert all(s.columns == ["doc_id", "text", "lang", "source", "n_chars", "failed"] for s in stages[:-1])
    redacted = {r.doc_id: r for r in stages[3].collect()}
    assert "made-up" not in redacted[5].text and redacted[5].n_chars == len(redacted[5].text)
    assert redacted[0].text == clean


def test_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (None, b + " end"), (None, c), (2, d), (2, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    found = sorted(((r.doc_id, r.text.removesuffix(" end")) for r in kept.collect()), key=str)
    assert found == sorted([(1, a), (None, b), (None, c), (2, d)], key=str)
    spark.createDataFrame([("q1", c)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.text for r in drop_benchmark_texts(spark, docs, str(tmp_path)).collect()} == {a, b, b + " end", d}
