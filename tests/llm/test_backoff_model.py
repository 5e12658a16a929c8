import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from noctua.llm import backoff_model
from noctua.llm.backoff_model import score_texts
from plain_text import odd_texts, words
from pyspark.sql import functions as F


@pytest.mark.parametrize("order,options", [(3, {}), (2, {"order": 2}), (4, {"order": 4})])
def test_scores_equal_a_plain_model(text_table, order, options):
    texts = odd_texts()
    docs = text_table(texts).withColumn("t", F.col("doc_id") % 3 != 0)
    rows = {r.doc_id: r for r in score_texts(docs, "t", **options).collect()}
    tokens = [[*words(t), None] for t in texts]
    train = [w for i, w in enumerate(tokens) if i % 3]
    gram = lambda w, i, n: tuple(["start", *w][max(0, i + 2 - n):i + 2])
    counts = [Counter(gram(w, i, n) for w in train for i in range(len(w))) for n in range(1, order + 1)]
    total, types = sum(counts[0].values()), len(counts[0])
    powers = np.linspace(0, 1, 51)
    growth = [np.interp(len(longer), [sum(n ** p for n in shorter.values()) for p in powers], powers)
              for shorter, longer in zip(counts, counts[1:])]
    for i, w in enumerate(tokens):
        base = score = 0.0
        for at in range(len(w)):
            p = (counts[0][gram(w, at, 1)] + 0.5) / (total + 0.5 * (types + 1))
            base += math.log10(p)
            for n, power in enumerate(growth, 2):
                seen = counts[n - 2][gram(w, at, n)[:-1]] if at else len(train)
                if seen:
                    p = (counts[n - 1][gram(w, at, n)] + seen ** power * p) / (seen + seen ** power)
            score += math.log10(p)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[0][x,] > 0 for x in w), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_held_out_copies_score_above_word_counts(text_table):
    # Both parts from one source: without the text that loops over all words.
    texts = [t for t in odd_texts() if len(t or "") < 1000]
    rows = score_texts(text_table(texts).withColumn("t", F.col("doc_id") % 3 != 0), "t").where("NOT train")
    total = rows.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_empty_and_untrained_tables(text_table):
    assert score_texts(text_table([]).withColumn("t", F.lit(True)), "t").count() == 0
    rows = score_texts(text_table(["a b", None]).withColumn("t", F.lit(None).cast("boolean")), "t").collect()
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in rows)


def test_texts_score_alike_in_many_automata(monkeypatch):
    texts = ["a b a b c", "b", "", "a b c d", "b a b", "c c c"] * 3
    table = pa.table({"key": range(18), "text": pa.array([t.encode() for t in texts]), "train": [i % 4 > 0 for i in range(18)],
                      "block": [0] * 18})
    asked = backoff_model._requests(table, 3, 63)
    pick = lambda n, part: asked.filter([a == n and b == part for a, b in zip(asked["n"].to_pylist(), asked["part"].to_pylist())])
    totals = pa.concat_tables(backoff_model._totals(pick(n, part)) for n, part in set(zip(asked["n"].to_pylist(), asked["part"].to_pylist())))
    whole = backoff_model._scores(table, totals, [0.6, 0.8], 5, 50, 13)["score"].to_pylist()
    monkeypatch.setattr(backoff_model, "AUTOMATON_TOKENS", 4)
    assert backoff_model._scores(table, totals, [0.6, 0.8], 5, 50, 13)["score"].to_pylist() == pytest.approx(whole)


def test_rare_and_frequent_counts_travel():
    counts = np.array([0, 1, 254, 255, 256, 1 << 40])
    assert (backoff_model._full_counts(backoff_model._short_counts(counts), 6) == counts).all()


def test_grams_of_neighbouring_texts_do_not_mix():
    grams = backoff_model.Grams(pa.chunked_array([[b"a b", b"a b"]]), 3)
    assert all((c[:3] == c[3:]).all() for c in grams.codes)
