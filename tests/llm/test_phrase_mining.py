"""Phrase counts and scores against counting every phrase in a dictionary. The texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from noctua.llm import phrase_mining
from noctua.llm.phrase_mining import Summary, collocations, count_phrases
from plain_text import LOWER


def counts(rows, longest=4):
    found = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang, ()] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    found[lang, tuple(words[i:i + size])] += 1
    return found


def report(rows, least, covered, top):
    f, out = counts(rows), []
    frequent = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    for (lang, words), a in frequent.items():
        score, k = min((2000000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words)))
        if not any(other == lang and len(long) > len(words) and 100 * b >= covered * a
                   and any(long[i:i + len(words)] == words for i in range(len(long))) for (other, long), b in frequent.items()):
            out.append((lang, -score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]], f[lang, ()]))
    ranks = Counter()
    for lang, score, a, phrase, l, r, n in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n, -score


def texts():
    rng = random.Random(5)
    vocabulary = [*"abcdefgh", "É", "中文", " x", "it's", "\x1c"]
    parts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 4))) for _ in range(12)]
    rows = [(rng.choice([" ", "\t ", ". ", "\n", ", "]).join(rng.choices(parts, k=rng.randint(1, 30))), rng.choice(["en", "fr", None, ""]))
            for _ in range(300)]
    return [*rows, (None, "en"), ("", "de"), (" .. \n", "de"), ("A B " * 3000, "en"), *[("Same old words here", "en")] * 40]


@pytest.mark.parametrize("chunk", [2_000_000, 50])
def test_equals_counting_every_phrase(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrase_mining, "CHUNK_WORDS", chunk)
    rows = texts()
    df = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, phrase int").repartition(3)
    got = {(r.lang, tuple(r.phrase.split(" ")) if r.phrase else ()): r.n for r in count_phrases(df, least=12).collect()}
    assert got == {k: n for k, n in counts(rows).items() if n >= 12 or not k[1]}
    for top in (5, 2000):
        got = collocations(df, least=12, top=top)
        assert sorted(map(tuple, got.collect())) == sorted(report(rows, 12, 80, top))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("counters", [3, 40, 1000])
def test_no_frequent_key_is_lost(counters):
    rng = np.random.default_rng(counters)
    keys = rng.zipf(1.3, 20_000) % 5000
    summary = Summary(threshold=25, counters=counters)
    for part in np.split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
    frequent = {k for k, n in Counter(keys.tolist()).items() if n >= 25}
    assert frequent <= set(summary.frequent().tolist())
