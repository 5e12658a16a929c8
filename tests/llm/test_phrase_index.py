import re

import pytest

from noctua.llm import phrase_index
from noctua.llm.phrase_index import contamination
from plain_text import odd_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("block", [20_000_000, 300])
def test_hits_equal_brute_force(spark, text_table, monkeypatch, block):
    """Also with the benchmark cut into several blocks, and small index segments."""
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", block)
    texts = odd_texts()
    items = [("b1", texts[9]), ("b2", texts[12]), ("b2", texts[12]), ("b3", "two words"), ("b4", None), ("b5", " "),
             ("b6", " ".join(words(texts[20])[3:30]))]
    got = contamination(text_table(texts), spark.createDataFrame(items, "item_id string, text string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            size = min(13, len(v))
            windows = {tuple(v[k:k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(name)
        r = rows[i]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
        assert set(r["items"]) <= set(r.near_items)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_nearby_words_in_another_order(spark, text_table):
    item = " ".join(f"x{i}" for i in range(13))
    shuffled = " ".join(f"x{i}" for i in reversed(range(13)))
    row = contamination(text_table([shuffled]), spark.createDataFrame([("b", item)], "item_id string, text string")).first()
    assert row["items"] == [] and row.near_items == ["b"]
