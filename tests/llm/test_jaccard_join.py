from collections import Counter
from itertools import combinations

import pytest

from noctua.llm import jaccard_join
from noctua.operators.components import components
from noctua.llm.jaccard_join import near_duplicates
from plain_text import odd_texts, words


def expected(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), links[i], group[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("block", [4096, 2])
def test_links_equal_brute_force(text_table, monkeypatch, block):
    """Also with families cut into blocks of about two sets."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    texts = odd_texts()
    got = near_duplicates(text_table(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(texts)


def test_tables_without_links(text_table):
    assert near_duplicates(text_table([])).count() == 0
    assert [tuple(r) for r in near_duplicates(text_table([None, "a b", "c d"])).orderBy("doc_id").collect()] == [
        (0, 0, 0, 0), (1, 1, 0, 1), (2, 1, 0, 2)]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
