from collections import Counter

import pytest

from noctua.llm.shard_table import claimed_slots, place_rows

NAMES = [f"s{i}" for i in range(7)]


def test_shares_are_even_and_removal_moves_little():
    before = claimed_slots(NAMES, 1009)
    share = Counter(before)
    assert set(share) == set(range(7)) and max(share.values()) - min(share.values()) <= 1
    after = claimed_slots(NAMES[:-1], 1009)
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 6)
    assert moved < 0.25 * 1009


def test_bad_tables_are_refused():
    for shards, size in ((["a", "a"], 7), ([], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            claimed_slots(shards, size)


def test_equal_keys_share_a_shard(spark):
    df = spark.createDataFrame([(k, "old") for k in [*range(50), *range(50), None, None]], "k long, shard string")
    rows = place_rows(df, "k", NAMES, 1009).collect()
    assert len(rows) == 102
    slots = claimed_slots(NAMES, 1009)
    assert all(r.shard == NAMES[slots[r.slot]] for r in rows)
    assert len({(r.k, r.shard) for r in rows}) == 51
    assert place_rows(df.limit(0), "k", NAMES, 1009).count() == 0
