"""The ledger against a word-by-word count of the same rules."""

import random
from collections import Counter

from noctua.llm.quality_rules import POLICIES, RULES, ablation, kept_by, policy_mask, rule_ledger

SPACE = " \t\n\x0b\f\r"


def words_of(text):
    for c in SPACE:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def measured(text):
    text = text or ""
    w = words_of(text)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    twice = {x for x, n in Counter(windows).items() if n > 1}
    covered = {j for i, x in enumerate(windows) if x in twice for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if words_of(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def odd_texts():
    rng = random.Random(5)
    loop = " ".join("abcdefgh")
    texts = [None, "", " \n\t ", "one", "é ü # |", loop + " " + loop, (loop + "\n") * 5, "a " * 30,
             "x" * 5000, "line one\nline one \nline one\n\n", " ".join(["w%d" % i for i in range(19)])]
    texts += [" ".join(rng.choice("abc") + rng.choice(["", "\n", "é"]) for _ in range(rng.randint(5, 90)))
              for _ in range(60)]
    return texts + texts[:8]


def test_measurements_equal_a_plain_count(text_table):
    texts = odd_texts()
    got = rule_ledger(text_table(texts)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for r, text in zip(got, texts, strict=True):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text), text


def test_policy_reads_only_its_own_bits(text_table):
    ledger = rule_ledger(text_table(odd_texts()))
    for policy, rules in POLICIES.items():
        names = [n for n, _ in RULES]
        for r in ledger.select("failed", kept_by(policy).alias("kept")).collect():
            assert r.kept == (not any(r.failed >> names.index(x) & 1 for x in rules))


def test_ablation_counts_single_failures(text_table):
    ledger = rule_ledger(text_table(odd_texts()))
    failed = [r.failed & policy_mask("web-1") for r in ledger.select("failed").collect()]
    for r in ablation(ledger, "web-1").collect():
        bit = 1 << [n for n, _ in RULES].index(r.rule)
        assert r.n_failed == sum(bool(f & bit) for f in failed)
        assert r.n_only == sum(f == bit for f in failed)


def test_filters_on_the_ledger_stay_cheap(text_table):
    """A filter must not evaluate the word expressions again for every word."""
    long = " ".join(f"w{i}" for i in range(20_000))
    ledger = rule_ledger(text_table([long, long + " " + long]))
    assert [r.doc_id for r in ledger.where(kept_by("web-1")).collect()] == [0]


def test_empty_table(text_table):
    ledger = rule_ledger(text_table([]))
    assert ledger.count() == 0
    assert {(r.n_failed, r.n_only) for r in ablation(ledger, "base-1").collect()} == {(0, 0)}
