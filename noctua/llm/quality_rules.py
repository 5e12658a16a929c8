"""Quality rules as a ledger of failure bits.

Every rule is measured once per document. The ledger keeps the measurements
and one integer whose bit i says that rule i failed; policies are sets of
rules, so a new policy, or the effect of dropping a rule, is bit arithmetic
over the ledger and never reads the texts again.

Only built-in column functions are used; there is no shuffle before ablation().
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"

# Name and failure condition of each rule, by bit.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

# Policies never change once published; a change gets a new version.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "web-1": tuple(name for name, _ in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and `failed`, the rules' bits, to every document.

    A null text counts as empty: all its counts are 0 and few_words fails.
    Added columns replace existing ones of the same name, and names that start
    with _rule_ are reserved; the text itself and repeated rows are kept as
    they are. n_repeat_words counts the words that
    lie in a window of 8 words found twice or more in the same text, compared
    by a 64-bit hash.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    measured = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    out = _computed(docs.drop(*measured), {
        "_rule_words": F.filter(F.split(t, r"\s+"), lambda w: w != ""),
        "_rule_lines": F.filter(F.split(t, "\n"), lambda x: F.trim(F.translate(x, WHITE_SPACE, " ")) != ""),
        "_rule_chars": F.length(F.translate(t, WHITE_SPACE, "")),
        "_rule_symbols": F.length(t) - F.length(F.translate(t, SYMBOLS, ""))})
    out = _computed(out, {"_rule_windows": F.expr(
        f"CASE WHEN size(_rule_words) > {WINDOW} THEN transform(sequence(1, size(_rule_words) - {WINDOW - 1}), "
        f"i -> xxhash64(slice(_rule_words, i, {WINDOW}))) END")})
    # Only texts that repeat a window pay for the sort.
    out = _computed(out, {"_rule_sorted": F.expr(
        "CASE WHEN size(array_distinct(_rule_windows)) < size(_rule_windows) "
        "THEN sort_array(transform(_rule_windows, (h, i) -> struct(h AS h, i AS i))) END")})
    starts = ("sort_array(transform(filter(transform(_rule_sorted, (x, i) -> struct(x.i AS i, "
              "(i > 0 AND _rule_sorted[greatest(i - 1, 0)].h = x.h) OR (i + 1 < size(_rule_sorted) "
              "AND _rule_sorted[least(i + 1, size(_rule_sorted) - 1)].h = x.h) AS twice)), x -> x.twice), x -> x.i))")
    out = _computed(out, {
        "n_words": F.size("_rule_words").cast("long"),
        "word_chars": F.col("_rule_chars").cast("long"),
        "n_symbols": F.col("_rule_symbols").cast("long"),
        "n_lines": F.size("_rule_lines").cast("long"),
        "n_dup_lines": (F.size("_rule_lines") - F.size(F.array_distinct("_rule_lines"))).cast("long"),
        "n_repeat_words": F.expr(
            f"coalesce(aggregate({starts}, struct(0L AS n, {-WINDOW} AS last), "
            f"(a, i) -> struct(a.n + least({WINDOW}, i - a.last) AS n, i AS last), a -> a.n), 0L)")})
    failed = F.lit(0)
    for i, (_, condition) in enumerate(RULES):
        failed = failed + F.when(F.expr(condition), F.lit(1 << i)).otherwise(0)
    return out.withColumn("failed", failed).drop(*[c for c in out.columns if c.startswith("_rule_")])


def _computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer copies the expressions of plain columns into later filters and
    lambda functions, which would evaluate them again for every word. It does not
    look through a generator, so the columns come out of one that makes one row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def kept_by(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many would be
    kept if only this rule were dropped. One pass over the ledger's bits; an
    empty ledger gives zero counts."""
    mask = policy_mask(policy)
    rules = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if mask & (1 << i)]
    hit = F.col("failed").bitwiseAND(F.lit(mask))
    totals = ledger.agg(*[
        F.struct(F.lit(name).alias("rule"), F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
                 F.count_if(hit == bit).alias("n_only")).alias(name) for name, bit in rules])
    return totals.select(F.inline(F.array(*[name for name, _ in rules])))


def document_quality(spark: SparkSession, folder: str, policy: str = "web-1") -> DataFrame:
    """Measurements and verdict of every document: which ones are worth training on."""
    base = F.lit(policy_mask("base-1"))
    return (rule_ledger(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (F.col("failed").bitwiseAND(base) != 0).alias("base_failed"), kept_by(policy).alias("kept"),
                    "failed"))
