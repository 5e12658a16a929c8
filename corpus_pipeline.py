"""From raw documents to token ids, stage by stage.

Every stage takes the documents that the one before it kept and writes its
result, so a run can be inspected, and resumed by hand, at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.jaccard_join import near_duplicates
from noctua.llm.pair_encoding import default_vocabulary, token_ids
from noctua.llm.phrase_index import contamination
from noctua.llm.quality_rules import kept_by, rule_ledger
from noctua.llm.secret_scan import redact, secret_spans
from noctua.session import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy."""
    rows = rule_ledger(docs.select(F.struct("*").alias("doc"), "text"))
    return rows.where(kept_by("web-1")).select("doc.*")


def with_key(docs: DataFrame) -> DataFrame:
    """Add `_key`, the document's id. A document without one goes by a hash of its
    text, set above the usual ids, so that of two copies the one with an id stays."""
    by_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return docs.withColumn("_key", F.coalesce("doc_id", by_text.cast(docs.schema["doc_id"].dataType)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id are compared like all others and stay if no copy has
    one. Of rows with the same id, the one with the smallest text stays."""
    rows = with_key(docs)
    first = near_duplicates(rows, "_key").where("component_id = _key").groupBy("_key").agg(F.count("*").alias("n"))
    single, repeated = (rows.join(first.where(n), "_key", "left_semi") for n in ("n = 1", "n > 1"))
    smallest = repeated.groupBy("_key").agg(F.min_by(F.struct(*docs.columns), F.struct("text")).alias("doc"))
    return single.select(docs.columns).unionByName(smallest.select("doc.*"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote benchmark items in a twentieth of their words or more."""
    rows = with_key(docs)
    found = contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), "_key")
    return rows.join(found.where("contaminated").select("_key"), "_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    found = redact(docs.withColumn("_secrets", secret_spans("text")), spans="_secrets")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every remaining document."""
    return docs.select("doc_id", token_ids("text", default_vocabulary()).alias("ids"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("secret_redaction", redact_secrets),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result.

    Each stage's table is kept below `out`, by default a new folder under
    spark.checkpoint.dir."""
    out = out or run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
