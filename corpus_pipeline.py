"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), where root is the folder of tables, and
works on all documents that the one before it kept. All but the last return the
columns of documents. Null and empty texts pass every stage and are packed as a
lone end token. Documents without an id are never taken for copies. Rows with the
same id count as one document: they stay or go together, with the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.llm.decontamination import benchmark_matches
from termsight.llm.line_dedup import drop_shared_lines, index_in_parts
from termsight.llm.near_duplicates import near_duplicate_groups
from termsight.llm.packing import pack_documents
from termsight.llm.queries import labelled_documents
from termsight.llm.texts import tokenizer_path
from termsight.llm.toxicity import fit_toxicity, toxicity_of
from termsight.session import materialize


def without_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    toxicity = toxicity_of(fit_toxicity(labelled_documents(spark, root)))
    return docs.where(toxicity("text")["score"] < 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; n_chars follows the text."""
    kept = drop_shared_lines(docs, index_in_parts(docs), report="_lines")
    changed = F.col("_lines.n_dropped") > 0
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs
