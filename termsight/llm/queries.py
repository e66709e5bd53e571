"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.llm.best_fit_packing import pack_best_fit
from termsight.llm.decontamination import benchmark_matches
from termsight.llm.licenses import license_notices
from termsight.llm.line_dedup import drop_shared_lines, index_in_parts
from termsight.llm.near_duplicates import near_duplicate_groups
from termsight.llm.packing import pack_documents
from termsight.llm.passages import repeated_passages
from termsight.llm.quality import judge_quality
from termsight.llm.texts import tokenizer_path
from termsight.llm.token_counts import count_tokens
from termsight.llm.toxicity import LEARN_FROM, fit_toxicity, score_toxicity
from termsight.session import materialize

# The longest document, in tokens, that a short-context model takes whole.
SHORT_CONTEXT = 512


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a short context."""
    counts = count_tokens(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=2)


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document in short training sequences of at most 1024 tokens, cut only if it is longer than one."""
    return pack_best_fit(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=2)


def shared_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because an earlier document has them, and a digest of what it keeps."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs, index_in_parts(docs))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passage_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 20 words or more that an earlier document, or the text before it, already has."""
    return repeated_passages(_table(spark, root, "documents"), least_words=20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with up to eight edits in a hundred characters."""
    return benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, by three-word shingles at 85 in a hundred, and whether it is the one to keep."""
    groups = near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that no label is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_documents(spark: SparkSession, root: str, most: int = LEARN_FROM) -> DataFrame:
    """doc_id, text and toxicity label of the documents to learn from: those of ``most`` labels at most, picked by a hash of the id.

    The labels are chosen before any text is read, so texts are never shuffled.
    """
    labels = _table(spark, root, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return materialize(_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-documents")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out fifth."""
    scores = score_toxicity(_table(spark, root, "documents"), fit_toxicity(labelled_documents(spark, root)))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_clauses"
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules; documents of good quality are trusted."""
    trusted = _table(spark, root, "labels").where("quality = 1").select("doc_id")
    return judge_quality(_table(spark, root, "documents"), trusted)


def stated_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses each document states."""
    return license_notices(_table(spark, root, "documents"))
