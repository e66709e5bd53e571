"""Quality rules for documents: plain text measures and a language-model comparison, as SQL expressions only.

The comparison counts hashed word n-grams in trusted documents and in the whole
corpus. A document's score is the mean, over its n-grams, of the log ratio of
the two smoothed multinomials: above zero it reads more like the trusted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight.llm.texts import SPACE_CHARS, id_and_text

# Hash buckets of the n-gram multinomials: the bound on what every task holds.
BUCKETS = 1 << 16
# Trusted documents to count, at most, picked by a hash of the id.
TRUSTED = 20_000
# Added to every bucket's count, as a share of the mean bucket.
SMOOTHING = 0.1


def _hashed(text: str) -> Column:
    """A 64-bit hash of each word; the words themselves are not needed again."""
    return F.expr(rf"transform(filter(split({text}, '[\\x20\\x09-\\x0D]+'), w -> w != ''), w -> xxhash64(w))")


# The bucket of word i alone, and of words i and i + 1, of an array of word hashes.
_ONE = f"CAST(h & {BUCKETS - 1}L AS INT)"
_TWO = f"CAST(xxhash64(h, get(words, i + 1)) & {BUCKETS - 1}L AS INT)"


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, words (hashes), n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every document.

    Null and empty texts have no words and zeros throughout.
    """
    words = id_and_text(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = words.select("doc_id", "text", _hashed("text").alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.translate(line, SPACE_CHARS, "") != "")
    measured = words.select(
        "doc_id", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.expr(
            "slice(transform(words, (h, i) -> xxhash64(h, get(words, i + 1), get(words, i + 2))), 1, greatest(0, size(words) - 2))"
        ).alias("windows"),
    )
    # Equal windows become neighbours when sorted by hash, with their place in as many low bits as the text's length needs.
    place = "(shiftleft(1L, length(bin(size(windows)))) - 1)"
    sorted_windows = measured.select(
        "doc_id", "words", "n_words", "word_chars", "n_symbols", "windows",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            f"IF(size(array_distinct(windows)) = size(windows), CAST(array() AS ARRAY<BIGINT>), "
            f"sort_array(transform(windows, (h, i) -> (h & ~{place}) | i)))"
        ).alias("keys"),
    )
    same = f"coalesce(windows[CAST(k & {place} AS INT)] = windows[CAST(get(keys, i {{}} 1) & {place} AS INT)], false)"
    repeated = sorted_windows.withColumn(
        "places", F.expr(f"sort_array(transform(filter(keys, (k, i) -> {same.format('-')} OR {same.format('+')}), k -> k & {place}))")
    )
    covered = F.expr("aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (a, x) -> a + x)")
    return repeated.select(
        "doc_id", "words", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words")
    )


def trusted_ratios(
    docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_trusted: int = TRUSTED
) -> DataFrame:
    """One row with ``ratios``, the log ratio of trusted to corpus probability for every n-gram bucket.

    All documents count for the corpus; of the trusted ids, ``most_trusted``
    at most.
    With no trusted document every ratio is near zero.
    """
    ids = trusted_ids.select(F.col(id_col).cast("long").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    ids = F.broadcast(ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(most_trusted))
    words = id_and_text(docs, id_col, text_col).select("doc_id", _hashed("text").alias("words"))
    marked = words.join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
    grams = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"), F.explode(F.expr(f"transform(words, (h, i) -> {_ONE}) || transform(words, (h, i) -> {_TWO})")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("corpus"), F.sum("trusted").alias("trusted"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    # BUCKETS rows at most, whatever the corpus.
    table = every.agg(
        F.array_sort(F.collect_list(F.struct("bucket", F.coalesce("corpus", F.lit(0)).alias("corpus"), F.coalesce("trusted", F.lit(0)).alias("trusted")))).alias("t"),
        F.coalesce(F.sum("corpus"), F.lit(0)).alias("corpus"), F.coalesce(F.sum("trusted"), F.lit(0)).alias("trusted"),
    )
    share = "ln((x.{0} + {1}D * ({0} + 1) / {2}) / (({0} + 1) * (1 + {1}D)))"
    ratio = share.format("trusted", SMOOTHING, BUCKETS) + " - " + share.format("corpus", SMOOTHING, BUCKETS)
    return table.select(F.expr(f"transform(t, x -> CAST({ratio} AS FLOAT))").alias("ratios"))


def judge_quality(
    docs: DataFrame, trusted_ids: DataFrame, least_words: int = 50, most_repeated: int = 50, least_score: float = -0.1,
    id_col: str = "doc_id", text_col: str = "text", most_trusted: int = TRUSTED,
) -> DataFrame:
    """One row per document: the text measures, base_failed, score (mean log ratio) and kept.

    A document fails the base rules with fewer than ``least_words`` words, or
    when more than ``most_repeated`` in a hundred of its words lie in repeated
    three-word windows. Others are kept when their score reaches
    ``least_score``. ``most_trusted`` bounds the trusted documents that are
    counted; corpus counts and scores cover every document. Texts without words score zero and fail the base rules.
    """
    ratios = trusted_ratios(docs, trusted_ids, id_col, text_col, most_trusted).scalar()
    measures = text_measures(docs, id_col, text_col).select("*", ratios.alias("ratios"))
    total = F.expr(f"aggregate(transform(words, (h, i) -> ratios[{_ONE}] + ratios[{_TWO}]), 0D, (a, x) -> a + x)")
    scored = measures.withColumn("score", F.coalesce(total / F.nullif(2 * F.col("n_words"), F.lit(0)), F.lit(0.0)))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= least_score)).alias("kept"), "score",
    )
