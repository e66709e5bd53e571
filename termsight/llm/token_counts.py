"""Token counts of whole documents without building their token ids.

Byte-level BPE never merges across pre-tokens, so a document's token count is
the sum, over its distinct pre-tokens, of how often each occurs times how many
pieces it has. A first pass finds the distinct words of the corpus, each with
the white space before it, which makes it one or a few whole pre-tokens; their
pieces are counted once. A second pass takes each document's word frequencies.
Words that most documents share are looked up from a broadcast table of bounded
size, so no hot word is ever shuffled; the others are joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.texts import id_and_text, load_tokenizer, map_texts
from termsight.session import materialize

# Words in the broadcast table, and the characters of the longest word that is shared between documents: a longer one
# hardly ever occurs twice and is counted where it stands. Together they bound the broadcast table.
COMMON_WORDS = 100_000
LONGEST_SHARED = 64
# Distinct words that a worker gathers before it passes them on; bounds its memory, not the result.
GATHERED_WORDS = 500_000

# White space as the tokenizer sees it: Python's, without the four separator control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_STARTS_WITH_SPACE = re.compile(_SPACE)
# Runs of white space, and white space at either end, where a word's own white space is not plain to see.
_RUNS = re.compile(rf"{_SPACE}{_SPACE}|\A{_SPACE}|{_SPACE}\Z")
_WORDS = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")


def word_frequencies(text: str) -> Counter:
    """How often each word occurs, with the white space before it; a single space is left out.

    A text that begins without white space gets a line feed there, which is one piece more.
    """
    if not _RUNS.search(text):
        found = Counter(f"\n{text}".replace("\n", " \n").split(" "))
        del found[""]
        return found
    words = _WORDS.findall(text if _STARTS_WITH_SPACE.match(text) else f"\n{text}")
    return Counter(w[1:] if w[0] == " " and len(w) > 1 and not _STARTS_WITH_SPACE.match(w, 1) else w for w in words)


class PieceCounter:
    """Counts a tokenizer's pieces in single words, and in the texts that hold its special strings."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def holds_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def pieces(self, word: str) -> int:
        """Pieces of a word as ``word_frequencies`` writes it."""
        whole = word if _STARTS_WITH_SPACE.match(word) else f" {word}"
        return sum(len(self.tokenizer.model.tokenize(p)) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole))

    def tokens(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def word_pieces(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """(word, n_docs, pieces) of every distinct word of up to LONGEST_SHARED characters."""

    def distinct(batches: Iterator[dict]) -> Iterator[dict]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(word_frequencies(text or "").keys())
                if len(found) > GATHERED_WORDS:
                    yield {"word": list(found), "n_docs": list(found.values())}
                    found.clear()
        yield {"word": list(found), "n_docs": list(found.values())}

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        counter = PieceCounter(tokenizer_file)
        for batch in batches:
            yield {**batch, "pieces": [counter.pieces(w) for w in batch["word"]]}

    words = map_texts(texts.select("text"), distinct, "word string, n_docs long").where(F.length("word") <= LONGEST_SHARED)
    words = words.groupBy("word").agg(F.sum("n_docs").alias("n_docs"))
    return map_texts(words, count, "word string, n_docs long, pieces long")


def _common_from(pieces: DataFrame) -> int:
    """The least number of documents from which on at most COMMON_WORDS words are as common.

    Words are counted by steps of an eighth of a power of two, so only a few
    hundred counts reach the driver, however many words there are.
    """
    step = F.floor(8 * F.log2("n_docs"))
    steps = pieces.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("n_docs").alias("from")).orderBy(F.desc("step")).collect()
    least, words = 1 << 62, 0
    for row in steps:
        words += row["n"]
        if words > COMMON_WORDS:
            break
        least = row["from"]
    return least


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens.

    Null and empty texts count as zero bytes and tokens; repeated rows give
    repeated results; an empty table gives an empty result. Special tokens'
    strings inside a text count as the tokenizer reads them by default.
    """
    texts = id_and_text(docs, id_col, text_col)
    pieces = materialize(word_pieces(texts, tokenizer_file), "word-pieces")
    common = pieces.where(F.col("n_docs") >= _common_from(pieces)).select("word", "pieces").collect()
    known = docs.sparkSession.sparkContext.broadcast(dict(map(tuple, common)))

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        counter, shared = PieceCounter(tokenizer_file), known.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out: dict = {n: [] for n in ("row", "doc_id", "n_bytes", "n_tokens", "words", "times")}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                total, words, times = 0, [], []
                if text and counter.holds_special(text):
                    total = counter.tokens(text)
                elif text:
                    total = 0 if _STARTS_WITH_SPACE.match(text) else -1
                    for word, n in word_frequencies(text).items():
                        if (found := shared.get(word)) is not None:
                            total += found * n
                        elif len(word) > LONGEST_SHARED:
                            total += counter.pieces(word) * n
                        else:
                            words.append(word)
                            times.append(n)
                for name, value in zip(out, (row, doc_id, len((text or "").encode()), total, words, times)):
                    out[name].append(value)
                row += 1
            yield out

    schema = "row long, doc_id long, n_bytes long, n_tokens long, words array<string>, times array<long>"
    counted = materialize(map_texts(texts, rows, schema), "word-frequencies")
    rarer = counted.where(F.size("words") > 0).select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
    more = (
        rarer.select(F.col("row").alias("of_row"), F.col("w.words").alias("word"), F.col("w.times").alias("times"))
        .join(pieces.select("word", "pieces"), "word")
        .groupBy("of_row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    )
    return counted.join(more, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )
