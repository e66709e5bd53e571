"""Removal of lines and paragraphs that repeat within a corpus, by hashed units of text.

Short lines are one unit each. Longer ones, the paragraphs, are cut at sentence
ends, and within long sentences at words that their neighbours choose, so a
copied passage is cut alike wherever it starts. Units are normalised (case,
white space) and hashed, their digests are grouped over the whole corpus, and
each unit stays where it comes first: in the document with the smallest id.
Unbroken runs of repeated units that are long enough are removed from the
others. Offsets refer to the text as it was given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.texts import id_and_text, map_texts
from termsight.session import materialize

_WORD = re.compile(r"\S+\s*")

# Units with fewer words say little on their own, and are hashed with the unit before them.
TELLING_WORDS = 5

UNITS = "digest long, doc_id long, start int, end int, n_words int, again boolean"
SPANS = "doc_id long, start long, end long, n_words long, first_doc_id long"


@lru_cache(maxsize=1 << 17)
def _rank(word: str) -> int:
    """Units end at words of low rank: those that end a sentence come before all others."""
    return 1 + xxhash.xxh32_intdigest(word) + ((word[-1] not in ".!?") << 32)


def unit_bounds(ranks: np.ndarray, width: int) -> np.ndarray:
    """Where units start, and the number of words: a unit ends at each rank 0, and at the lowest rank of any ``width`` words."""
    ends = ranks == 0
    if len(ranks) >= width:
        # Backwards, so that of equal ranks the last one counts.
        lowest = np.lib.stride_tricks.sliding_window_view(ranks[::-1], width).argmin(axis=1)
        ends[len(ranks) - 1 - lowest - np.arange(len(lowest))] = True
    return np.concatenate(([0], np.flatnonzero(ends) + 1))


def text_units(text: str | None, width: int) -> Iterator[tuple[int, int, int, int]]:
    """(digest, start, end, words) of each unit of at most ``width`` words; each starts where the one before it ends."""
    words = (text or "").lower().split()
    if not words:
        return
    pieces = _WORD.findall(text)
    ranks = np.fromiter(map(_rank, words), np.int64, len(words))
    ranks[["\n" in piece for piece in pieces]] = 0
    ranks[-1] = 0
    bounds = unit_bounds(ranks, width)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    places = (len(text) - lengths.sum() + np.concatenate(([0], np.cumsum(lengths)))[bounds]).tolist()
    bounds = bounds.tolist()
    before = 0
    for i, (first, after) in enumerate(zip(bounds, bounds[1:])):
        hashed = words[before if after - first < TELLING_WORDS else first : after]
        yield xxhash.xxh3_64_intdigest(" ".join(hashed)) - (1 << 63), places[i], places[i + 1], after - first
        before = first


def _runs(found: list, least: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, words, keeper) of the stretches with one keeper, in unbroken runs of repeated units with at least ``least`` words."""
    runs: list[list] = []
    for unit in sorted(found, key=lambda u: u["start"]):
        if not runs or runs[-1][-1]["end"] != unit["start"]:
            runs.append([])
        runs[-1].append(unit)
    for run in runs:
        if sum(u["n_words"] for u in run) >= least:
            for keeper, units in groupby(run, key=lambda u: u["keeper"]):
                stretch = list(units)
                yield stretch[0]["start"], stretch[-1]["end"], sum(u["n_words"] for u in stretch), keeper


def repeated_passages(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage to remove: doc_id, its start and end offset, its words, and the document that keeps its units.

    The earliest occurrence of a unit (smallest doc_id, then place in the text)
    stays. Repeated lines and sentences are found where ``least_words`` of them
    follow each other, passages that start or end within sentences at the
    latest from 2.5 times as many words. Neighbouring passages that different
    documents keep have a row each. Null and empty texts and rows without an id
    have no passages; of rows with the same id and text, all have the same
    passages. An empty table gives none.
    """
    # A copied run loses less than a width at each end, and perhaps a short unit.
    width = max(1, (3 * least_words // 2 - TELLING_WORDS + 1) // 2)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        names = ("digest", "doc_id", "start", "end", "n_words", "again")
        for batch in batches:
            found: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                seen: set[int] = set()
                for digest, start, end, n_words in text_units(text, width) if doc_id is not None else ():
                    found.append((digest, doc_id, start, end, n_words, digest in seen))
                    seen.add(digest)
            yield dict(zip(names, map(list, zip(*found)))) if found else {n: [] for n in names}

    found = materialize(map_texts(id_and_text(docs, id_col, text_col), rows, UNITS), "text-units")
    kept = (
        found.groupBy(F.col("digest").alias("unit"))
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.max("again").alias("twice"))
        .where("keeper != last OR twice")
        .select("unit", "keeper")
    )
    # Written first, so that both sides of the join are plain shuffles, of which Spark can split a very common unit.
    kept = materialize(kept, "repeated-units").hint("merge")
    repeats = (
        found.join(kept, F.col("digest") == F.col("unit"))
        .where("doc_id != keeper OR again")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end", "n_words", "keeper")).alias("found"))
    )

    def spans(batches: Iterator[dict]) -> Iterator[dict]:
        names = ("doc_id", "start", "end", "n_words", "first_doc_id")
        for batch in batches:
            out = [(d, *run) for d, found in zip(batch["doc_id"], batch["found"]) for run in _runs(found, least_words)]
            yield dict(zip(names, map(list, zip(*out)))) if out else {n: [] for n in names}

    return map_texts(repeats, spans, SPANS)


def remove_passages(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and text of every document, without the spans that ``repeated_passages`` found in it."""
    cuts = spans.groupBy(F.col("doc_id").alias("id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            texts = []
            for text, found in zip(batch["text"], batch["cuts"]):
                for cut in reversed(found or []):
                    text = text[: cut["start"]] + text[cut["end"] :]
                texts.append(text)
            yield {"doc_id": batch["doc_id"], "text": texts}

    joined = id_and_text(docs, id_col, text_col).join(cuts, F.col("doc_id") == F.col("id"), "left")
    return map_texts(joined.select("doc_id", "text", "cuts"), rows, "doc_id long, text string")
