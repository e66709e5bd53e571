"""Finding benchmark passages in documents, with a few edits allowed.

An item with k allowed edits is split into k + 1 pieces: whatever the edits, at
least one piece stays whole. One automaton finds every piece of every item in a
single pass over a text, and only around those places the edit distance is
computed, one bit-parallel column for each character. Short items must stand in
the text as they are, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.texts import id_and_text, map_texts

# Items that one pass over the documents looks for; larger sets take several passes.
ITEMS_IN_A_PASS = 50_000

MATCHES = "doc_id long, item_id long, distance int, start int, end int"


def normalised(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def closest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """(distance, end) of the substring of ``text`` closest to ``pattern``; None beyond ``most`` edits.

    Bit i of the two columns says whether the distance grows or falls between
    rows i and i + 1 of the edit table; a whole column advances at once.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (most + 1, 0)
    for end, c in enumerate(text, 1):
        match = where.get(c, 0)
        diagonal = ((match & up) + up) ^ up | match | down
        grows = down | ~(diagonal | up) & full
        falls = up & diagonal
        if grows & top:
            distance += 1
        elif falls & top:
            distance -= 1
        grows, falls = grows << 1 & full, falls << 1 & full
        up = falls | ~(diagonal | grows) & full
        down = grows & diagonal
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best if best[0] <= most else None


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on beyond either end of a part of ``text``."""
    return not (text[start - 1 : start + 1].isalnum() and start) and not (text[end - 1 : end + 1].isalnum() and end < len(text))


class ItemFinder:
    """Finds a bounded set of items in texts, each with at most ``error_rate`` edits a character; those under ``least_chars`` as whole words."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_chars: int):
        import ahocorasick

        self.items = items
        self.short = [len(text) < least_chars for _, text in items]
        self.budget = [0 if short else int(error_rate * len(text)) for short, (_, text) in zip(self.short, items)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            edges = [round(i * len(text) / (self.budget[k] + 1)) for i in range(self.budget[k] + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, distance, start, end) of the best match of each item in a normalised text."""
        windows: dict[int, set[int]] = {}
        for last, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                windows.setdefault(k, set()).add(last + 1 - length - offset)
        for k, starts in windows.items():
            item_id, pattern = self.items[k]
            if self.short[k]:
                if (exact := min((a for a in starts if whole_words(text, a, a + len(pattern))), default=None)) is not None:
                    yield item_id, 0, exact, exact + len(pattern)
                continue
            slack, best, reached = self.budget[k], None, -1
            if (exact := text.find(pattern)) >= 0:
                yield item_id, 0, exact, exact + len(pattern)
                continue
            for start in sorted(starts):
                if start <= reached:
                    continue
                # The next few diagonals fall into the same window.
                reached = start + slack
                low = max(0, start - slack)
                found = closest_end(pattern, text[low : reached + len(pattern) + slack], slack)
                if found and (best is None or found[0] < best[0]):
                    best = (found[0], low + found[1])
            if best:
                yield item_id, best[0], max(0, best[1] - len(pattern)), best[1]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, least_chars: int = 40,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item found in it: the edits between them, and where (normalised offsets).

    Items are the query set: they go to every task in passes of bounded size,
    and documents are never shuffled. Items shorter than ``least_chars``
    after normalisation match without edits, as whole words; null and empty ones
    are left out. Null and empty texts match nothing; repeated documents repeat
    their matches; repeated items report each item id.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("item")).where("item IS NOT NULL")
    passes = -(-items.count() // ITEMS_IN_A_PASS)
    texts = id_and_text(docs, id_col, text_col)
    found = texts.sparkSession.createDataFrame([], MATCHES)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k)
        queries = [(r["id"], t) for r in part.collect() if (t := normalised(r["item"]))]
        if not queries:
            continue
        sent = texts.sparkSession.sparkContext.broadcast(queries)

        def rows(batches: Iterator[dict], sent=sent) -> Iterator[dict]:
            finder = ItemFinder(sent.value, error_rate, least_chars)
            names = [part.split()[0] for part in MATCHES.split(", ")]
            for batch in batches:
                out = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"]) for m in finder.find(normalised(t))]
                yield dict(zip(names, map(list, zip(*out)))) if out else {n: [] for n in names}

        matches = map_texts(texts, rows, MATCHES)
        found = matches if k == 0 else found.unionByName(matches)
    return found
