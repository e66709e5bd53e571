"""Packing whole documents into as few training sequences as possible, by linear grouping and best fit.

Documents stay whole unless they are longer than a sequence. Planning needs
only how many pieces there are of each length, and there are at most as many
lengths as a sequence has tokens. The longer lengths are rounded up within
groups of equal cardinality, so that few sizes remain; column generation finds
the configurations of these sizes that need the fewest sequences. Pieces are
then dealt evenly into shards. Every shard fills its share of each
configuration with actual pieces and adds the short ones by best fit.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from termsight.llm.texts import id_and_text, load_tokenizer, map_texts
from termsight.session import materialize

# Sizes that the longer lengths are rounded up to. Lengths up to one in SHORT_PART of a sequence count as short.
GROUPS = 64
SHORT_PART = 4
# A configuration may leave one in SLACK_PART of a sequence more room than planned.
SLACK_PART = 50
# Pieces that one task packs, about. A shard's last sequences are not filled by other shards' pieces.
SHARD_PIECES = 40_000
# Words whose ids a worker remembers; bounds its memory only.
REMEMBERED_WORDS = 600_000

# White space as the tokenizer sees it: Python's, without the four separator control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_STARTS_WITH_SPACE = re.compile(_SPACE)
_RARE_SPACE = re.compile(r"[^\S \n\x1c-\x1f]")
_SPACED_WORDS = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")


class _Letters(dict):
    """Characters, by code point, as a byte-level tokenizer spells them."""

    def __init__(self, tokenizer):
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, point: int) -> str:
        self[point] = "".join(piece for piece, _ in self.spell(chr(point)))
        return self[point]


class _WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words with the white space before them; one space is left out."""

    def __init__(self, tokenizer):
        self.tokenizer, self.letters = tokenizer, _Letters(tokenizer)
        self.stems = {"": b""}
        self.marks = {mark: self._ids([mark]) for mark in ".,"} | {"": b""}

    def __missing__(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1] in self.marks else (word, "")
        if stem.isalpha():
            # Letters alone are one unit, so the general splitting rules aren't needed.
            if stem not in self.stems:
                self.stems[stem] = self._ids([f" {stem}".translate(self.letters)])
            ids = self.stems[stem] + self.marks[mark]
        else:
            whole = word if _STARTS_WITH_SPACE.match(word) else f" {word}"
            ids = self._ids([unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)])
        self[word] = ids
        return ids

    def _ids(self, units: list[str]) -> bytes:
        return array("I", [piece.id for unit in units for piece in self.tokenizer.model.tokenize(unit)]).tobytes()


class BytePairEncoder:
    """Token ids of whole texts for a byte-level BPE tokenizer, from the remembered ids of their words.

    Such a tokenizer never merges across words, so a text's ids are those of
    its words, each taken with the white space before it.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _WordIds(self.tokenizer)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null text has none. Special tokens' strings count as the tokenizer reads them by default."""
        if not text:
            return np.empty(0, "<u4")
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if len(self.words) > REMEMBERED_WORDS:
            self.words = _WordIds(self.tokenizer)
        # A line feed before a text that starts with a word is one token, and is dropped again.
        added = not _STARTS_WITH_SPACE.match(text)
        whole = f"\n{text}" if added else text
        words = whole.replace("\n", " \n").split(" ")[1:]
        if not added or "" in words or "\n" in words or _RARE_SPACE.search(text):
            words = [w[1:] if w[0] == " " and len(w) > 1 and not _STARTS_WITH_SPACE.match(w, 1) else w for w in _SPACED_WORDS.findall(whole)]
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")[added:]


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The configuration of most worth that fits one sequence, by dynamic programming over the room. Sizes fall."""
    least = int(sizes[-1])
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    first = np.searchsorted(-sizes, -np.arange(capacity + 1))  # of the sizes that fit each room
    for room in range(least, capacity + 1):
        fits = value[room - sizes[first[room] :]] + worth[first[room] :]
        best = int(fits.argmax())
        value[room] = value[room - 1]
        if fits[best] > value[room] + 1e-12:
            value[room], last[room] = fits[best], first[room] + best
    chosen, room = np.zeros(len(sizes)), capacity
    while room >= least:
        if last[room] < 0:
            room -= 1
        else:
            chosen[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(value[capacity]), chosen


def plan_configurations(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[tuple[int, ...], float]]:
    """Configurations of rounded sizes, each with the sequences it fills for one piece of the counted lengths.

    ``counts`` has the number of pieces of each length. They are rounded up to
    the longest of their group; the linear program over all configurations is
    solved by column generation, to one part in 10,000.
    """
    lengths = np.array(sorted(counts, reverse=True), int)
    if not len(lengths):
        return []
    until = np.cumsum([counts[n] for n in lengths.tolist()])
    longest = lengths[np.searchsorted(until, np.arange(groups) * until[-1] / groups, side="right")]
    rising, members = np.unique(longest, return_counts=True)
    # Slightly uneven demands keep the steps below from going round in a circle.
    sizes, demand = rising[::-1], members[::-1] / groups + 1e-9 * np.arange(len(rising))
    # The basis: one configuration for each size, at first of that size alone.
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.linalg.inv(basis)
    while True:
        value, entering = _best_configuration(sizes, inverse.sum(axis=0), capacity)
        times = np.maximum(inverse @ demand, 0)
        if value <= 1.0001:
            break
        change = inverse @ entering
        ratio = np.where(change > 1e-9, times / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = entering
        inverse = np.linalg.inv(basis)
    plan = [(tuple(np.repeat(sizes, c.astype(int)).tolist()), float(t)) for c, t in zip(basis.T.round(), times) if t > 0]
    return sorted(plan, key=lambda p: -sum(p[0]))


class _Lengths:
    """Things kept by their length, with the nearest length found from the bits of one whole number."""

    def __init__(self):
        self.things: dict[int, list] = defaultdict(list)
        self.lengths = 0

    def add(self, length: int, thing) -> None:
        self.things[length].append(thing)
        self.lengths |= 1 << length

    def take(self, length: int):
        found = self.things[length].pop()
        if not self.things[length]:
            self.lengths &= ~(1 << length)
        return found

    def longest_up_to(self, length: int) -> int:
        """The longest kept length of at most ``length``; -1 if there is none."""
        return (self.lengths & ((2 << length) - 1)).bit_length() - 1

    def shortest_from(self, length: int) -> int:
        """The shortest kept length of at least ``length``; -1 if there is none."""
        longer = self.lengths >> length
        return length + (longer & -longer).bit_length() - 1 if longer else -1


def fill_sequences(lengths: list[int], plan: list[tuple[tuple[int, ...], float]], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and its place there.

    Every configuration is filled as often as the plan says for this number of
    long pieces, or until no pieces are left that fill it closely: each slot
    takes the longest piece up to its size, the last one the longest that still
    fits. All other pieces follow by falling length, each into the sequence
    with the least room that holds it.
    """
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    pieces, rooms, opened = _Lengths(), _Lengths(), 0
    for i, n in enumerate(lengths):
        pieces.add(n, i)

    def put(i: int, into: int, room: int) -> int:
        sequence[i], offset[i] = into, capacity - room
        return room - lengths[i]

    short, slack = capacity // SHORT_PART, capacity // SLACK_PART
    long_pieces, due = sum(short < n < capacity for n in lengths), 0.0
    for slots, share in plan:
        due += share * long_pieces
        while due >= 1:
            due, room, taken = due - 1, capacity, []
            for k, size in enumerate(slots):
                length = pieces.longest_up_to(room if 0 < k == len(slots) - 1 else min(size, room))
                if length > short:
                    taken.append(pieces.take(length))
                    room -= length
            if room > capacity - sum(slots) + slack:
                for i in taken:
                    pieces.add(lengths[i], i)
                break
            room = capacity
            for i in taken:
                room = put(i, opened, room)
            rooms.add(room, opened)
            opened += 1
    while (length := pieces.longest_up_to(capacity)) >= 0:
        room = rooms.shortest_from(length)
        if room < 0:
            into, room, opened = opened, capacity, opened + 1
        else:
            into = rooms.take(room)
        rooms.add(put(pieces.take(length), into, room), into)
    return sequence, offset


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_best_fit(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and ``end_id``. Only a document of more than
    ``capacity`` tokens is cut, into full pieces behind a first one that may be
    shorter. A null or empty text is its end token alone. Repeated rows are
    packed as separate documents, rows without an id as well; an empty table
    gives no pieces.
    """

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        encoder, end = BytePairEncoder(tokenizer_file), np.array([end_id], "<u4")
        for batch in batches:
            out: dict = {part.split()[0]: [] for part in PIECES.split(", ")}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([encoder.encode(text), end])
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    row = (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()))
                    for column, value in zip(out.values(), row):
                        column.append(value)
            yield out

    def fill(batches: Iterator[dict]) -> Iterator[dict]:
        names = [part.split()[0] for part in PIECES.split(", ")]
        rows = [row for batch in batches for row in zip(*(batch[n] for n in names))]
        sequence, offset = fill_sequences([row[3] for row in rows], plan, capacity)
        first = TaskContext.get().partitionId() << 40
        yield {n: [row[k] for row in rows] for k, n in enumerate(names)} | {"sequence_id": [first + s for s in sequence], "offset": offset}

    pieces = materialize(map_texts(id_and_text(docs, id_col, text_col), cut, PIECES), "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = plan_configurations({n: c for n, c in counts.items() if capacity // SHORT_PART < n < capacity}, capacity)
    shards = max(1, math.ceil(sum(counts.values()) / SHARD_PIECES))
    return map_texts(pieces.repartition(shards), fill, f"{PIECES}, sequence_id long, offset long")
